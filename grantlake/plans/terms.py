"""Words whose share of new projects grows most from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.text import tokens
from grantlake.plans.gold import GOLD_CTES, cached_model
from grantlake.plans.search import SQL_TOKENS, search_text

TOP_TERMS = 20


def emerging_terms(projects: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per start year, the ``top`` words whose share of the year's projects grew most.

    A word counts once per project. Years without projects in the year before
    give no rows.
    """
    dated = projects.where(F.col("year").isNotNull())
    # One row per year.
    totals = dated.groupBy("year").agg(F.count(F.lit(1)).alias("_total"))
    pairs = totals.join(totals.select((F.col("year") + 1).alias("year"), F.col("_total").alias("_total_before")), "year")

    counts = (dated.select("year", F.explode(F.array_distinct(tokens(search_text()))).alias("term"))
              .groupBy("year", "term").agg(F.count(F.lit(1)).alias("_n")))
    # Each count stands in its own year and, as the count before, in the next one.
    sides = counts.select("term", F.explode(F.array(
        F.struct("year", F.col("_n").alias("projects"), F.lit(0).cast("long").alias("_before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(0).cast("long").alias("projects"), F.col("_n").alias("_before")),
    )).alias("_side")).select("term", "_side.*")
    both = sides.groupBy("year", "term").agg(F.sum("projects").alias("projects"), F.sum("_before").alias("_before"))
    share = F.col("projects") / F.col("_total")
    growth = F.round(share - F.col("_before") / F.col("_total_before"), 12)
    best = Window.partitionBy("year").orderBy(F.desc("growth"), "term")
    return (both.where(F.col("projects") > 0).join(F.broadcast(pairs), "year")
            .select("year", "term", "projects", share.alias("share"), growth.alias("growth"))
            .where(F.col("growth") > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("year", F.col("rank").cast("int").alias("rank"), "term", "projects", "share", "growth"))


def emerging_terms_by_year(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Emerging words of all projects, by start year."""
    return emerging_terms(cached_model(spark, landed_dir).dim_project)


EMERGING_TERMS_SQL = f"""
WITH {GOLD_CTES},
p AS (SELECT projectID, year, list_distinct({SQL_TOKENS.format(text="concat(coalesce(title, ''), ' ', coalesce(abstract, ''))")}) AS terms
      FROM dp WHERE year IS NOT NULL),
y AS (SELECT year, count(*) AS total FROM p GROUP BY year),
c AS (SELECT year, term, count(*) AS projects FROM (SELECT year, unnest(terms) AS term FROM p) GROUP BY year, term),
g AS (SELECT c.year, c.term, c.projects, c.projects / y.total AS share,
             round(c.projects / y.total - coalesce(b.projects, 0) / yb.total, 12) AS growth
      FROM c JOIN y ON y.year = c.year JOIN y yb ON yb.year = c.year - 1
      LEFT JOIN c b ON b.term = c.term AND b.year = c.year - 1)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY growth DESC, term) AS INTEGER) AS rank, term, projects, share, growth
FROM g WHERE growth > 0 QUALIFY rank <= {TOP_TERMS}
"""
