"""Project catalogue: the star query over Gold.

Rows are (project, programme) pairs with the project's participant
countries, newest year first, first 1,000 rows.  The plan is arranged for
scale rather than written as one big join-then-group:

* programmes are joined to projects first and the top 1,000 rows are taken
  with a top-k sort (no global sort);
* countries are collected only for the projects of those rows (a bounded,
  broadcastable key set), from distinct (project, country) pairs, so a
  project with very many participants is pre-aggregated before any shuffle
  and programmes never multiply participations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.plans.gold import StarModel, cached_model
from grantlake.sources.landing import stored

CATALOGUE_LIMIT = 1000


def catalogue_order() -> list:
    """Newest year first (nulls last), then project id as text, then programme (nulls last)."""
    return [F.col("year").desc_nulls_last(), F.col("project_id").asc(),
            F.col("program").asc_nulls_last()]


def project_country_pairs(facts: DataFrame, organizations: DataFrame) -> DataFrame:
    """Distinct (projectID, country) of participating organisations, non-null countries."""
    from grantlake.operators.skew import split_join
    countries = organizations.select("org_sk", "country").where(F.col("country").isNotNull())
    return (split_join(facts.select("projectID", "org_sk"), countries, "org_sk")
            .select("projectID", "country").distinct())


def sorted_countries(pairs: DataFrame) -> DataFrame:
    """Per project, its distinct countries sorted ascending."""
    return pairs.groupBy("projectID").agg(F.array_sort(F.collect_list("country")).alias("countries"))


def project_programs(projects: DataFrame, bridge: DataFrame, programs: DataFrame) -> DataFrame:
    """Each project left-joined to its programme codes (null program when none)."""
    codes = bridge.join(programs.select("program_id", F.col("program_code").alias("program")),
                        "program_id").select("projectID", "program")
    return (projects.select("projectID", "title", "year").join(codes, "projectID", "left")
            .select(F.col("projectID").alias("project_id"), "title", "program", "year"))


def project_entries(projects: DataFrame, facts: DataFrame, organizations: DataFrame,
                    bridge: DataFrame, programs: DataFrame) -> DataFrame:
    """One row per project with its sorted programme codes and participant countries ([] for none)."""
    codes = (bridge.join(programs, "program_id").select("projectID", "program_code").distinct()
             .groupBy("projectID").agg(F.array_sort(F.collect_list("program_code")).alias("programs")))
    countries = sorted_countries(project_country_pairs(facts, organizations))
    none = F.array().cast("array<string>")
    return (projects.select("projectID", "title", "abstract", "year")
            .join(codes, "projectID", "left").join(countries, "projectID", "left")
            .withColumns({c: F.coalesce(c, none) for c in ("programs", "countries")}))


def catalogue(model: StarModel, country: str | None = None, year: int | None = None,
              limit: int = CATALOGUE_LIMIT) -> DataFrame:
    """The star query with optional organisation-country and project-year filters.

    ``country`` is trimmed and upper-cased (blank means no filter) and then
    compared exactly with stored countries, so only that country remains in
    ``countries``; projects without such a participation drop out.
    """
    projects = model.dim_project
    if year is not None:
        projects = projects.where(F.col("year") == F.lit(int(year)))
    wanted = (country or "").strip().upper() or None
    pairs = project_country_pairs(model.fact_funding, model.dim_organization)
    if wanted is not None:
        pairs = pairs.where(F.col("country") == F.lit(wanted))
        projects = projects.join(pairs.select("projectID").distinct(), "projectID", "left_semi")
    rows = project_programs(projects, model.bridge_project_program, model.dim_program)
    # Stored, as both the rows and the countries to look up come from it.
    top = stored(rows.orderBy(*catalogue_order()).limit(limit), "catalogue-top")
    # At most `limit` projects: a proven bound, so the key set is broadcast.
    top_ids = F.broadcast(top.select(F.col("project_id").alias("projectID")).distinct())
    countries = sorted_countries(pairs.join(top_ids, "projectID", "left_semi"))
    countries = countries.withColumnRenamed("projectID", "project_id")
    rows = (top.join(F.broadcast(countries), "project_id", "left")
            .select("project_id", "title", "program", "year",
                    F.coalesce("countries", F.array().cast("array<string>")).alias("countries")))
    # At most `limit` rows: one partition, returned in catalogue order.
    return rows.coalesce(1).sortWithinPartitions(*catalogue_order())


def project_catalogue(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Star query without filters."""
    return catalogue(cached_model(spark, landed_dir))


def project_catalogue_by_country(spark: SparkSession, landed_dir: str,
                                 country: str = " de ") -> DataFrame:
    """Star query restricted to participations from one country (default: DE)."""
    return catalogue(cached_model(spark, landed_dir), country=country)


def project_catalogue_by_year(spark: SparkSession, landed_dir: str, year: int = 2020) -> DataFrame:
    """Star query restricted to projects starting in one year (default: 2020)."""
    return catalogue(cached_model(spark, landed_dir), year=year)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB): the star query written as join-then-group.

def catalogue_sql(country: str | None = None, year: int | None = None) -> str:
    """The catalogue as one SQL statement over the Gold CTEs."""
    from grantlake.plans.gold import GOLD_CTES
    where = []
    wanted = (country or "").strip().upper()
    if wanted:
        where.append(f"o.country = '{wanted}'")
    if year is not None:
        where.append(f"p.year = {int(year)}")
    cond = ("WHERE " + " AND ".join(where)) if where else ""
    return f"""
WITH {GOLD_CTES},
base AS (
  SELECT p.projectID AS project_id, p.title, g.program_code AS program, p.year, o.country
  FROM dp p
  LEFT JOIN bridge_program b ON b.projectID = p.projectID
  LEFT JOIN dim_program g ON g.program_id = b.program_id
  LEFT JOIN ff f ON f.projectID = p.projectID
  LEFT JOIN dorg o ON o.org_sk = f.org_sk
  {cond})
SELECT project_id, title, program, year,
       coalesce(list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS countries
FROM base
GROUP BY project_id, title, program, year
ORDER BY year DESC NULLS LAST, project_id, program NULLS LAST
LIMIT {CATALOGUE_LIMIT}
"""


PROJECT_CATALOGUE_SQL = catalogue_sql()
PROJECT_CATALOGUE_BY_COUNTRY_SQL = catalogue_sql(country=" de ")
PROJECT_CATALOGUE_BY_YEAR_SQL = catalogue_sql(year=2020)
