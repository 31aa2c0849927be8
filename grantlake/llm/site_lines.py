"""Drop lines that too many pages of one site share, such as menus and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from grantlake.llm.staging import saved


def _site_key(site: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit("null"))


def _line_hash(line: Column) -> Column:
    """Hash of a line without outer spaces; null for a blank line."""
    line = F.trim(line)
    return F.when(line != "", F.xxhash64(line))


def site_boilerplate(docs: DataFrame, site: str, ratio: float, min_pages: int, shared_ratio: float) -> DataFrame:
    """Per site, the hashes of the lines that make up its boilerplate.

    A site has at most its mean number of lines per page, divided by the smaller
    ratio, of them, so the arrays stay short however large the site is.
    """
    own = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
    texts = docs.select(_site_key(site).alias("_site"), F.xxhash64("text").alias("page"), own.alias("lines"))
    texts = texts.dropDuplicates(["_site", "page"])
    pages = texts.groupBy("_site").agg(F.count(F.lit(1)).alias("pages"))
    lines = (texts.select("_site", F.explode("lines").alias("line")).filter("line is not null")
             .groupBy("_site", "line").agg(F.count(F.lit(1)).alias("found")).filter(F.col("found") >= min_pages))
    share = F.col("found") / F.col("pages")
    often = saved(lines.join(pages, "_site").select("_site", "line", share.alias("share")).filter(
        F.col("share") > min(ratio, shared_ratio)), "frequent-lines")
    shared = often.filter(F.col("share") > shared_ratio).groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
    common = often.join(shared.filter("sites > 1"), "line", "left").filter(
        F.col("share") > F.when(F.col("sites").isNull(), ratio).otherwise(shared_ratio))
    return common.groupBy("_site").agg(F.collect_list("line").alias("_common"))


def drop_site_lines(docs: DataFrame, site: str = "source", ratio: float = 0.1, min_pages: int = 3,
                    shared_ratio: float = 0.05) -> DataFrame:
    """``docs`` without the lines that make up a site's boilerplate.

    A line is boilerplate where the pages of its site that hold it, divided by
    all pages of the site, exceed ``ratio``, and at least ``min_pages`` hold it.
    ``shared_ratio`` takes the place of ``ratio`` for a line that exceeds it in
    more than one site: pages of different sites seldom share what they tell.
    Lines are compared without outer spaces; blank lines always stay. A page
    left without lines has an empty text; a null text stays null; pages of a
    null site form one site. Pages of one site with the same text count as one
    page, so a story that a small site holds twice is no boilerplate; nor is what
    only two pages share, which may be two versions of a story. Adds
    ``lines_dropped``; ``n_chars``, where there is one, is the new length. Names
    that begin with an underscore are reserved.
    """
    common = saved(site_boilerplate(docs, site, ratio, min_pages, shared_ratio), "site-lines")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_common", _line_hash(x)), F.lit(False)))
    marked = docs.withColumn("_site", _site_key(site)).join(common, "_site", "left")
    marked = marked.withColumn("_kept", F.when(F.col("_common").isNotNull(), kept))
    dropped = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0))
    changed = marked.withColumn("lines_dropped", F.when(F.col("_kept").isNull(), 0).otherwise(dropped))
    changed = changed.withColumn("text", F.when(F.col("lines_dropped") > 0, F.array_join("_kept", "\n"))
                                 .otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, length).otherwise(F.col("n_chars")))
    return changed.select(*[c for c in docs.columns if c != "lines_dropped"], "lines_dropped")


def clean_corpus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``folder`` without the boilerplate lines of its source."""
    return drop_site_lines(spark.read.parquet(f"{folder}/documents.parquet"))
