"""Search quality per mode, judged by the results that users opened."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.plans.search import SearchIndex, filtered_vector_hits, hybrid, keyword_hits, landed_index, valid_queries
from grantlake.session import lake_dir_for
from grantlake.sources.landing import Lake, Landing

MODES = ("keyword", "vector", "hybrid")


def judged_queries(queries: DataFrame, clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid requests with at least one opened result, and those results: ``(query_id, project_id)``."""
    vector = F.col("q_embedding")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    opened = clicks.where(F.col("project_id").isNotNull()).select("query_id", "project_id").distinct()
    judged = valid_queries(queries).where(usable).join(opened, "query_id", "left_semi")
    return judged.withColumn("vector_only", F.lit(False)), opened


def mode_hits(docs: DataFrame, judged: DataFrame, opened: DataFrame, index: SearchIndex | None = None) -> DataFrame:
    """Each mode's hits for the judged requests, with ``opened`` where a user opened them."""
    found = {"keyword": keyword_hits(docs, judged, index), "vector": filtered_vector_hits(docs, judged),
             "hybrid": hybrid(docs, judged, index)}
    hits = reduce(DataFrame.unionByName, [found[mode].select(F.lit(mode).alias("mode"), "query_id", "rank", "project_id") for mode in MODES])
    return hits.join(opened.withColumn("opened", F.lit(True)), ["query_id", "project_id"], "left").select(
        "mode", "query_id", "rank", "project_id", F.coalesce("opened", F.lit(False)).alias("opened"))


def mode_quality(hits: DataFrame, judged: DataFrame) -> DataFrame:
    """Per mode: precision at k and reciprocal rank of the first opened hit, over all judged requests."""
    modes = F.explode(F.array(*[F.lit(m) for m in MODES])).alias("mode")
    per_query = hits.where("opened").groupBy("mode", "query_id").agg(F.count(F.lit(1)).alias("_found"), F.min("rank").alias("_first"))
    found = F.coalesce("_found", F.lit(0))
    rated = judged.select("query_id", "k", modes).join(per_query, ["mode", "query_id"], "left").groupBy("mode").agg(
        F.count(F.lit(1)).alias("queries"), F.avg(found / F.col("k")).alias("precision_at_k"),
        F.avg(F.coalesce(F.lit(1.0) / F.col("_first"), F.lit(0.0))).alias("reciprocal_rank"),
        F.count_if(found == 0).alias("unopened"))
    # Modes have their row even when no request can be judged.
    every = judged.sparkSession.createDataFrame([(m,) for m in MODES], "mode string")
    return every.join(rated, "mode", "left").select(
        "mode", F.coalesce("queries", F.lit(0)).alias("queries"), "precision_at_k", "reciprocal_rank",
        F.coalesce("unopened", F.lit(0)).alias("unopened"))


def search_click_feedback(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the judged hits of all modes as a table and report each mode's quality."""
    landing = Landing(spark, landed_dir)
    judged, opened = judged_queries(landing.search_queries, landing.search_clicks)
    lake = Lake(spark, lake_dir_for(spark, landed_dir, lake_dir))
    hits = mode_hits(landing.indexed_docs, judged, opened, landed_index(spark, landed_dir))
    return mode_quality(lake.write(hits, "search", "judged_hits"), judged)
