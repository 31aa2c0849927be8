"""Streaming landing watcher.

File observations ``(path, bytes, mtime, seen_at)`` arrive as a stream in
``seen_at`` order.  For each top-level ``.csv`` path the watcher emits each
new version once: a (path, mtime) whose mtime is above every mtime seen
for that path earlier.  Late observations of older versions and exact
repeats emit nothing.

State is one row per path: when it was last seen, the mtimes seen at that very
instant, and the greatest mtime before it. So a batch may end between two
observations of one instant. Each batch reads the state that the batch before it wrote
(``grantlake.streaming.sink``), so its cost does not grow with the stream's
age; a restart resumes from Spark's checkpoint without losing or repeating
versions.  With ``on_changes``,
each batch's new versions are handed to a callback (for example a
selective refresh) and the file snapshot is committed only after it
returns; it holds the mtime of each path's latest observation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.text import is_top_level_csv
from grantlake.operators.running import max_before
from grantlake.streaming.sink import append_new_rows, read_batch, read_batches, write_batch

DROPS_SCHEMA = "path string, bytes bigint, mtime timestamp, seen_at timestamp"
VERSIONS_SCHEMA = "path string, mtime timestamp, first_seen timestamp"
STATE_SCHEMA = "path string, earlier_mtime timestamp, seen_at timestamp, latest_mtimes array<timestamp>"


def new_versions(rows: DataFrame, known: DataFrame) -> DataFrame:
    """New (path, mtime) versions in ``rows``, given the state ``known`` of all rows before."""
    watched = rows.where(is_top_level_csv("path")).select("path", "mtime", "seen_at")
    prior = max_before(watched, "path", "seen_at", "mtime", "_prior_batch")
    state = known.select("path", "earlier_mtime", F.col("seen_at").alias("_latest"), "latest_mtimes")
    later = F.when(F.col("seen_at") > F.col("_latest"), F.array_max("latest_mtimes"))
    compared = prior.join(state, "path", "left").withColumn("_prior", F.greatest("_prior_batch", "earlier_mtime", later))
    repeated = (F.col("seen_at") == F.col("_latest")) & F.array_contains("latest_mtimes", F.col("mtime"))
    fresh = compared.where((F.col("_prior").isNull() | (F.col("mtime") > F.col("_prior"))) & ~F.coalesce(repeated, F.lit(False)))
    return fresh.groupBy("path", "mtime").agg(F.min("seen_at").alias("first_seen"))


def next_state(rows: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` after the observations ``rows``."""
    seen = rows.where(is_top_level_csv("path")).select("path", "seen_at", "mtime", F.lit(False).alias("earlier"))
    latest = known.select("path", "seen_at", F.explode("latest_mtimes").alias("mtime"), F.lit(False).alias("earlier"))
    earlier = known.where(F.col("earlier_mtime").isNotNull()).select(
        "path", "seen_at", F.col("earlier_mtime").alias("mtime"), F.lit(True).alias("earlier"))
    # One row per path and instant, so that a file seen very often is no heavy group.
    instants = (seen.unionByName(latest).unionByName(earlier).groupBy("path", "seen_at", "earlier")
                .agg(F.max("mtime").alias("_max"), F.collect_set("mtime").alias("_all")))
    last = instants.groupBy("path").agg(F.max("seen_at").alias("_last"))
    is_last = (F.col("seen_at") == F.col("_last")) & ~F.col("earlier")
    return (instants.join(last, "path").groupBy("path")
            .agg(F.max(F.when(~is_last, F.col("_max"))).alias("earlier_mtime"), F.max("_last").alias("seen_at"),
                 F.first(F.when(is_last, F.col("_all")), ignorenulls=True).alias("latest_mtimes")))


def watch(spark: SparkSession, source: DataFrame, out_dir: str,
          on_changes: Callable[[DataFrame, int], None] | None = None,
          commit_snapshot: Callable[[DataFrame, int], None] | None = None,
          trigger: dict | None = None):
    """Start the watcher on a streaming DataFrame of observations; returns the query."""
    results_dir = f"{out_dir}/versions"
    state_dir = f"{out_dir}/state"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = read_batch(session, state_dir, STATE_SCHEMA, batch_id - 1)
        write_batch(new_versions(batch, known), results_dir, batch_id)
        written = read_batch(session, results_dir, VERSIONS_SCHEMA, batch_id)
        if on_changes is not None and not written.isEmpty():
            on_changes(written, batch_id)
        write_batch(next_state(batch, known), state_dir, batch_id)
        if commit_snapshot is not None:
            state = read_batch(session, state_dir, STATE_SCHEMA, batch_id)
            commit_snapshot(state.select("path", F.array_max("latest_mtimes").alias("mtime")), batch_id)

    return (source.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def emitted_versions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the watcher has emitted so far."""
    return read_batches(spark, f"{out_dir}/versions", VERSIONS_SCHEMA)


def observation_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream of file observations from Parquet files in ``folder``."""
    reader = spark.readStream.schema(DROPS_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def watch_landing_stream(spark: SparkSession, landed_dir: str, lake_dir: str | None = None,
                         refresh_changes: bool = True) -> DataFrame:
    """Watch the landed observation log until caught up; return all new versions.

    Each batch of new versions triggers a selective refresh of what those
    files feed, and the file snapshot is committed after the batch succeeds.
    A later run only sees observations that the log has gained since.
    """
    from grantlake.plans.refresh import refresh_for_changes
    from grantlake.session import lake_dir_for
    from grantlake.sources.landing import Lake, Landing

    root = lake_dir_for(spark, landed_dir, lake_dir)
    lake = Lake(spark, root)
    landing = Landing(spark, landed_dir)
    out_dir = f"{root}/streams/watch_landing"
    append_new_rows(landing.file_drops, f"{out_dir}/observations")

    def on_changes(versions: DataFrame, batch_id: int) -> None:
        refresh_for_changes(spark, landing, lake, versions.select("path").distinct())

    def commit(snapshot: DataFrame, batch_id: int) -> None:
        lake.write(snapshot, "state", "file_snapshot")

    source = observation_stream(spark, f"{out_dir}/observations")
    query = watch(spark, source, out_dir, on_changes if refresh_changes else None, commit)
    query.awaitTermination()
    return emitted_versions(spark, out_dir)


WATCH_LANDING_STREAM_SQL = """
WITH w AS (SELECT * FROM file_drops WHERE position('/' IN path) = 0 AND lower(path) LIKE '%.csv'),
pairs AS (SELECT path, mtime, min(seen_at) AS first_seen FROM w GROUP BY path, mtime)
SELECT p.path, p.mtime, p.first_seen FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.path = p.path AND b.seen_at < p.first_seen
                                      AND b.mtime >= p.mtime)
"""
