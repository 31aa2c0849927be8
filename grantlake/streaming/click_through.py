"""Searches and clicks followed as two streams.

Spark joins the streams: each side waits in the state store for its partners, so
either may run ahead of the other, and both resume from their checkpoints. A
click belongs to its search if it came within half an hour of it. Matches and
searches are written as they come; the daily report reads what both streams have
written so far.

By default the state keeps every row, and the result does not depend on how rows
were dealt into batches. With ``max_delay`` it forgets rows that are older than
the slower stream by more than that; then rows that arrive out of order by more
than ``max_delay`` may be missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from grantlake.session import lake_dir_for
from grantlake.sources.landing import is_folder, path_exists

OWN_CLICK = "30 minutes"

SEARCHES = "query_id long, asked_at timestamp, vector_only boolean"
CLICKS = "query_id long, project_id long, clicked_at timestamp"
OWN_CLICKS = "query_id long, project_id long, waited double"


def own_clicks(searches: DataFrame, clicks: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Clicks on a document within half an hour of their search, with the seconds in between."""
    if max_delay:
        searches, clicks = searches.withWatermark("asked_at", max_delay), clicks.withWatermark("clicked_at", max_delay)
    asked = searches.select(F.col("query_id").alias("asked_id"), "asked_at")
    in_time = F.col("clicked_at").between(F.col("asked_at"), F.col("asked_at") + F.expr(f"INTERVAL {OWN_CLICK}"))
    waited = (F.unix_micros("clicked_at") - F.unix_micros("asked_at")) / 1_000_000
    return (clicks.where(F.col("project_id").isNotNull()).join(asked, (F.col("query_id") == F.col("asked_id")) & in_time)
            .select("query_id", "project_id", waited.alias("waited")))


def follow(searches: DataFrame, clicks: DataFrame, out_dir: str, max_delay: str | None = None,
           trigger: dict | None = None) -> list[StreamingQuery]:
    """Start following both streams; returns the running queries."""
    outputs = {"searches": searches.select("query_id", "asked_at", "vector_only"), "own_clicks": own_clicks(searches, clicks, max_delay)}
    return [rows.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .trigger(**(trigger or {"availableNow": True})).start() for name, rows in outputs.items()]


def _day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def daily_report(searches: DataFrame, matches: DataFrame) -> DataFrame:
    """Per day and kind of search: searches, those with an opened result, opened documents, mean wait for the first."""
    # A document opened again counts once.
    documents = matches.groupBy("query_id", "project_id").agg(F.min("waited").alias("waited"))
    opened = documents.groupBy("query_id").agg(F.count(F.lit(1)).alias("documents"), F.min("waited").alias("waited"))
    return searches.join(opened, "query_id", "left").groupBy(_day("asked_at").alias("day"), "vector_only").agg(
        F.count(F.lit(1)).alias("searches"), F.count("documents").alias("opened"),
        F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.avg("waited").alias("mean_wait"))


def report_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily report of all that both streams have written."""
    def written(name: str, schema: str) -> DataFrame:
        folder = f"{out_dir}/{name}"
        return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)

    return daily_report(written("searches", SEARCHES), written("own_clicks", OWN_CLICKS))


def table_stream(spark: SparkSession, landed_dir: str, name: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table, one file or a folder of files, as a stream of its files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{landed_dir}/{name}.parquet"
    return reader.parquet(path) if is_folder(spark, path) else reader.option("pathGlobFilter", f"{name}.parquet").parquet(landed_dir)


def stream_click_through(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Follow landed searches and clicks until both are read to their end; return the daily report.

    A later run only reads files that have landed since.
    """
    out_dir = f"{lake_dir_for(spark, landed_dir, lake_dir)}/streams/click_through"
    for query in follow(table_stream(spark, landed_dir, "search_queries", SEARCHES),
                        table_stream(spark, landed_dir, "search_clicks", CLICKS), out_dir):
        query.awaitTermination()
    return report_so_far(spark, out_dir)


STREAM_CLICK_THROUGH_SQL = """
WITH c AS (SELECT q.query_id, c.project_id, min(epoch_us(c.clicked_at) - epoch_us(q.asked_at)) / 1e6 AS waited
           FROM search_clicks c JOIN search_queries q ON q.query_id = c.query_id
           WHERE c.project_id IS NOT NULL AND c.clicked_at BETWEEN q.asked_at AND q.asked_at + INTERVAL 30 MINUTE
           GROUP BY q.query_id, c.project_id),
o AS (SELECT query_id, count(*) AS documents, min(waited) AS waited FROM c GROUP BY query_id)
SELECT CAST(asked_at AT TIME ZONE 'UTC' AS DATE) AS day, vector_only, count(*) AS searches, count(o.query_id) AS opened,
       CAST(coalesce(sum(documents), 0) AS BIGINT) AS documents, avg(waited) AS mean_wait
FROM search_queries q LEFT JOIN o ON o.query_id = q.query_id GROUP BY 1, 2
"""
