"""Search requests answered as a stream.

Requests are read with Structured Streaming; each micro-batch is answered
with the hybrid search against the current search table and appended to a
results table, one partition per batch id (replay-safe).  The checkpoint
makes a restart resume after the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantlake.plans.search import SearchIndex, hybrid, landed_index
from grantlake.streaming.sink import append_new_rows, read_batches, write_batch

QUERY_SCHEMA = ("query_id bigint, q string, k int, vector_only boolean, country string, "
                "year_min int, year_max int, q_embedding array<float>, asked_at timestamp")
RESULT_SCHEMA = ("query_id bigint, rank int, id string, project_id bigint, title string, "
                 "abstract string, country string, year int, similarity double, fused double")


def answer_stream(spark: SparkSession, requests: DataFrame, docs: DataFrame, out_dir: str,
                  trigger: dict | None = None, index: SearchIndex | None = None):
    """Start answering a streaming DataFrame of requests; returns the streaming query.

    The search index is built once and shared by all
    micro-batches.
    """
    index = index or SearchIndex(docs)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(hybrid(docs, batch, index), f"{out_dir}/results", batch_id)

    return (requests.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/results", RESULT_SCHEMA)


def request_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(QUERY_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_search_queries(spark: SparkSession, landed_dir: str,
                          lake_dir: str | None = None) -> DataFrame:
    """Answer the landed search requests as a stream; return all answers so far.

    A later run only answers requests that have landed since.
    """
    from grantlake.session import lake_dir_for
    from grantlake.sources.landing import Landing

    out_dir = f"{lake_dir_for(spark, landed_dir, lake_dir)}/streams/search"
    landing = Landing(spark, landed_dir)
    append_new_rows(landing.search_queries, f"{out_dir}/requests")
    query = answer_stream(spark, request_stream(spark, f"{out_dir}/requests"), landing.indexed_docs, out_dir,
                          index=landed_index(spark, landed_dir))
    query.awaitTermination()
    return answers(spark, out_dir)
