"""Replay-safe micro-batch output without overwriting anything.

Each micro-batch writes its rows to ``batch=<id>/attempt=<uuid>`` and then
leaves a ``_COMMITTED_<uuid>`` marker in the batch folder.  A batch that
already has a committed attempt is not written again (a replayed batch
carries the same input, so its output is the same); an attempt that failed
before its marker is ignored by readers.  Readers take the committed attempt
of every batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from grantlake.sources.landing import list_names, touch


def _attempt(spark: SparkSession, path: str, batch_id: int) -> str | None:
    """The committed attempt of one batch."""
    markers = [n for n in list_names(spark, f"{path}/batch={batch_id}") if n.startswith("_COMMITTED_")]
    return min(markers)[len("_COMMITTED_"):] if markers else None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows unless an attempt of it is committed already."""
    if _attempt(df.sparkSession, path, batch_id):
        return
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}/batch={batch_id}/attempt={attempt}")
    touch(df.sparkSession, f"{path}/batch={batch_id}/_COMMITTED_{attempt}")


def read_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """Committed rows of one batch (none when it was never written)."""
    attempt = _attempt(spark, path, batch_id)
    if attempt is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed rows of all batches."""
    batches = [int(n.split("=", 1)[1]) for n in list_names(spark, path) if n.startswith("batch=")]
    folders = [f"{path}/batch={b}/attempt={a}" for b in sorted(batches) if (a := _attempt(spark, path, b))]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def append_new_rows(table: DataFrame, folder: str) -> None:
    """Add the rows of ``table`` that ``folder`` does not hold yet, as new files.

    A stream over ``folder`` then sees each row once, although the table is
    replaced as a whole whenever it grows. Repeated rows count.
    """
    spark = table.sparkSession
    if list_names(spark, folder):
        table = table.exceptAll(spark.read.schema(table.schema).parquet(folder))
        if table.isEmpty():
            return
    table.write.mode("append").parquet(folder)
