"""Running aggregates per key without one task per key.

``max_before`` gives each row the greatest value among rows of its key with
a strictly earlier timestamp.  A plain window partitioned by the key would
hold a hot key's whole history in one task; here the history is cut into
time blocks (default: days): block maxima are carried forward over a small
one-row-per-block table, and the exact in-block part is a window over
(key, block) only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, key: str, time_col: str, value_col: str, out_col: str,
               block: str = "day") -> DataFrame:
    """Add ``out_col`` = max(``value_col``) over rows of the same key with earlier ``time_col``."""
    blocked = df.withColumn("_blk", F.date_trunc(block, F.col(time_col))) \
                .withColumn("_t", F.unix_micros(F.col(time_col)))
    per_block = blocked.groupBy(key, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier_blocks = Window.partitionBy(key).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_block.select(key, "_blk", F.max("_bmax").over(earlier_blocks).alias("_carry"))
    in_block = Window.partitionBy(key, "_blk").orderBy("_t").rangeBetween(
        Window.unboundedPreceding, -1)
    return (blocked.withColumn("_inner", F.max(value_col).over(in_block))
            .join(carried, [key, "_blk"])
            .withColumn(out_col, F.greatest("_carry", "_inner"))
            .drop("_blk", "_t", "_carry", "_inner"))
