"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of a table makes one task do a third of the work.  ``split_join``
first finds the hot keys: keys holding more than ``share`` of the rows
(at most ``1 / share`` of them, so the list is small by construction).
Rows with a hot key are joined to a broadcast of just those keys'
dimension rows, and stay spread over all tasks.  Every other row takes
the ordinary join.  The result is the same as ``big.join(dim, key, how)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_HOT_SHARE) -> list:
    """Non-null keys holding more than ``share`` of the rows (at most ``1 / share`` keys)."""
    total = df.count()
    if total == 0:
        return []
    threshold = share * total
    counts = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > F.lit(threshold)))
    return [r[0] for r in counts.select(key).limit(int(1 / share) + 1).collect()]


def split_join(big: DataFrame, dim: DataFrame, key: str, how: str = "inner",
               share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """``big.join(dim, key, how)`` with hot keys joined to a broadcast of their dimension rows.

    ``dim`` must hold at most one row per key (a dimension).
    """
    if how not in ("inner", "left"):
        raise ValueError("split_join supports inner and left joins")
    hot = hot_keys(big, key, share)
    if not hot:
        return big.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    # At most 1 / share keys, one dimension row each: a bounded broadcast.
    hot_rows = big.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_rows = big.where(~F.coalesce(is_hot, F.lit(False))).join(dim.where(~is_hot), key, how)
    return hot_rows.unionByName(cold_rows)
