"""Pairs of members that share groups, without all-pairs blow-up in big groups.

Counting, for every pair of members, the groups they share is a self-join
on the group key; its cost is the sum of squared group sizes, so one group
holding a large share of the rows would dominate (and land in one task).
``shared_group_pairs`` splits groups by size:

* groups with at most ``large_group_size`` members emit their pairs
  directly (at most ``large_group_size**2 / 2`` per group);
* members of larger groups are never paired inside the group.  A pair that
  shares a large group can only reach ``min_shared >= 2`` if it also shares
  another group, so such pairs are found either from a small group they
  share, or from a pair of large groups they both belong to (every pair
  emitted that way is a result pair).  Shared large groups are then counted
  with equi-joins on (group, member).

The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.operators.skew import split_join

DEFAULT_LARGE_GROUP_SIZE = 2000


def shared_group_pairs(memberships: DataFrame, group_col: str, member_col: str,
                       min_shared: int = 2, large_group_size: int = DEFAULT_LARGE_GROUP_SIZE,
                       out_a: str = "member_a", out_b: str = "member_b",
                       out_count: str = "shared") -> DataFrame:
    """Unordered member pairs (a < b) sharing at least ``min_shared`` distinct groups."""
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    g, m = group_col, member_col
    links = (memberships.select(g, m).where(F.col(g).isNotNull() & F.col(m).isNotNull())
             .distinct())
    sizes = links.groupBy(g).agg(F.count(F.lit(1)).alias("_size"))
    # A single group may hold a large share of all memberships.
    sized = split_join(links, sizes, g)
    small = sized.where(F.col("_size") <= large_group_size).select(g, m)
    large = sized.where(F.col("_size") > large_group_size).select(g, m)

    def pairs_within(df: DataFrame, key: list[str]) -> DataFrame:
        left = df.select(*key, F.col(m).alias("_a"))
        right = df.select(*key, F.col(m).alias("_b"))
        return left.join(right, key).where(F.col("_a") < F.col("_b"))

    small_counts = pairs_within(small, [g]).groupBy("_a", "_b").agg(
        F.count(F.lit(1)).alias("_small"))
    if large.isEmpty():
        return (small_counts.where(F.col("_small") >= min_shared)
                .select(F.col("_a").alias(out_a), F.col("_b").alias(out_b),
                        F.col("_small").cast("bigint").alias(out_count)))

    # Pairs of large groups per member, then members paired inside each such pair.
    lg1 = large.select(m, F.col(g).alias("_g1"))
    lg2 = large.select(m, F.col(g).alias("_g2"))
    group_pairs = lg1.join(lg2, m).where(F.col("_g1") < F.col("_g2"))
    from_large = pairs_within(group_pairs, ["_g1", "_g2"]).select("_a", "_b")

    candidates = small_counts.select("_a", "_b").unionByName(from_large).distinct()
    shared_large = (candidates
                    .join(large.select(F.col(m).alias("_a"), F.col(g).alias("_g")), "_a")
                    .join(large.select(F.col(m).alias("_b"), F.col(g).alias("_g")), ["_g", "_b"])
                    .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_large")))
    total = (F.coalesce(F.col("_small"), F.lit(0)) + F.coalesce(F.col("_large"), F.lit(0)))
    return (candidates.join(small_counts, ["_a", "_b"], "left")
            .join(shared_large, ["_a", "_b"], "left")
            .select(F.col("_a").alias(out_a), F.col("_b").alias(out_b),
                    total.cast("bigint").alias(out_count))
            .where(F.col(out_count) >= min_shared))
