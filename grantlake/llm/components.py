"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from grantlake.llm.staging import saved


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is joined to) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps until nothing changes (Kiveris et al., 2014): each node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows. The number of rounds grows with the logarithm of the longest path.
    A node with very many neighbours is only aggregated and joined, never
    gathered. Edges of a node to itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    state = None
    while True:
        links = saved(links, "links")
        found = links.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first()
        if found == state or not found[0]:
            return links.select(a.alias("node"), b.alias("component")).union(links.select(b, b)).distinct()
        state = found
        both = links.union(links.select(b, a))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        links = both.join(least, "a").filter(b > a).select(b.alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.when(b == F.col("least"), a).otherwise(b).alias("a"),
                                               F.col("least").alias("b"))
                 .union(least).distinct())
