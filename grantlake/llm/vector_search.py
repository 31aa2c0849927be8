"""Exact top-k search over integer vectors by distributed histogram selection.

Every query is scored against every vector, block by block. A first histogram
of all scores shows, per query, which bin holds the k-th highest; that bin is
divided again until it is one score wide. A last pass returns what reaches the
k-th score and breaks ties by id. No pass sends more than k scores of a query
out of one task, and vectors are never copied for the blocks that they meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from grantlake.llm.staging import saved
from grantlake.operators.blocks import first_of_each, in_blocks, reached, search_blocks

_BINS = 128
_QUERIES, _VECTORS = 2048, 8192  # in a block
_AT_ONCE = 512  # queries of a block


def quantised(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null for a null vector or one with null or non-finite components."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, whole)


class _Best:
    """The k highest scores, from ``low`` on, of each query of a block; ties go to the smaller id."""

    def __init__(self, queries: dict[str, pa.Array], k: int, exact: type):
        self.ids, self.low, self.width, self.span = (np.array(queries[c]) for c in ("vec_id", "low", "width", "span"))
        self.vectors, self.lengths = self._by_length(queries, exact)
        self.k, self.exact = k, exact
        self.rows = self.others = self.scores = np.zeros(0, np.int64)

    @staticmethod
    def _by_length(table: dict[str, pa.Array], exact: type) -> tuple[dict, np.ndarray]:
        """Per length of vectors, their rows and their matrix."""
        vectors = table["vector"]
        lengths = vectors.value_lengths().to_numpy()
        found = {}
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            found[length] = rows, vectors.take(pa.array(rows)).flatten().to_numpy().astype(exact).reshape(len(rows), -1)
        return found, lengths

    def add(self, held: dict[str, pa.Array]) -> None:
        others, ids = self._by_length(held, self.exact)[0], held["vec_id"].to_numpy()
        # The lowest score that may still count, per query: its k-th so far.
        bounds = self.low.astype(float)
        last = np.flatnonzero(np.bincount(self.rows, minlength=len(self.ids)) >= self.k)
        if last.size:
            kth = np.searchsorted(self.rows, last, "right") - 1
            bounds[last] = np.maximum(bounds[last], self.scores[kth])
        full = np.isin(np.arange(len(self.ids)), last)
        rows, columns, values = [self.rows], [self.others], [self.scores]
        for length, (mine, a) in self.vectors.items():
            theirs, b = others.get(length, (None, None))
            if b is None:
                continue
            for start in range(0, len(mine), _AT_ONCE):
                part = mine[start:start + _AT_ONCE]
                scores = a[start:start + _AT_ONCE] @ b.T
                itself = np.intersect1d(self.ids[part], ids[theirs], assume_unique=True, return_indices=True)[1:]
                scores[itself] = -np.inf
                least = np.maximum(reached(scores, np.where(full[part], bounds[part], -np.inf), self.k), bounds[part])
                row, column = np.divmod(np.flatnonzero(scores >= least[:, None].astype(self.exact)), len(theirs))
                rows.append(part[row])
                columns.append(ids[theirs[column]])
                values.append(scores[row, column].astype(np.int64))
        rows, columns, values = map(np.concatenate, (rows, columns, values))
        kept = first_of_each(rows, [-values, columns], np.full(len(self.ids), self.k))
        self.rows, self.others, self.scores = rows[kept], columns[kept], values[kept]

    def found(self) -> pa.Table:
        return pa.table({"query_id": self.ids[self.rows], "vec_id": self.others, "score": self.scores})


class _Histogram(_Best):
    """How many of those scores fall into each bin of the query's range."""

    def found(self) -> pa.Table:
        above = self.scores - self.low[self.rows]
        inside = above < self.span[self.rows]
        found, counts = np.unique((self.rows * _BINS + above // self.width[self.rows])[inside], return_counts=True)
        return pa.table({"query_id": self.ids[found // _BINS], "bin": found % _BINS, "found": counts})


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of integers; other
    columns are ignored. Products must stay below 2**53. A query is not
    compared with the vector of its own id, nor with vectors of another length.
    Null vectors take no part; of rows with one ``vec_id`` the smallest vector
    counts. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores go to the smaller ``vec_id``.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.filter("size(vector) > 0").groupBy("vec_id").agg(F.min("vector").alias("vector"))

    vectors, queries = saved(usable(vectors), "vectors"), saved(usable(queries), "queries")
    norm = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x)
    limit = int(vectors.union(queries).agg(F.coalesce(F.max(norm), F.lit(0.0))).first()[0]) + 1
    exact = np.float32 if limit < 2**24 else np.float64  # holds every product and partial sum
    held = in_blocks(vectors, _VECTORS, "vectors")
    span = 2 * limit + 1  # of the scores that the next histogram divides
    width = -(-span // _BINS)
    ranges = queries.withColumns({"low": F.lit(-limit).cast("long"), "need": F.lit(k).cast("long")})

    def searched(search: type[_Best], schema: str) -> DataFrame:
        limits = {"width": F.lit(width).cast("long"), "span": F.lit(span).cast("long")}
        asked = in_blocks(ranges.drop("need").withColumns(limits), _QUERIES, "queries")
        return search_blocks(held, asked, lambda rows: search(rows, k, exact), schema)

    from_top = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    while True:
        counts = searched(_Histogram, "query_id long, bin long, found long")
        bins = (counts.groupBy("query_id", "bin").agg(F.sum("found").alias("found"))
                .withColumn("total", F.sum("found").over(from_top)))
        reached_bins = bins.join(ranges.select(F.col("vec_id").alias("query_id"), "need"), "query_id").filter(
            (F.col("total") >= F.col("need")) & (F.col("total") - F.col("found") < F.col("need")))
        # A query with fewer than k scores keeps its range, whose lower end lets all of them through.
        hit = reached_bins.select(F.col("query_id").alias("vec_id"), "bin", (F.col("total") - F.col("found")).alias("passed"))
        ranges = saved(ranges.join(hit, "vec_id", "left").select(
            "vec_id", "vector", (F.col("low") + F.coalesce("bin", F.lit(0)) * F.lit(width)).alias("low"),
            (F.col("need") - F.coalesce("passed", F.lit(0))).alias("need")), "ranges")
        if width == 1:
            break
        span, width = width, -(-width // _BINS)

    chosen = searched(_Best, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return chosen.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding in ``folder`` among all others."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_k(rows, rows.filter("vec_id % 20 = 0"), 20)
