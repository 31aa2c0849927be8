"""Join documents whose word n-grams overlap, by a blocked sparse matrix product.

Documents are rows and n-grams columns of an incidence matrix; the product of
the matrix with its transpose counts what each pair shares. Only blocks of
documents that can be alike are multiplied:

1. Documents with the same set of n-grams become one row.
2. Documents that agree in one of 40 bands of five minimum hashes fall into one
   block, directly or through others. Two sets with a Jaccard similarity of 0.8
   agree nowhere with a probability of 1.2e-7, of 0.85 with 5e-11.
3. A large block is split into parts, and every pair of its parts is multiplied
   on its own, so memory stays bounded.
4. A pair is linked if its count reaches the bound that follows from both sizes.
   Each product keeps only enough links to join what belongs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from grantlake.llm.components import components
from grantlake.llm.shingles import WIDTH, mix, text_shingles
from grantlake.llm.staging import saved, setting

BANDS, BAND_HASHES = 40, 5

_FILTER_FROM = "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
_PART = 512  # documents of a block that are multiplied with as many others
_ROWS, _COLUMNS = 256, 4096  # of one dense piece of the matrix


class _Bands:
    """Keys under which sets of hashes meet if their minimum hashes agree in a band."""

    def __init__(self) -> None:
        factors = mix(np.arange(1, BANDS * BAND_HASHES + 1, dtype=np.uint64))
        self._factors = (factors >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        self._mixers = mix(np.arange(1, BAND_HASHES + 1, dtype=np.uint64) << np.uint64(20))
        self._numbers = mix(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(40))

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self._factors), 2**32 - 1, np.uint32)
        for k in range(0, len(short), 1024):
            np.minimum(least, (short[None, k : k + 1024] * self._factors).min(axis=1), out=least)
        rows = mix(least.astype(np.uint64)).reshape(BANDS, BAND_HASHES) * self._mixers
        return mix(rows.sum(axis=1, dtype=np.uint64) + self._numbers).view(np.int64)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the shingle set and the set's band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = _Bands()
        for batch in batches:
            sizes, digests, keys = [], [], []
            for shingles in text_shingles(batch["text"], width):
                own = np.unique(shingles)
                sizes.append(len(own))
                digests.append(blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                keys.append(bands.keys(own) if len(own) else None)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index that links join it to.

    Links are pairs with ``100 * intersection >= percent * union``.
    """
    sizes = np.array([len(x) for x in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    values, columns, found = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = found > 1
    kept = shared[columns]
    rows, columns = rows[kept], (np.cumsum(shared) - 1)[columns[kept]]
    by_column = np.argsort(columns, kind="stable")
    rows, columns = rows[by_column], columns[by_column]
    cuts = np.searchsorted(columns, np.arange(0, int(shared.sum()) + _COLUMNS, _COLUMNS))

    labels = np.arange(len(sets))
    links = []
    for first in range(0, len(sets), _ROWS):
        last = min(first + _ROWS, len(sets))
        # Sets beyond this size are too large to be like any of these rows.
        end = int(np.searchsorted(sizes * percent, sizes[last - 1] * 100, "right"))
        overlap = np.zeros((last - first, end - first), np.float32)
        for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
            piece = np.zeros((end - first, _COLUMNS), np.float32)
            inside = (rows[i:j] >= first) & (rows[i:j] < end)
            piece[rows[i:j][inside] - first, columns[i:j][inside] - k * _COLUMNS] = 1
            overlap += piece[: last - first] @ piece.T
        least = percent * (sizes[first:last, None] + sizes[None, first:end])
        a, b = np.nonzero((100 + percent) * overlap.astype(np.int64) >= least)
        links.append(np.stack([a + first, b + first]))
    a, b = np.concatenate(links, axis=1)
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
        if (labels == before).all():
            break
    result = np.empty(len(sets), np.int64)
    result[order] = order[labels]
    return result


def _products(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that join what belongs together in each pair of parts.

    ``members`` has ``block``, ``part``, ``parts``, ``node`` and ``text``.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(x).tobytes() for x in text_shingles(batch["text"], width)]
            yield pa.record_batch([*(batch[c] for c in ("block", "part", "parts", "node")), pa.array(sets, pa.binary())],
                                  ["block", "part", "parts", "node", "shingles"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sets in _by_product(batches):
            group = linked_groups(sets, percent)
            nodes = np.array(nodes)
            joined = nodes[group] != nodes
            yield pa.record_batch([pa.array(nodes[joined]), pa.array(nodes[group][joined])], ["a", "b"])

    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = (members.mapInArrow(hashed, "block long, part int, parts int, node long, shingles binary")
             .withColumn("other", others)
             .filter((F.col("parts") == 1) | (F.col("part") != F.col("other")))
             .select("block", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "node", "shingles"))
    keys = ["block", "i", "j"]
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(multiply, "a long, b long")


def _by_product(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Nodes and sets of each run of rows with equal ``block``, ``i`` and ``j``."""
    current, nodes, sets = None, [], []
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("block", "i", "j", "node")), batch["shingles"])
        for *key, node, shingles in rows:
            if key != current:
                if len(nodes) > 1:
                    yield nodes, sets
                current, nodes, sets = key, [], []
            nodes.append(node)
            sets.append(np.frombuffer(shingles.as_buffer(), np.uint64))
    if len(nodes) > 1:
        yield nodes, sets


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = WIDTH) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the sets of their ``width``-word shingles have
    ``100 * intersection >= percent * union``, ``percent`` being 80 or more.
    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included. A text of fewer words is one shingle; null, empty and blank texts
    have none and are linked with nothing. Repeated rows stay; different texts
    of one ``doc_id`` count as one document where they are linked.
    """
    if not 80 <= percent <= 100:
        raise ValueError("percent must lie between 80 and 100")
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = saved(_signed(docs, width), "signed")
    classes = saved(signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")

    first = signed.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    bands = first.select(F.explode("bands").alias("band"), F.col("doc_id").alias("node"))
    least = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("most")).filter("b < most")
    blocks = saved(components(bands.join(least, "band").select(F.col("node").alias("a"), "b")), "blocks")

    parts = blocks.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / _PART).cast("int").alias("parts"))
    members = saved(blocks.join(parts, "component").select(
        F.col("component").alias("block"), F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), "parts", "node"),
        "members")
    texts = docs.join(members.filter("parts > 0"), F.col("doc_id") == F.col("node")).select(
        "block", "part", "parts", "node", "text")
    # Few texts are in a block: a Bloom filter of their ids keeps the others out of the shuffle.
    with setting(docs.sparkSession, _FILTER_FROM, "0"):
        links = saved(_products(texts, width, percent), "products")
    joined = components(links).select("node", F.col("component").alias("component_id"))

    named = classes.join(joined, "node", "left").select("digest", F.coalesce("component_id", "node").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, for each group of near duplicates.

    ``settings`` are those of :func:`near_duplicates`. Each text is judged by
    itself: different texts of one ``doc_id`` are different documents, and a null
    ``doc_id`` counts as the largest. Of rows with the same ``doc_id`` and text
    one stays. Documents without words stay. ``_document`` is a reserved name.
    """
    named = docs.withColumn("_document", F.xxhash64("doc_id", "text"))
    found = saved(near_duplicates(named.select(F.col("_document").alias("doc_id"), "text"), **settings)
                  .groupBy(F.col("doc_id").alias("_document")).agg(
                      F.min("component_id").alias("component"), F.count(F.lit(1)).alias("rows")), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_document")
    first = named.select("doc_id", "_document").join(found, "_document").groupBy("component").agg(
        F.min(order).getField("_document").alias("_document"))
    kept = named.join(saved(first.select("_document"), "kept"), "_document", "left_semi")
    if not found.filter("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["_document"])
    return kept.select(*docs.columns)


def link_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
