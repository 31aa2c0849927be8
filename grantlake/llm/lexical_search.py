"""Ranked keyword search with MaxScore and bounds for pairs of terms.

Documents are indexed in blocks. Per block, a term's list has the documents that
hold it. For neighbouring common terms of a query, the highest score that they
reach together in one document is stored too. A query starts with its common
terms: while the best they can add up to, pair by pair, stays below the score
that a document needs, no document is looked at for their sake. Two common terms
seldom peak in the same document, so pairs allow more to be skipped than single
terms do. What is skipped cannot be among the results, which are exact.

A document's score is the sum over the query's different terms of
``weight * ((10**9 * tf) div (1000 * tf + 8 * m))``, with
``weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
``m = 10 + (90 * n * N) div L``; N counts the documents with terms, L all their
terms and n those of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from grantlake.llm.staging import saved
from grantlake.llm.words import coded_words, slices

_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BLOCK_BYTES = 8_000_000
_TERMS_AT_ONCE = 100_000  # of all queries that are answered in one pass over the index

INDEX_COLUMNS = "block long, term string, df long, words long, docs binary, counts binary"


def _plain_bytes() -> np.ndarray:
    """Each byte of a text as it counts for terms: ``A-Z`` lower-case, what separates terms a space."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if not chr(b).isalnum()]] = 32
    return table


_PLAIN = _plain_bytes()


def _plain_texts(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    plain = _PLAIN[np.frombuffer(data, np.uint8)].tobytes() if data else b""
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(plain)], offset=texts.offset).cast(pa.string())


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """``values`` between neighbouring ``bounds`` as binary strings."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())])


def _index_block(block: int, doc_ids: np.ndarray, texts: pa.Array) -> pa.RecordBatch:
    """One row per term of some documents, and one without a term for the documents themselves."""
    terms, codes, at = coded_words(_plain_texts(texts))
    texts_of_words = np.repeat(np.arange(len(texts)), np.diff(at))
    if "" in terms:
        real = codes != terms.index("")
        codes, texts_of_words = codes[real], texts_of_words[real]
    found, counts = np.unique(codes.astype(np.int64) * len(texts) + texts_of_words, return_counts=True)
    used, first = np.unique(found // len(texts), return_index=True)
    bounds = np.append(first, len(found))
    lengths = np.bincount(texts_of_words, minlength=len(texts))
    words = np.add.reduceat(counts, first) if len(first) else first
    return pa.record_batch([
        pa.array(np.full(len(used) + 1, block)),
        pa.array([None, *(terms[x] for x in used)], pa.string()),
        pa.array(np.insert(np.diff(bounds), 0, np.count_nonzero(lengths))),
        pa.array(np.insert(words, 0, lengths.sum())),
        pa.concat_arrays([pa.array([doc_ids.tobytes()], pa.binary()), _packed((found % len(texts)).astype("<i4"), bounds)]),
        pa.concat_arrays([pa.array([lengths.astype("<i8").tobytes()], pa.binary()), _packed(counts.astype("<i4"), bounds)]),
    ], [x.split()[0] for x in INDEX_COLUMNS.split(", ")])


def index_documents(docs: DataFrame) -> DataFrame:
    """An inverted index of ``docs`` (``doc_id``, ``text``), as a table in the shared folder.

    It has one row per block of documents and term. Whole texts are indexed.
    Null and empty texts have no terms; rows with a null ``doc_id`` are ignored;
    repeated rows are documents of their own. Other columns are ignored.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, j in slices(batch["text"], _BLOCK_BYTES):
                yield _index_block(block, batch["doc_id"].slice(i, j - i).to_numpy(), batch["text"].slice(i, j - i))
                block += 1

    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return saved(rows.mapInArrow(build, INDEX_COLUMNS), "term-index")


@dataclass
class _Query:
    """A query's terms by number, the most common first, and the best documents so far."""

    item_id: int | None
    terms: list[int]
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    doc_ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def pairs(self) -> list[tuple[int, int]]:
        return list(zip(self.terms[::2], self.terms[1::2]))


@dataclass
class _Block:
    """The documents of a block, and per term number who holds it and the score it adds."""

    doc_ids: np.ndarray
    lists: dict[int, tuple[np.ndarray, np.ndarray]]
    most: dict[int, int]
    together: dict[tuple[int, int], int]

    def bounds(self, query: _Query) -> tuple[list[int], list[int]]:
        """The query's terms in this block, and what all before each of them can add to a document at most."""
        terms, bounds, total = [], [0], 0
        for pair in [*query.pairs(), *([(query.terms[-1],)] if len(query.terms) % 2 else [])]:
            held = [t for t in pair if t in self.most]
            for t in held:
                terms.append(t)
                bounds.append(total + self.most[t])
            if len(held) == 2:
                bounds[-1] = total + max(self.most[held[0]], self.most[held[1]], self.together.get(pair, 0))
            total = bounds[-1]
        return terms, bounds


def _blocks(batches: Iterator[pa.RecordBatch], weights: np.ndarray, n_docs: int, n_words: int) -> Iterator[tuple[int, _Block]]:
    """Blocks from rows sorted by ``block`` and ``number``; the documents' row, number -1, comes first."""
    name, block, size = None, None, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != name:
                if block:
                    yield name, block
                name, block = row["block"], _Block(np.frombuffer(row["docs"], "<i8"), {}, {}, {})
                size = 10 + 90 * np.frombuffer(row["counts"], "<i8") * n_docs // max(n_words, 1)
            elif row["other"] is not None:
                block.together[row["number"], row["other"]] = row["score"]
            else:
                docs, tf = np.frombuffer(row["docs"], "<i4"), np.frombuffer(row["counts"], "<i4").astype(np.int64)
                scores = weights[row["number"]] * (1_000_000_000 * tf // (1000 * tf + 8 * size[docs]))
                block.lists[row["number"]], block.most[row["number"]] = (docs, scores), int(scores.max())
    if block:
        yield name, block


def _joint_scores(block: _Block, pairs: list[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
    """For each pair of terms that share a document, the highest sum of their scores in one."""
    added = np.zeros(len(block.doc_ids), np.int64)
    for a, b in pairs:
        if a in block.lists and b in block.lists:
            (docs, scores), (others, more) = block.lists[a], block.lists[b]
            added[docs] = scores + 1
            both = added[others] > 0
            if both.any():
                yield a, b, int((added[others] + more)[both].max()) - 1
            added[docs] = 0


def _rank(block: _Block, query: _Query, k: int) -> None:
    """Take a block's documents into account for a query."""
    terms, bounds = block.bounds(query)
    needed = int(query.scores[-1]) if len(query.scores) == k else 1
    optional = int(np.searchsorted(np.maximum.accumulate(bounds), needed)) - 1
    if optional >= len(terms):
        return
    scores = np.zeros(len(block.doc_ids), np.int64)
    for t in terms[optional:]:
        docs, added = block.lists[t]
        scores[docs] += added
    found = np.flatnonzero((scores > 0) & (scores + bounds[optional] >= needed))
    if not len(found):
        return
    for t in terms[:optional]:
        docs, added = block.lists[t]
        scores[docs] += added
    found = found[scores[found] >= needed]
    scores, doc_ids = np.append(query.scores, scores[found]), np.append(query.doc_ids, block.doc_ids[found])
    best = np.lexsort((doc_ids, -scores))[:k]
    query.scores, query.doc_ids = scores[best], doc_ids[best]


def query_terms(text: Column) -> Column:
    """The different terms of a text."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.regexp_extract_all(lower, F.lit(_TERM), 0))


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``index`` for each query (``item_id``, ``text``), as many as score above 0.

    ``index`` comes from :func:`index_documents`. Returns ``item_id``, ``rank``
    (from 1), ``doc_id`` and ``score``; equal scores go to the smaller
    ``doc_id``. Texts of one ``item_id`` are one query, also those of a null one.
    Null and empty texts find nothing. Other columns are ignored. Queries are
    answered in passes of about 100,000 terms, whose terms every task holds.
    """
    spark = index.sparkSession
    asked = saved(queries.select("item_id", F.explode(query_terms(F.col("text"))).alias("term")).distinct(), "asked-terms")
    totals = index.filter("term is null").agg(F.sum("df"), F.sum("words")).first()
    passes = -(-asked.count() // _TERMS_AT_ONCE)
    answers = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(passes if totals[0] else 0):
        own = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
        answers = answers.unionByName(_answers(index, own, totals[0], totals[1], k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return answers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _answers(index: DataFrame, asked: DataFrame, n_docs: int, n_words: int, k: int) -> DataFrame:
    """The ``k`` best documents that each task finds for the queries in ``asked`` (``item_id``, ``term``)."""
    spark = index.sparkSession
    # At most the terms of one pass.
    held = saved(index.join(F.broadcast(asked.select("term").distinct()), "term"), "asked-lists")
    df = sorted(map(tuple, held.groupBy("term").agg(F.sum("df")).collect()), key=lambda x: (-x[1], x[0]))
    numbers = {term: i for i, (term, _) in enumerate(df)}
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for _, n in df], np.int64)
    terms: dict[int | None, list[int]] = {}
    for item_id, term in asked.collect():
        if term in numbers:
            terms.setdefault(item_id, []).append(numbers[term])
    queries = [(item_id, sorted(own)) for item_id, own in terms.items()]
    pairs = sorted({pair for item_id, own in queries for pair in _Query(item_id, own).pairs()})

    def join_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, block in _blocks(batches, weights, n_docs, n_words):
            a, b, score = (pa.array(x, pa.int64()) for x in (list(zip(*_joint_scores(block, pairs))) or [(), (), ()]))
            yield pa.record_batch([pa.array([name] * len(a), pa.int64()), a, b, score], ["block", "number", "other", "score"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [_Query(*x) for x in queries]
        for _, block in _blocks(batches, weights, n_docs, n_words):
            for query in own:
                _rank(block, query, k)
        rows = [(q.item_id, d, s) for q in own for d, s in zip(q.doc_ids.tolist(), q.scores.tolist())]
        yield pa.record_batch([pa.array([x[i] for x in rows], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])

    def by_block(rows: DataFrame, work: Callable, schema: str) -> DataFrame:
        order = ["block", F.col("number"), F.asc_nulls_first("other")]
        return rows.repartition("block").sortWithinPartitions(*order).mapInArrow(work, schema)

    named = spark.createDataFrame(list(numbers.items()) or [("", 0)], "term string, number long")
    none = F.lit(None).cast("long")
    lists = held.join(F.broadcast(named), "term").select("block", "number", "docs", "counts").unionByName(
        index.filter("term is null").select("block", F.lit(-1).cast("long").alias("number"), "docs", "counts")).withColumns(
        {"other": none, "score": none})
    joint = saved(by_block(lists, join_scores, "block long, number long, other long, score long"), "joint-scores")
    return saved(by_block(lists.unionByName(joint, allowMissingColumns=True), answer, "item_id long, doc_id long, score long"), "answers")


def search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents in ``folder`` for every benchmark item."""
    docs, items = (spark.read.parquet(f"{folder}/{x}.parquet") for x in ("documents", "benchmark"))
    return search(index_documents(docs), items)
