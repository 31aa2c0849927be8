"""Token ids of a corpus in compact binary files, in the order of ``doc_id``.

A file holds the ids of neighbouring documents, one after another, as Simple-8b
words (:mod:`grantlake.llm.word_coding`)::

    magic | words | word index of each block | doc_id and ids of each document | lengths of these parts

All parts are arrays of little-endian 64-bit integers. Any document can be read
by itself: its ids lie in known blocks, and a block is decoded at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from grantlake.llm.packing import tokenizer_file, worker_tokenizer
from grantlake.llm.staging import new_folder, saved
from grantlake.llm.word_coding import BLOCK, decode, encode
from grantlake.llm.words import slices

MAGIC = b"TOKENS8B"
_TAIL = 5  # numbers at the end of a file: blocks, documents, those without doc_id, ids, words
_CHUNK = 128 * BLOCK  # ids coded or decoded at once

FILE_COLUMNS = "file string, number int, ids long"


class TokenFileWriter:
    """Writes documents to an open binary file."""

    def __init__(self, file: BinaryIO):
        self._file, self._rest, self._kept = file, [], 0
        self._offsets: list[np.ndarray] = []
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []
        self._words = 0
        file.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Add a document's ids (little-endian unsigned 32-bit); documents without ``doc_id`` come first."""
        self._doc_ids.append(doc_id)
        self._lengths.append(len(ids) // 4)
        self._rest.append(ids)
        self._kept += len(ids) // 4
        if self._kept >= _CHUNK:
            self._write_blocks(self._kept // BLOCK * BLOCK)

    def _write_blocks(self, n: int) -> None:
        data = b"".join(self._rest)
        for at in range(0, n, _CHUNK):
            words, offsets = encode(np.frombuffer(data, "<u4", min(_CHUNK, n - at), 4 * at))
            self._offsets.append(offsets + self._words)
            self._words += len(words)
            self._file.write(words.astype("<u8").tobytes())
        self._rest, self._kept = [data[4 * n :]], self._kept - n

    def finish(self) -> int:
        """Write what is left and the index; returns the number of ids."""
        self._write_blocks(self._kept)
        offsets = np.concatenate([*self._offsets, np.empty(0, np.int64)])
        nameless = self._doc_ids.count(None)
        tail = [len(offsets), len(self._lengths), nameless, sum(self._lengths), self._words]
        for part in (offsets, [x or 0 for x in self._doc_ids], self._lengths, tail):
            self._file.write(np.asarray(part, "<i8").tobytes())
        return sum(self._lengths)


def read_token_file(file: pa.NativeFile) -> Iterator[tuple[int | None, int, bytes]]:
    """``doc_id``, ids before it in the file, and ids of every document of a token file."""
    def numbers(at: int, n: int) -> np.ndarray:
        return np.frombuffer(file.read_at(8 * n, at), "<i8")

    if file.read_at(len(MAGIC), 0) != MAGIC:
        raise ValueError("not a token file")
    blocks, documents, nameless, ids, words = numbers(file.size() - 8 * _TAIL, _TAIL).tolist()
    index = len(MAGIC) + 8 * words
    offsets = np.append(numbers(index, blocks), words)
    doc_ids = numbers(index + 8 * blocks, documents).tolist()
    ends = np.cumsum(numbers(index + 8 * (blocks + documents), documents))
    at, start = 0, 0
    while at < documents:
        # As many documents as fit into a chunk, or a longer one.
        last = max(at + 1, int(np.searchsorted(ends, start + _CHUNK, "right")))
        first_block, end_block = start // BLOCK, -(-int(ends[last - 1]) // BLOCK)
        own = offsets[first_block : end_block + 1]
        data = np.frombuffer(file.read_at(8 * int(own[-1] - own[0]), len(MAGIC) + 8 * int(own[0])), "<u8")
        found = decode(data, own[:-1] - own[0], min(end_block * BLOCK, ids) - first_block * BLOCK).astype("<u4").tobytes()
        for k in range(at, last):
            low, high = (4 * (x - first_block * BLOCK) for x in (start, int(ends[k])))
            yield None if k < nameless else doc_ids[k], start, found[low:high]
            start = int(ends[k])
        at = last


def write_token_files(docs: DataFrame, folder: str, tokenizer_definition: str, end_id: int = 2) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to files below ``folder``, a URI that all executors reach.

    ``tokenizer_definition`` is the JSON text of a tokenizer that
    :class:`~grantlake.llm.packing.WordTokenizer` can use. ``end_id`` follows
    each document, so a null or empty text has one id. Documents are in the
    order of ``doc_id``, null first; rows of one ``doc_id`` are all kept, in an
    order that depends on their texts alone. Other columns are ignored. Returns
    ``file``, ``number`` (the files' order) and ``ids`` (how many a file holds).
    File names hold the task's attempt, and only files of finished tasks are
    returned, so a repeated task does no harm.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        batches = (x for x in batches if x.num_rows)
        first = next(batches, None)
        if first is None:
            return
        files, root = FileSystem.from_uri(folder)
        task, tokenizer = TaskContext.get(), worker_tokenizer(tokenizer_definition)
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        with files.open_output_stream(f"{root}/{name}", compression=None) as file:
            writer = TokenFileWriter(file)
            for batch in chain([first], batches):
                for i, j in slices(batch["text"]):
                    part = batch.slice(i, j - i)
                    for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.encode(part["text"])):
                        writer.add(doc_id, ids + end)
            total = writer.finish()
        yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([task.partitionId()], pa.int32()), pa.array([total])],
                              [x.split()[0] for x in FILE_COLUMNS.split(", ")])

    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    order = ["doc_id", "text_hash"]
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.withColumn("text_hash", F.xxhash64("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(ordered.select("doc_id", "text").mapInArrow(write, FILE_COLUMNS), "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document in ``files``.

    ``files`` is what :func:`write_token_files` returned; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                                   ["doc_id", "start", "ids"])

        for name, before in ((x["file"], x["before"]) for b in batches for x in b.to_pylist()):
            system, path = FileSystem.from_uri(name)
            rows, size = [], 0
            with system.open_input_file(path) as file:
                for doc_id, start, ids in read_token_file(file):
                    rows.append((doc_id, before + start, ids))
                    size += len(ids)
                    if size > 4 * _CHUNK or len(rows) == 5000:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    # One row per file, each of many megabytes.
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("number", "file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartitionByRange(max(1, files.count()), "number").mapInArrow(read, "doc_id long, start long, ids binary")


def store_corpus_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in ``folder`` as its token files hold it; ids as checksums."""
    target = new_folder(spark, "tokens")
    target = target if ":" in target.split("/")[0] else f"file://{target}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    files = write_token_files(docs, target, tokenizer_file("word_bpe_49k.json"))
    return read_documents(files).select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"),
                                        F.crc32("ids").alias("ids_crc32"))
