"""Search of one whole table for every row of another, block by block.

Both tables are dealt into blocks of many rows, stored once. Each task reads
some blocks of queries and passes a share of the searched table by them, keeping
only the best results so far. So what is shuffled grows with the tables and with
the results, not with the number of pairs, and no task holds a whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from grantlake.sources.landing import stored

BLOCK = "block"


class Search(Protocol):
    """The results so far of one block of queries."""

    def add(self, held: dict[str, pa.Array]) -> None: ...

    def found(self) -> pa.Table: ...


def as_lists(rows: pa.Table) -> Iterator[dict]:
    """One block that holds each column as a list."""
    yield {name: rows[name].combine_chunks() for name in rows.column_names}


def packed(rows: DataFrame, size: int, total: int, schema: str,
           pack: Callable[[pa.Table], Iterator[dict]] = as_lists) -> DataFrame:
    """``rows`` dealt into blocks of about ``size`` out of ``total``; ``pack`` turns a task's rows into lists per column."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        for i, block in enumerate(pack(pa.Table.from_batches(found)) if found else ()):
            lists = [pa.ListArray.from_arrays([0, len(x)], x) for x in block.values()]
            yield pa.record_batch([pa.array([TaskContext.get().partitionId() << 32 | i]), *lists], [BLOCK, *block])

    return rows.repartition(max(1, -(-total // size))).mapInArrow(work, f"{BLOCK} long, {schema}")


def in_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` as a stored table of blocks of about ``size`` rows, with a list for each column."""
    schema = ", ".join(f"`{f.name}` array<{f.dataType.simpleString()}>" for f in rows.schema.fields)
    return stored(packed(rows, size, rows.count(), schema), name)


def search_blocks(held: DataFrame, asked: DataFrame, begin: Callable[[dict[str, pa.Array]], Search], schema: str) -> DataFrame:
    """What each block of ``asked`` finds in each task's share of ``held``, two stored tables of blocks."""
    names = [[c for c in side.columns if c != BLOCK] for side in (held, asked)]
    shares = held.sparkSession.sparkContext.defaultParallelism

    def rows_of(batch: pa.RecordBatch, row: int, side: int) -> dict[str, pa.Array]:
        return {c: batch[f"{side}_{c}"][row].values for c in names[side]}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = {}
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch[BLOCK][row].as_py()
                if block not in searches:
                    searches[block] = begin(rows_of(batch, row, 1))
                searches[block].add(rows_of(batch, row, 0))
        for search in searches.values():
            yield from search.found().to_batches()

    left = held.select(*[held[c].alias(f"0_{c}") for c in names[0]]).coalesce(shares)
    right = asked.select(BLOCK, *[asked[c].alias(f"1_{c}") for c in names[1]])
    # Without this hint, Spark may send all queries through the driver.
    return left.crossJoin(right.hint("shuffle_replicate_nl")).mapInArrow(work, schema)


def first_of_each(rows: np.ndarray, keys: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Positions of the first ``counts[row]`` entries of each row, ordered by row and then by ``keys``."""
    order = np.lexsort((*reversed(keys), rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < counts[rows]]


def reached(scores: np.ndarray, bounds: np.ndarray, k: int) -> np.ndarray:
    """``bounds``, raised to the k-th highest score of the rows that have none yet."""
    unset = np.flatnonzero(np.isneginf(bounds))
    if unset.size and 0 < k < scores.shape[1]:
        bounds = bounds.copy()
        bounds[unset] = np.partition(scores[unset], scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    return bounds
