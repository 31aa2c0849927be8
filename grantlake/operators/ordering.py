"""File-order operators: first row per key and gap-free numbering.

Landed rows carry their position as ``(src_file, src_line)``; "file order"
means ascending file name, then line.  Both operators here are distributed:

* ``first_rows`` is a hash/sort aggregate with map-side partial aggregation,
  so a key holding a large share of the rows is combined before the shuffle
  instead of being sent to one task (a window over the key would not be).
* ``number_in_order`` assigns 1..n without gaps.  An un-partitioned
  ``row_number()`` would pull every row into one task; instead rows are cut
  into blocks of at most ``block_lines`` consecutive lines of one file, blocks
  are counted (one small row per block), block offsets are a running sum over
  that small table, and rows are numbered inside their block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_COL = "src_file"
LINE_COL = "src_line"
POSITION = (FILE_COL, LINE_COL)

# Lines per numbering block; a block is numbered by one window task.
DEFAULT_BLOCK_LINES = 1 << 20


def first_rows(df: DataFrame, keys: Sequence[str], values: Sequence[str],
               position: Sequence[str] = POSITION) -> DataFrame:
    """One row per key: the values of the key's earliest row in file order.

    Output columns: ``keys``, ``position`` (of that row), ``values``.
    """
    first = F.min(F.struct(*[F.col(c) for c in position], *[F.col(c) for c in values]))
    return (df.groupBy(*keys).agg(first.alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in (*position, *values)]))


def first_non_null(value: str, position: Sequence[str] = POSITION) -> Column:
    """Aggregate: the value of the earliest row (file order) where it is not null."""
    v = F.col(value)
    ordered = F.when(v.isNotNull(), F.struct(*[F.col(c) for c in position], v.alias("_v")))
    return F.min(ordered).getField("_v")


def number_in_order(df: DataFrame, out_col: str, file_col: str = FILE_COL,
                    line_col: str = LINE_COL, block_lines: int = DEFAULT_BLOCK_LINES,
                    out_type: str = "bigint") -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... without gaps in (file, line) order.

    ``(file_col, line_col)`` must be unique and non-null in ``df``.
    """
    block = F.floor(F.col(line_col) / F.lit(block_lines))
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(file_col, "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, "_block",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(file_col, "_block").orderBy(line_col)
    return (blocked.join(offsets, [file_col, "_block"])
            .withColumn(out_col, (F.col("_offset") + F.row_number().over(inside)).cast(out_type))
            .drop("_block", "_offset"))


def dense_ids_by_first_seen(df: DataFrame, code_col: str, id_col: str,
                            label_col: str | None = None, label_out: str | None = None,
                            position: Sequence[str] = POSITION,
                            out_type: str = "int") -> DataFrame:
    """One row per distinct non-null code with a dense id in first-seen order.

    With ``label_col``, also the first non-null label of the code (file order).
    Output: ``id_col``, ``code_col``, [``label_out``].
    """
    aggs = [F.min(F.struct(*[F.col(c) for c in position])).alias("_pos")]
    if label_col:
        aggs.append(first_non_null(label_col, position).alias(label_out or label_col))
    firsts = (df.where(F.col(code_col).isNotNull()).groupBy(code_col).agg(*aggs)
              .select("*", *[F.col(f"_pos.{c}").alias(c) for c in position]).drop("_pos"))
    numbered = number_in_order(firsts, id_col, position[0], position[1], out_type=out_type)
    cols = [id_col, code_col] + ([label_out or label_col] if label_col else [])
    return numbered.select(*cols)
