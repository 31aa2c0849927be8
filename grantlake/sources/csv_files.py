"""Landing CSV files: exact line numbers, landed rows, and folder inventory.

``read_lines`` turns text files into ``(src_file, line_no, line)`` rows.
Files are read split by split (large files in parallel); each line is
numbered inside its split in read order, and each split is offset by the
line counts of the earlier splits of the same file (a small table with one
row per split).  No file is funnelled through a single task.

``landed_rows`` pivots parsed fields (``csv_text.parse_lines``) back into
one row per data line with a column per header name, in the layout of the
landed tables (``src_file``, ``src_line``).  ``folder_inventory`` lists a
landing folder with the binary-file source, reading file metadata only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.sources.csv_text import parse_lines


def relative_path(path_col: F.Column, folder: str) -> F.Column:
    """Path below ``folder``; file paths come back as URIs (file:/..., s3a://...)."""
    prefix = folder.rstrip("/").split("://")[-1].lstrip("/") + "/"
    pos = F.instr(path_col, prefix)
    return F.when(pos > 0, path_col.substr(pos + F.lit(len(prefix)), F.lit(1 << 30))) \
        .otherwise(path_col)


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(src_file, line_no, line) for every line of the files below ``folder``."""
    raw = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
           .text(folder)
           .select(relative_path(F.col("_metadata.file_path"), folder).alias("src_file"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.col("value").alias("line")))
    sizes = raw.groupBy("src_file", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("src_file").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("src_file", "_split",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("src_file", "_split").orderBy("_seq")
    return (raw.withColumn("_i", F.row_number().over(inside))
            .join(offsets, ["src_file", "_split"])
            .select("src_file", (F.col("_offset") + F.col("_i")).cast("bigint").alias("line_no"),
                    "line"))


def canonical_column(name: F.Column) -> F.Column:
    """Header spelling used in landed tables: any case of 'projectid' becomes 'projectID'."""
    return F.when(F.lower(name) == "projectid", F.lit("projectID")).otherwise(name)


def landed_rows(cells: DataFrame) -> DataFrame:
    """One row per accepted data line: a column per header name, plus src_file, src_line.

    ``src_line`` is the 1-based data line (the header is line 0).  The set
    of header names is small (it bounds the pivot) and is read first.
    """
    named = cells.withColumn("column_name", canonical_column(F.col("column_name")))
    names = sorted(r[0] for r in named.select("column_name").distinct().collect())
    wide = (named.groupBy("src_file", "line_no").pivot("column_name", names)
            .agg(F.first("value")))
    return wide.select(*[F.col(f"`{n}`") for n in names], "src_file",
                       (F.col("line_no") - 1).alias("src_line"))


def landed_rows_from_lines(lines: DataFrame) -> DataFrame:
    """Raw CSV lines straight to landed rows (tolerant parse, then pivot)."""
    return landed_rows(parse_lines(lines))


def folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """(path, bytes, mtime) of every file below ``folder``; contents are not read.

    The binary-file source skips empty and '_'-prefixed files.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select(relative_path(F.col("path"), folder).alias("path"),
                    F.col("length").alias("bytes"), F.col("modificationTime").alias("mtime")))


def csv_landed_rows(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Landed rows rebuilt from the landed raw CSV lines (``csv_lines``)."""
    from grantlake.sources.landing import Landing
    return landed_rows_from_lines(Landing(spark, landed_dir).csv_lines)
