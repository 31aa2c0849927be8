"""Land a folder of CSV files as Parquet tables, quoted line breaks included.

Files belong to a dataset by name: ``project.csv`` and ``project-2021-03.csv``
both hold projects. Spark's CSV reader parses each file as one stream, since a
quoted field may hold line breaks; many files are read side by side.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from grantlake.sources.csv_files import relative_path
from grantlake.sources.csv_text import split_fields
from grantlake.sources.landing import LANDED_DATASETS

_RECORD = "_record"
HEADER_READERS = 32  # files whose first line is read at the same time


def dataset_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Landed table name -> its CSV files anywhere below ``folder``."""
    names = {dataset.lower(): table for table, dataset in LANDED_DATASETS.items()}
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    entries = root.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(root, True)
    found: dict[str, list[str]] = {}
    while entries.hasNext():
        path = entries.next().getPath()
        base, _, suffix = path.getName().lower().rpartition(".")
        table = names.get(base.split("-")[0])
        if suffix == "csv" and table:
            found.setdefault(table, []).append(path.toString())
    return found


def header_of(spark: SparkSession, path: str) -> tuple[str, tuple[str, ...]]:
    """Delimiter and column names of one CSV file; only its first line is read."""
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = jpath.getFileSystem(spark._jsc.hadoopConfiguration()).open(jpath)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine() or ""
    finally:
        stream.close()
    delimiter = ";" if ";" in line else ","
    return delimiter, tuple(next(csv.reader([line.lstrip("\ufeff")], delimiter=delimiter), ()))


def _column_names(header: tuple[str, ...]) -> list[str]:
    """Names as landed; blank and repeated ones become ``_c<position>``."""
    names: list[str] = []
    for i, name in enumerate(header):
        name = "projectID" if name.lower() == "projectid" else name
        repeated = name.lower() in (n.lower() for n in names)
        names.append(f"_c{i}" if repeated or not name.strip() else name)
    return names


def _records(spark: SparkSession, folder: str, paths: list[str], delimiter: str,
             header: tuple[str, ...]) -> DataFrame:
    """Records of files that share one header, with ``too_long`` for those with surplus fields."""
    names = _column_names(header)
    schema = StructType()
    for name in [*names, _RECORD]:
        schema = schema.add(name, StringType())
    rows = (spark.read.schema(schema)
            .options(header=True, sep=delimiter, quote='"', escape='"', multiLine=True,
                     mode="PERMISSIVE", columnNameOfCorruptRecord=_RECORD)
            .csv(paths))
    # The reader keeps the text of records whose field count differs from the header's.
    fields = F.size(split_fields(F.col(_RECORD), F.lit(delimiter)))
    values = [F.nullif(F.col(f"`{name}`"), F.lit("")).alias(name) for name in names]
    return rows.select(
        *values, relative_path(F.col("_metadata.file_path"), folder).alias("src_file"),
        F.monotonically_increasing_id().alias("src_line"),
        (F.col(_RECORD).isNotNull() & (fields > len(names))).alias("too_long"))


def land_csv_folder(spark: SparkSession, folder: str, landed_dir: str) -> DataFrame:
    """Write every known dataset below ``folder`` to ``<landed_dir>/<table>.parquet``.

    The delimiter is ';' where a file's header has one, else ','. Short records
    are padded with nulls and empty fields are null. Records with more fields
    than their header are left out; the result counts them per file
    (``src_file``, ``records``, ``too_long``). ``src_line`` rises with the
    records of a file. Datasets without files get no table.
    """
    counts = []
    for table, paths in dataset_files(spark, folder).items():
        by_header: dict[tuple, list[str]] = {}
        with ThreadPoolExecutor(HEADER_READERS) as pool:
            headers = list(pool.map(lambda path: header_of(spark, path), paths))
        for path, header in zip(paths, headers):
            if header[1]:
                by_header.setdefault(header, []).append(path)
        if not by_header:
            continue
        records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                         [_records(spark, folder, files, *header) for header, files in by_header.items()])
        # Parsed once; both the landed table and the counts come from the stored records.
        parsed = f"{landed_dir}/parsed/{table}"
        records.write.parquet(parsed)
        records = spark.read.parquet(parsed)
        records.where(~F.col("too_long")).drop("too_long").write.parquet(f"{landed_dir}/{table}.parquet")
        counts.append(records.groupBy("src_file").agg(
            F.count(F.lit(1)).alias("records"), F.count_if("too_long").alias("too_long")))
    if not counts:
        return spark.createDataFrame([], "src_file string, records long, too_long long")
    return reduce(DataFrame.unionByName, counts)
