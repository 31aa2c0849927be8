"""Landed (Bronze) tables and the lake's Silver/Gold folders.

Landed datasets are Parquet tables of CSV fields kept as text, each row
carrying its CSV file and line (``src_file``, ``src_line``).  ``Landing``
reads them lazily by name; ``Lake`` writes and reads the Silver and Gold
layers below one root folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.session import shared_folder

# Landed table name -> landing CSV dataset (base file name without extension).
LANDED_DATASETS = {
    "projects": "project",
    "participations": "organization",
    "topic_links": "topics",
    "legal_basis": "legalBasis",
    "priority_links": "policyPriorities",
    "web_links": "webLink",
    "web_items": "webItem",
    "science_links": "euroSciVoc",
}

# Landed tables that the star schema is built from.
STAR_DATASETS = [name for name in LANDED_DATASETS if name != "science_links"]

# Columns that every landed table has for its readers; absent ones are null.
LANDED_COLUMNS = {
    "projects": [],
    "participations": [
        "projectID", "organisationID", "vatNumber", "name", "shortName", "activityType", "street",
        "postCode", "city", "country", "nutsCode", "geolocation", "organizationURL", "role",
        "ecContribution", "netEcContribution", "totalCost"],
    "topic_links": [],
    "legal_basis": [],
    "priority_links": [],
    "web_links": ["physUrl"],
    "web_items": ["uri"],
    "science_links": ["path"],
}

# Column names that stand for a blank CSV header cell.
_BLANK_HEADER = re.compile(r"^\s*$|^unnamed([_: ].*)?$|^_c\d+$", re.IGNORECASE)


def is_blank_header(name: str) -> bool:
    """True for a column whose CSV header cell was blank."""
    return bool(_BLANK_HEADER.match(name))


def drop_blank_headers(df: DataFrame) -> DataFrame:
    """Drop columns that came from blank header cells."""
    return df.select(*[f"`{c}`" for c in df.columns if not is_blank_header(c)])


class Landing:
    """Lazy access to landed tables stored as ``<folder>/<name>.parquet``.

    Datasets may be absent, and so may optional columns: they read as empty
    tables and as nulls.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name in LANDED_DATASETS and not path_exists(self.spark, self.path(name)):
                found = self.spark.createDataFrame([], "projectID string, src_file string, src_line long")
            else:
                found = self.spark.read.parquet(self.path(name))
            self._cache[name] = self._completed(name, found)
        return self._cache[name]

    def _completed(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with the columns that readers of a landed dataset rely on."""
        if name not in LANDED_DATASETS:
            return df
        present = {c.lower() for c in df.columns}
        absent = {c: F.lit(None).cast("string") for c in LANDED_COLUMNS[name] if c.lower() not in present}
        if "src_file" not in present:
            absent["src_file"] = F.lit(LANDED_DATASETS[name])
        if "src_line" not in present:
            absent["src_line"] = F.monotonically_increasing_id()
        return df.withColumns(absent) if absent else df

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


class Lake:
    """Silver, Gold and state tables below one root, as immutable versions.

    A table ``<root>/<layer>/<name>`` holds one folder per written version
    and an empty marker per committed version in ``_versions``; the newest
    committed version is the table.  Writing never deletes or overwrites:
    a failed write leaves the previous version in place, and readers never
    see a half-written table.  Old versions stay until an operator removes
    them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def current(self, layer: str, name: str) -> str | None:
        """Folder of the newest committed version, or None when never written."""
        versions = list_names(self.spark, f"{self.table_dir(layer, name)}/_versions")
        return f"{self.table_dir(layer, name)}/{max(versions)}" if versions else None

    def write(self, df: DataFrame, layer: str, name: str, tag: str | None = None) -> DataFrame:
        """Write a new version and make it current; returns it read back (cutting lineage).

        With ``tag``, an empty ``_BUILT_<tag>`` marker records what the
        version was built from (readers ignore '_' files).
        """
        import time
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.table_dir(layer, name)}/{version}"
        df.write.mode("errorifexists").parquet(target)
        if tag:
            touch(self.spark, f"{target}/_BUILT_{tag}")
        touch(self.spark, f"{self.table_dir(layer, name)}/_versions/{version}")
        return self.spark.read.parquet(target)

    def read(self, layer: str, name: str) -> DataFrame | None:
        """The current version, or None when the table was never written."""
        location = self.current(layer, name)
        return self.spark.read.parquet(location) if location else None

    def has(self, layer: str, name: str, tag: str) -> bool:
        """Whether the current version was built for ``tag``."""
        location = self.current(layer, name)
        return location is not None and path_exists(self.spark, f"{location}/_BUILT_{tag}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (any Hadoop-supported file system)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder (any Hadoop-supported file system)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder ([] when it does not exist)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (any Hadoop-supported file system)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).create(jpath, True).close()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as a new table in the cluster's shared folder."""
    folder = f"{shared_folder(df.sparkSession)}/grantlake/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def landing_fingerprints(spark: SparkSession, folder: str, names: list[str]) -> dict[str, str]:
    """Per landed table, a digest of its files' paths, sizes and modification times.

    Only file metadata is read (the binary-file source skips file contents
    when they are not selected). A table without files is "empty".
    """
    found = dict.fromkeys(names, "empty")
    paths = [f"{folder.rstrip('/')}/{n}.parquet" for n in names]
    paths = [p for p in paths if path_exists(spark, p)]
    if not paths:
        return found
    file = ["path", "length", "modificationTime"]
    table = F.regexp_extract("path", rf".*/({'|'.join(names)})\.parquet(/.*)?$", 1)
    # One row per table whatever the number of files; a set of files has one digest in any order.
    digests = spark.read.format("binaryFile").load(paths).select(*file).groupBy(table.alias("table")).agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64(*file)), F.bit_xor(F.xxhash64(F.lit(1), *file))).collect()
    return found | {name: "-".join(f"{v & (2**64 - 1):x}" for v in digest) for name, *digest in digests}
