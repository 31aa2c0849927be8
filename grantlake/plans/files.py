"""Landing-folder observations: inventory, admission, change detection.

The input is a log of poller observations ``(path, bytes, mtime, seen_at)``.
The state of a path at time X is its observation with the greatest
``seen_at`` not after X (ties: greatest mtime); deletions are not observed.
Change detection compares the states at the last committed snapshot and at
the check time; only top-level ``.csv`` files (any letter case) are watched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.text import base_name, is_top_level_csv
from grantlake.operators.running import max_before
from grantlake.session import lake_dir_for
from grantlake.sources.landing import Landing, Lake

# Largest admitted landing file, in bytes (100 MB).
MAX_FILE_BYTES = 104_857_600

# Default look-back of the change check when no snapshot time is given.
DEFAULT_SNAPSHOT_AGE = dt.timedelta(days=30)

# Landing datasets (base file names) and the Gold tables each one feeds.
DATASET_TARGETS = {
    "project": ["dim_project", "fact_funding", "dim_time", "dim_status", "bridge_project_status",
                "project_link_counts", "search_index"],
    "organization": ["dim_organization", "fact_funding", "dim_country"],
    "topics": ["dim_topic", "bridge_project_topic"],
    "legalBasis": ["dim_program", "bridge_project_program"],
    "policyPriorities": ["dim_policy_priority", "bridge_project_priority"],
    "euroSciVoc": [],
    "webItem": ["project_link_counts"],
    "webLink": ["project_link_counts"],
}


def _ts(value) -> F.Column:
    return value if isinstance(value, F.Column) else F.lit(value).cast("timestamp")


def state_at(drops: DataFrame, as_of=None) -> DataFrame:
    """Each path's latest observation not after ``as_of`` (all observations when None)."""
    rows = drops if as_of is None else drops.where(F.col("seen_at") <= _ts(as_of))
    latest = F.max(F.struct("seen_at", "mtime", "bytes")).alias("_s")
    return rows.groupBy("path").agg(latest).select(
        "path", "_s.bytes", "_s.mtime", "_s.seen_at")


def utc_iso(c: str) -> F.Column:
    """Timestamp as 'YYYY-MM-DDTHH:MM:SS.ffffff+00:00' whatever the session time zone."""
    # A timestamp without zone, counted from the epoch: clock changes cannot shift it.
    micros = F.unix_micros(F.col(c))
    since_epoch = F.make_dt_interval(secs=micros.cast("decimal(18,0)") / 1_000_000)
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch).cast("string")
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."), fraction,
                    F.lit("+00:00"))


def inventory(drops: DataFrame, as_of=None) -> DataFrame:
    """Files present at ``as_of``: path, bytes, ISO UTC modification time, mtime."""
    return state_at(drops, as_of).select("path", "bytes", utc_iso("mtime").alias("modified_utc"),
                                         "mtime")


def admission(files: DataFrame) -> DataFrame:
    """Admission verdict per file: a CSV name and a known size within the limit."""
    base = base_name("path")
    error = (F.when(base == "", F.lit("bad_name"))
             .when(~F.lower(base).endswith(".csv"), F.lit("not_csv"))
             .when(F.col("bytes").isNull(), F.lit("unknown_size"))
             .when(F.col("bytes") > MAX_FILE_BYTES, F.lit("too_large")))
    return files.select("path", base.alias("base_name"), "bytes",
                        error.isNull().alias("ok"), error.alias("error"))


def changes(drops: DataFrame, snapshot_time, check_time, force: bool = False) -> DataFrame:
    """Watched files whose modification time moved past the snapshot's (or all, with force)."""
    return changes_since(snapshot(drops, snapshot_time), drops, check_time, force)


def changes_since(stored: DataFrame, drops: DataFrame, check_time=None, force: bool = False) -> DataFrame:
    """Watched files that are newer at ``check_time`` than in a stored snapshot, or not in it (or all, with force)."""
    now = snapshot(drops, check_time).withColumnRenamed("mtime", "curr_mtime")
    before = stored.select("path", F.col("mtime").alias("prev_mtime"))
    out = now.join(before, "path", "left").select("path", "prev_mtime", "curr_mtime")
    if force:
        return out
    return out.where(F.col("prev_mtime").isNull() | (F.col("curr_mtime") > F.col("prev_mtime")))


def snapshot(drops: DataFrame, run_time=None) -> DataFrame:
    """The file snapshot at ``run_time``: each watched file with its modification time."""
    return state_at(drops.where(is_top_level_csv("path")), run_time).select("path", "mtime")


def versions(drops: DataFrame) -> DataFrame:
    """Per watched file: newest version, its size, distinct versions and late rows."""
    watched = drops.where(is_top_level_csv("path"))
    newest = watched.groupBy("path").agg(F.max("mtime").alias("latest_mtime"))
    size = (watched.join(newest, "path").where(F.col("mtime") == F.col("latest_mtime"))
            .groupBy("path").agg(F.max("bytes").alias("bytes")))
    counts = watched.groupBy("path").agg(F.countDistinct("mtime").alias("versions"))
    late = (max_before(watched.select("path", "mtime", "seen_at"), "path", "seen_at", "mtime",
                       "_prior")
            .groupBy("path").agg(F.count(F.when(F.col("mtime") < F.col("_prior"), 1))
                                 .alias("late_rows")))
    return (newest.join(size, "path").join(counts, "path").join(late, "path")
            .select("path", "latest_mtime", "bytes", "versions", "late_rows"))


def lineage(spark: SparkSession) -> DataFrame:
    """The fixed dataset -> Gold table lineage as a small table (one row per edge)."""
    rows = [(ds, t) for ds, targets in DATASET_TARGETS.items() for t in (targets or [None])]
    return spark.createDataFrame(rows, "dataset string, target string")


def plan_refresh(changed: DataFrame) -> DataFrame:
    """Map changed file names to their dataset and the Gold tables to rebuild."""
    spark = changed.sparkSession
    base = base_name("path")
    stem = F.regexp_replace(base, r"\.[^.]*$", "")
    names = spark.createDataFrame([(d.lower(), d) for d in DATASET_TARGETS],
                                  "_stem string, _dataset string")
    files = (changed.select(F.col("path").alias("file"), F.lower(stem).alias("_stem"),
                            stem.alias("_raw"))
             .join(F.broadcast(names), "_stem", "left"))
    # The lineage table has a fixed, small number of rows.
    edges = F.broadcast(lineage(spark).withColumnRenamed("dataset", "_dataset"))
    return (files.join(edges, "_dataset", "left")
            .select("file", F.coalesce("_dataset", "_raw").alias("dataset"),
                    F.col("_dataset").isNotNull().alias("known"), "target"))


def _drops(spark: SparkSession, landed_dir: str) -> DataFrame:
    return Landing(spark, landed_dir).file_drops


def check_times(drops: DataFrame, snapshot_time=None, check_time=None):
    """(snapshot, check) times; defaults: the last observation, and 30 days before the check.

    Defaults are computed as instants (epoch microseconds), independent of time zones.
    An empty log has no changes whatever the times; the epoch stands in.
    """
    if check_time is None:
        last = drops.agg(F.unix_micros(F.max("seen_at"))).first()[0] or 0
        check = F.timestamp_micros(F.lit(last))
    else:
        check = _ts(check_time)
    if snapshot_time is None:
        if check_time is None:
            age = int(DEFAULT_SNAPSHOT_AGE.total_seconds() * 1_000_000)
            snap = F.timestamp_micros(F.lit(last - age))
        else:
            snap = _ts(check_time) - F.expr(f"INTERVAL {DEFAULT_SNAPSHOT_AGE.days} DAYS")
    else:
        snap = _ts(snapshot_time)
    return snap, check


def landing_inventory(spark: SparkSession, landed_dir: str, as_of=None) -> DataFrame:
    """Files in the landing folder at ``as_of`` (default: the last observation), sorted by path."""
    return inventory(_drops(spark, landed_dir), as_of).orderBy("path")


def file_admission(spark: SparkSession, landed_dir: str, as_of=None) -> DataFrame:
    """Admission verdict for every file in the landing folder."""
    return admission(inventory(_drops(spark, landed_dir), as_of))


def changed_files(spark: SparkSession, landed_dir: str, snapshot_time=None, check_time=None,
                  force: bool = False) -> DataFrame:
    """Watched files changed since the snapshot time (default: 30 days before the check)."""
    drops = _drops(spark, landed_dir)
    snap, check = check_times(drops, snapshot_time, check_time)
    return changes(drops, snap, check, force)


def file_snapshot_commit(spark: SparkSession, landed_dir: str, run_time=None,
                         lake_dir: str | None = None) -> DataFrame:
    """Compute the file snapshot at ``run_time`` and replace the stored one."""
    drops = _drops(spark, landed_dir)
    lake = Lake(spark, lake_dir_for(spark, landed_dir, lake_dir))
    return lake.write(snapshot(drops, run_time), "state", "file_snapshot")


def latest_file_versions(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Newest version and version counts per watched file."""
    return versions(_drops(spark, landed_dir))


def refresh_plan(spark: SparkSession, landed_dir: str, snapshot_time=None,
                 check_time=None) -> DataFrame:
    """Changed files mapped to the Silver dataset and Gold tables they affect."""
    return plan_refresh(changed_files(spark, landed_dir, snapshot_time, check_time))


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

_STATE_SQL = """
SELECT path, bytes, mtime, seen_at FROM (
  SELECT *, row_number() OVER (PARTITION BY path
                               ORDER BY seen_at DESC, mtime DESC, bytes DESC NULLS LAST) AS rn
  FROM file_drops {where}) WHERE rn = 1"""

_WATCHED = "position('/' IN path) = 0 AND lower(path) LIKE '%.csv'"

LANDING_INVENTORY_SQL = f"""
SELECT path, bytes, strftime(timezone('UTC', mtime), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS modified_utc,
       mtime
FROM ({_STATE_SQL.format(where='')})
"""

FILE_ADMISSION_SQL = f"""
WITH f AS (SELECT path, bytes, regexp_extract(path, '[^/]*$') AS base_name
           FROM ({_STATE_SQL.format(where='')}))
SELECT path, base_name, bytes, err IS NULL AS ok, err AS error FROM (
  SELECT *, CASE WHEN base_name = '' THEN 'bad_name'
                 WHEN NOT lower(base_name) LIKE '%.csv' THEN 'not_csv'
                 WHEN bytes IS NULL THEN 'unknown_size'
                 WHEN bytes > {MAX_FILE_BYTES} THEN 'too_large' END AS err
  FROM f)
"""

_CHECK = "(SELECT max(seen_at) FROM file_drops)"
_SNAP = f"({_CHECK} - INTERVAL {DEFAULT_SNAPSHOT_AGE.days} DAY)"

CHANGED_FILES_SQL = f"""
WITH now AS ({_STATE_SQL.format(where=f'WHERE {_WATCHED} AND seen_at <= {_CHECK}')}),
before AS ({_STATE_SQL.format(where=f'WHERE {_WATCHED} AND seen_at <= {_SNAP}')})
SELECT n.path, b.mtime AS prev_mtime, n.mtime AS curr_mtime
FROM now n LEFT JOIN before b ON b.path = n.path
WHERE b.mtime IS NULL OR n.mtime > b.mtime
"""

FILE_SNAPSHOT_COMMIT_SQL = f"""
SELECT path, mtime FROM ({_STATE_SQL.format(where=f'WHERE {_WATCHED}')})
"""

LATEST_FILE_VERSIONS_SQL = f"""
WITH w AS (SELECT * FROM file_drops WHERE {_WATCHED}),
newest AS (SELECT path, max(mtime) AS latest_mtime, count(DISTINCT mtime) AS versions
           FROM w GROUP BY path),
late AS (
  SELECT a.path, count(*) FILTER (WHERE a.mtime < (
           SELECT max(b.mtime) FROM w b WHERE b.path = a.path AND b.seen_at < a.seen_at)) AS late_rows
  FROM w a GROUP BY a.path)
SELECT n.path, n.latest_mtime,
       (SELECT max(bytes) FROM w WHERE w.path = n.path AND w.mtime = n.latest_mtime) AS bytes,
       n.versions, l.late_rows
FROM newest n JOIN late l ON l.path = n.path
"""


def _lineage_values() -> str:
    rows = [(d, t) for d, ts in DATASET_TARGETS.items() for t in (ts or [None])]
    return ", ".join(f"('{d}', {repr(t) if t else 'NULL'})" for d, t in rows)


REFRESH_PLAN_SQL = f"""
WITH changed AS ({CHANGED_FILES_SQL}),
lineage(dataset, target) AS (VALUES {_lineage_values()}),
names AS (SELECT DISTINCT dataset FROM lineage),
f AS (SELECT path AS file, regexp_replace(regexp_extract(path, '[^/]*$'), '\\.[^.]*$', '') AS stem
      FROM changed)
SELECT f.file, coalesce(n.dataset, f.stem) AS dataset, n.dataset IS NOT NULL AS known, l.target
FROM f LEFT JOIN names n ON lower(n.dataset) = lower(f.stem)
LEFT JOIN lineage l ON l.dataset = n.dataset
"""


def parse_landed_csv(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Fields of every accepted landed CSV line, one row per named column."""
    from grantlake.sources.csv_text import parse_lines
    return parse_lines(Landing(spark, landed_dir).csv_lines)


def csv_reject_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Per landed CSV file: delimiter and accepted, rejected, padded and empty lines."""
    from grantlake.sources.csv_text import reject_report
    return reject_report(Landing(spark, landed_dir).csv_lines)
