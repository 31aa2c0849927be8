"""Landing-folder queries against equivalent SQL and hand-made observations."""

from __future__ import annotations

import datetime as dt

import pytest
from support import assert_same_rows, duck

from pyspark.sql import functions as F

from grantlake.plans import files
from grantlake.sources.landing import Landing

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def drops(spark, sf_dir):
    return Landing(spark, sf_dir).file_drops


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_inventory_and_admission_match_sql(drops, con):
    assert_same_rows(files.inventory(drops), con, files.LANDING_INVENTORY_SQL)
    assert_same_rows(files.admission(files.inventory(drops)), con, files.FILE_ADMISSION_SQL)


def test_change_reports_match_sql(spark, sf_dir, con, drops):
    assert_same_rows(files.changed_files(spark, sf_dir), con, files.CHANGED_FILES_SQL)
    assert_same_rows(files.snapshot(drops), con, files.FILE_SNAPSHOT_COMMIT_SQL)
    assert_same_rows(files.versions(drops), con, files.LATEST_FILE_VERSIONS_SQL)
    assert_same_rows(files.refresh_plan(spark, sf_dir), con, files.REFRESH_PLAN_SQL)


def _t(day, hour=0):
    return dt.datetime(2026, 1, day, hour, tzinfo=UTC)


def test_changes_ignore_older_mtime_seen_late(spark):
    rows = [
        ("project.csv", 10, _t(1), _t(1, 1)),
        ("project.csv", 12, _t(3), _t(3, 1)),
        ("project.csv", 11, _t(2), _t(4, 1)),    # older version seen late
        ("topics.CSV", 5, _t(2), _t(2, 1)),
        ("topics.CSV", 5, _t(2), _t(2, 1)),      # exact repeat
        ("sub/organization.csv", 1, _t(3), _t(3, 2)),
        ("notes.txt", 1, _t(3), _t(3, 2)),
        ("webLink.csv", None, _t(5), _t(5, 1)),  # appears after the check
    ]
    drops = spark.createDataFrame(rows, "path string, bytes bigint, mtime timestamp, seen_at timestamp")
    got = {r.path: r for r in files.changes(drops, _t(2, 12), _t(4, 12)).collect()}
    assert set(got) == {"project.csv"}
    assert got["project.csv"].prev_mtime.replace(tzinfo=None) == dt.datetime(2026, 1, 1)
    # The state at the check time is the observation seen last (mtime of Jan 2).
    assert got["project.csv"].curr_mtime.replace(tzinfo=None) == dt.datetime(2026, 1, 2)
    forced = files.changes(drops, _t(2, 12), _t(4, 12), force=True)
    assert sorted(r.path for r in forced.collect()) == ["project.csv", "topics.CSV"]
    late = {r.path: r.late_rows for r in files.versions(drops).collect()}
    assert late == {"project.csv": 1, "topics.CSV": 0, "webLink.csv": 0}
    verdicts = {r.path: r.error for r in files.admission(files.inventory(drops)).collect()}
    assert verdicts == {"project.csv": None, "topics.CSV": None, "sub/organization.csv": None,
                        "notes.txt": "not_csv", "webLink.csv": "unknown_size"}


def test_refresh_plan_maps_known_and_unknown_files(spark):
    changed = spark.createDataFrame([("PROJECT.csv",), ("euroSciVoc.csv",), ("other.csv",)], "path string")
    got = sorted((r.file, r.dataset, r.known, r.target or "") for r in files.plan_refresh(changed).collect())
    assert ("PROJECT.csv", "project", True, "search_index") in got
    assert ("euroSciVoc.csv", "euroSciVoc", True, "") in got
    assert ("other.csv", "other", False, "") in got
    assert len([g for g in got if g[0] == "PROJECT.csv"]) == 7


def test_utc_text_ignores_clock_changes(spark):
    rows = spark.createDataFrame([(1772937000123456,)], "micros long").select(F.timestamp_micros("micros").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert rows.select(files.utc_iso("t")).first()[0] == "2026-03-08T02:30:00.123456+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
