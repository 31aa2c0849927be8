"""Landing CSV files: exact line numbers across splits, pivot to rows, inventory."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from grantlake.sources import csv_files


@pytest.fixture(scope="module")
def landed_folder(sf_dir):
    """The sf0.01 raw CSV lines written back out as files."""
    folder = tempfile.mkdtemp(prefix="grantlake-csv-")
    rows = duckdb.sql(f"SELECT src_file, line_no, line FROM read_parquet('{sf_dir}/csv_lines.parquet') "
                      f"ORDER BY src_file, line_no").fetchall()
    files: dict[str, list[str]] = {}
    for name, _, line in rows:
        files.setdefault(name, []).append(line)
    for name, lines in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return folder, sorted((n, i, l) for n, i, l in rows)


def test_read_lines_round_trip_across_small_splits(spark, landed_folder):
    folder, expected = landed_folder
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = sorted(tuple(r) for r in csv_files.read_lines(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_landed_rows_pivot_fields(spark):
    # Made-up lines of two files with differently spelled project keys.
    lines = spark.createDataFrame([
        ("t1.csv", 1, "projectId;topic;title"), ("t1.csv", 2, 'P1;T-1;"Solar; cells"'),
        ("t1.csv", 3, "P2;T-2"), ("t2.csv", 1, "projectID,topic"), ("t2.csv", 2, "P3,T-9"),
    ], "src_file string, line_no bigint, line string")
    rows = {(r.src_file, r.src_line): r for r in csv_files.landed_rows_from_lines(lines).collect()}
    assert rows[("t1.csv", 1)].projectID == "P1" and rows[("t1.csv", 1)].title == "Solar; cells"
    assert rows[("t1.csv", 2)].title is None
    assert rows[("t2.csv", 1)].topic == "T-9" and rows[("t2.csv", 1)].title is None


def test_folder_inventory_lists_files(spark, landed_folder):
    folder, expected = landed_folder
    inv = {r.path: r.bytes for r in csv_files.folder_inventory(spark, folder).collect()}
    assert set(inv) == {n for n, _, _ in expected}
    assert all(b > 0 for b in inv.values())
