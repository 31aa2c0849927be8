"""Histories of projects, words and landing files."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from support import assert_same_rows, duck

from grantlake.plans import history, nightly, terms
from grantlake.plans.files import DATASET_TARGETS
from grantlake.sources.landing import Lake, Landing


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_versions_equal_sql(spark, lake_dir, request, name):
    folder = request.getfixturevalue(name)
    found = history.project_version_history(spark, folder, lake_dir)
    assert_same_rows(found, duck(folder), history.PROJECT_VERSION_HISTORY_SQL)
    assert Lake(spark, lake_dir).read("silver", "project_versions").count() == found.count()


def test_versions_over_many_blocks(spark):
    # Made up: a project that goes back to earlier content, with nulls and repeats, over two files.
    titles = ["a", "a", "b", None, None, "a", "a ", "a "]
    rows = [(" 7 " if i % 2 else "7", t, f"f{i // 5}", i % 5 + 1) for i, t in enumerate(titles)] + [("8", "x", "f0", 9), (" ", "x", "f0", 10)]
    projects = spark.createDataFrame(rows, "id string, title string, src_file string, src_line long")
    for block_lines in (1, 2, 1000):
        found = history.project_versions(projects, block_lines).orderBy("projectID", "version").collect()
        assert [tuple(r) for r in found] == [
            ("7", 1, "f0", 1, [], 1, False), ("7", 2, "f0", 3, ["title"], 0, False), ("7", 3, "f0", 4, ["title"], 1, False),
            ("7", 4, "f1", 1, ["title"], 0, False), ("7", 5, "f1", 2, ["title"], 1, True), ("8", 1, "f0", 9, [], 0, True)]


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_emerging_terms_equal_sql(spark, request, name):
    folder = request.getfixturevalue(name)
    assert_same_rows(terms.emerging_terms_by_year(spark, folder), duck(folder), terms.EMERGING_TERMS_SQL)


def _replayed(drops: list[tuple]) -> list[tuple]:
    """The check, night by night; ``drops`` are (path, mtime, seen_at)."""
    day, rows, snapshot = dt.timedelta(days=1), [], {}
    watched = [d for d in drops if "/" not in d[0] and d[0].lower().endswith(".csv")]
    night = min(s for _, _, s in drops).replace(hour=0, minute=0, second=0, microsecond=0)
    while night < max(s for _, _, s in drops) + day:
        state = {}
        for path, mtime, seen in sorted(watched, key=lambda d: (d[2], d[1])):
            if seen <= night:
                state[path] = mtime
        changed = [p for p, m in state.items() if p not in snapshot or m > snapshot[p]]
        targets = {k.lower(): sorted(v) for k, v in DATASET_TARGETS.items()}
        rows += [(night, p, snapshot.get(p), state[p], targets.get(p.lower().removesuffix(".csv"), [])) for p in changed]
        snapshot = dict(state) if changed else snapshot
        night += day
    return sorted(rows, key=str)


def _found(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_nightly_checks_equal_a_replay(spark):
    pick = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    for _ in range(6):
        # Made up: few files whose times go back and forth, some seen at midnight.
        drops = [(pick.choice(["project.csv", "Topics.CSV", "x.csv", "a/project.csv", "webLink.txt", "webLink.csv"]),
                  start + dt.timedelta(hours=pick.randint(0, 300)), start + dt.timedelta(hours=12 * pick.randint(0, 50)))
                 for _ in range(pick.randint(1, 60))]
        df = spark.createDataFrame([(p, 1, m, s) for p, m, s in drops * 2], "path string, bytes long, mtime timestamp, seen_at timestamp")
        assert _found(nightly.changes_by_night(df)) == _replayed(drops)


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_nightly_checks_of_the_landing_log(spark, request, name):
    folder = request.getfixturevalue(name)
    drops = [(r["path"], r["mtime"], r["seen_at"]) for r in Landing(spark, folder).file_drops.collect()]
    assert _found(nightly.nightly_refresh_history(spark, folder)) == _replayed(drops)
