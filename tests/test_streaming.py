"""Streaming jobs: restart safety and equality with the batch answers."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import duckdb
from support import assert_same_rows, duck

from grantlake.plans import search
from grantlake.streaming import click_through, search_stream, watcher
from grantlake.sources.landing import Lake, Landing


def _split_copy(src: str, table: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Copy a landed table into ``parts`` files, in ``order``, under a new folder."""
    folder = tempfile.mkdtemp(prefix="grantlake-stream-src-")
    con = duckdb.connect()
    n = con.execute(f"SELECT count(*) FROM read_parquet('{src}/{table}.parquet')").fetchone()[0]
    size = n // parts + 1
    names = []
    for i in range(parts):
        name = f"{folder}/part-{i:03d}.parquet"
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{table}.parquet') ORDER BY {order} "
                    f"LIMIT {size} OFFSET {i * size}) TO '{name}' (FORMAT parquet)")
        # Files arrive in order: the file source lists them by modification time.
        os.utime(name, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
        names.append(name)
    return folder, names


def test_watcher_restart_equals_batch_answer(spark, sf_dir):
    staged, names = _split_copy(sf_dir, "file_drops", "seen_at, path, mtime", 3)
    folder = tempfile.mkdtemp(prefix="grantlake-stream-live-")
    out = tempfile.mkdtemp(prefix="grantlake-watch-")
    for name in names[:2]:
        shutil.copy2(name, folder)
    first = watcher.watch(spark, watcher.observation_stream(spark, folder, files_per_batch=1), out)
    first.awaitTermination()
    partial = sorted(map(tuple, watcher.emitted_versions(spark, out).collect()))
    shutil.copy2(names[2], folder)      # new observations land while the watcher is stopped
    again = watcher.watch(spark, watcher.observation_stream(spark, folder, files_per_batch=1), out)
    again.awaitTermination()
    result = watcher.emitted_versions(spark, out)
    assert set(partial) <= set(map(tuple, result.collect()))
    assert_same_rows(result, duck(sf_dir), watcher.WATCH_LANDING_STREAM_SQL)


def test_watcher_batches_split_history(spark, sf_dir):
    folder, _ = _split_copy(sf_dir, "file_drops", "seen_at, path, mtime", 4)
    out = tempfile.mkdtemp(prefix="grantlake-watch-")
    q = watcher.watch(spark, watcher.observation_stream(spark, folder, files_per_batch=1), out)
    q.awaitTermination()
    assert_same_rows(watcher.emitted_versions(spark, out), duck(sf_dir),
                     watcher.WATCH_LANDING_STREAM_SQL)


def test_search_stream_equals_hybrid(spark, sf_dir):
    folder, _ = _split_copy(sf_dir, "search_queries", "query_id", 3)
    out = tempfile.mkdtemp(prefix="grantlake-search-")
    docs = Landing(spark, sf_dir).indexed_docs
    q = search_stream.answer_stream(spark, search_stream.request_stream(spark, folder, files_per_batch=2),
                                    docs, out)
    q.awaitTermination()
    assert_same_rows(search_stream.answers(spark, out), duck(sf_dir), search.HYBRID_SEARCH_SQL)


def _rows(con, folder: str, sql: str, name: str) -> None:
    con.execute(f"COPY ({sql}) TO '{folder}/{name}.parquet' (FORMAT parquet)")


def test_a_grown_log_only_yields_new_versions(spark, lake_dir):
    folder, con = tempfile.mkdtemp(prefix="grantlake-log-"), duckdb.connect()
    log = """SELECT path, 1::BIGINT AS bytes, m::TIMESTAMPTZ AS mtime, s::TIMESTAMPTZ AS seen_at FROM (VALUES
             ('a.csv', '2024-01-01', '2024-01-02'), ('b.csv', '2024-01-05', '2024-01-06'){}) t(path, m, s)"""
    _rows(con, folder, log.format(""), "file_drops")
    def run():
        found = watcher.watch_landing_stream(spark, folder, lake_dir, refresh_changes=False).collect()
        return sorted((r.path, r.mtime.day) for r in found)
    assert run() == [("a.csv", 1), ("b.csv", 5)]
    assert run() == [("a.csv", 1), ("b.csv", 5)]
    # b.csv is then replaced by an older file: no new version, but that is what the snapshot holds.
    more = ", ('a.csv', '2024-01-07', '2024-01-08'), ('b.csv', '2024-01-03', '2024-01-09')"
    _rows(con, folder, log.format(more), "file_drops")
    spark.catalog.refreshByPath(folder)
    assert run() == [("a.csv", 1), ("a.csv", 7), ("b.csv", 5)]
    snapshot = Lake(spark, lake_dir).read("state", "file_snapshot").collect()
    assert sorted((r.path, r.mtime.day) for r in snapshot) == [("a.csv", 7), ("b.csv", 3)]


def test_each_request_is_answered_once(spark, sf_dir, lake_dir):
    folder, con = tempfile.mkdtemp(prefix="grantlake-requests-"), duckdb.connect()
    shutil.copy2(f"{sf_dir}/indexed_docs.parquet", folder)
    valid = [r.query_id for r in search.valid_queries(Landing(spark, sf_dir).search_queries).orderBy("query_id").limit(3).collect()]
    for n in (2, 3):
        asked = ", ".join(map(str, valid[:n]))
        _rows(con, folder, f"SELECT * FROM read_parquet('{sf_dir}/search_queries.parquet') WHERE query_id IN ({asked})",
              "search_queries")
        spark.catalog.refreshByPath(folder)
        found = search_stream.stream_search_queries(spark, folder, lake_dir).collect()
        assert {r.query_id for r in found} == set(valid[:n])
        assert len({(r.query_id, r.rank) for r in found}) == len(found)


def test_versions_do_not_depend_on_batches(spark):
    # Made up: several versions of one file at one instant, repeats, an older version seen late.
    start = dt.datetime(2026, 5, 1)
    log = [("a.csv", m, s) for m, s in [(3, 1), (2, 1), (3, 1), (1, 1), (5, 2), (4, 2), (5, 2), (5, 3), (6, 3), (6, 4)]] + [("b.csv", 1, 4)]
    rows = [(p, 1, start + dt.timedelta(hours=m), start + dt.timedelta(days=s)) for p, m, s in log]
    expected = None
    for cuts in [(), (1,), (2, 5), (1, 2, 4, 6, 7), tuple(range(1, len(rows)))]:
        known, found = spark.createDataFrame([], watcher.STATE_SCHEMA), []
        for i, j in zip((0, *cuts), (*cuts, len(rows))):
            batch = spark.createDataFrame(rows[i:j], watcher.DROPS_SCHEMA)
            found += map(tuple, watcher.new_versions(batch, known).collect())
            known = spark.createDataFrame(watcher.next_state(batch, known).collect(), watcher.STATE_SCHEMA)
        expected = expected or sorted(found)
        assert sorted(found) == expected
    assert [(p, (m - start).seconds // 3600, (s - start).days) for p, m, s in expected] == [
        ("a.csv", 1, 1), ("a.csv", 2, 1), ("a.csv", 3, 1), ("a.csv", 4, 2), ("a.csv", 5, 2), ("a.csv", 6, 3), ("b.csv", 1, 4)]


def test_click_through_with_restarts(spark, sf_dir, lake_dir):
    searches, names = _split_copy(sf_dir, "search_queries", "query_id", 4)
    clicks, more = _split_copy(sf_dir, "search_clicks", "click_id DESC", 3)
    live = {name: tempfile.mkdtemp(prefix=f"grantlake-{name}-") for name in ("searches", "clicks")}
    # Clicks run ahead of searches, and both stop and start again.
    for new in ([*more[:2]], [names[3]], [more[2], *names[:3]]):
        for name in new:
            shutil.copy2(name, live["searches" if name.startswith(searches) else "clicks"])
        streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(live[name])
                   for name, schema in (("searches", click_through.SEARCHES), ("clicks", click_through.CLICKS))]
        for query in click_through.follow(*streams, lake_dir):
            query.awaitTermination()
    assert_same_rows(click_through.report_so_far(spark, lake_dir), duck(sf_dir), click_through.STREAM_CLICK_THROUGH_SQL)


def test_click_through_of_landed_tables(spark, odd_dir, lake_dir):
    for _ in range(2):
        found = click_through.stream_click_through(spark, odd_dir, lake_dir)
        assert_same_rows(found, duck(odd_dir), click_through.STREAM_CLICK_THROUGH_SQL)
