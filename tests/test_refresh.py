"""Refresh jobs: reports, the selective-equals-full law and snapshot commits."""

from __future__ import annotations

import tempfile

import duckdb
from support import assert_same_rows, duck

from grantlake.plans import gold
from grantlake.sources.landing import Lake

LANDED = ["projects", "participations", "topic_links", "legal_basis", "priority_links",
          "web_links", "web_items", "file_drops", "indexed_docs", "search_queries", "csv_lines"]


def _copy_landing(src: str, changes: dict[str, str]) -> str:
    """A landing folder copied from ``src`` with some tables replaced by a SQL filter."""
    dst = tempfile.mkdtemp(prefix="grantlake-landing-")
    con = duckdb.connect()
    for name in LANDED:
        where = changes.get(name, "TRUE")
        con.execute(f"COPY (SELECT * FROM read_parquet('{src}/{name}.parquet') WHERE {where}) "
                    f"TO '{dst}/{name}.parquet' (FORMAT parquet)")
    return dst


def _gold_rows(spark, lake_dir: str) -> dict:
    lake = Lake(spark, lake_dir)
    return {name: sorted(map(repr, lake.read("gold", name).collect())) for name in gold.GOLD_TABLES}


def test_new_web_links_make_only_their_table_stale(spark, sf_dir, lake_dir):
    landing = _copy_landing(sf_dir, {"web_links": "src_line % 2 = 0"})
    lake = Lake(spark, lake_dir)

    def versions() -> dict[str, str]:
        gold.materialize_tables(gold.cached_model(spark, landing, lake_dir), gold.GOLD_TABLES)
        return {name: lake.current("gold", name) for name in gold.GOLD_TABLES}

    before = versions()
    assert versions() == before
    duckdb.sql(f"COPY (FROM '{sf_dir}/web_links.parquet') TO '{landing}/web_links.parquet' (FORMAT parquet)")
    after = versions()
    assert [name for name in gold.GOLD_TABLES if after[name] != before[name]] == ["project_link_counts"]
    assert_same_rows(lake.read("gold", "project_link_counts"), duck(sf_dir), gold.PROJECT_LINK_COUNTS_SQL)
