"""Search queries against equivalent SQL (sf0.01) and hand-made cases."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck

from grantlake.plans import search
from grantlake.plans.gold import StarModel
from grantlake.sources.landing import Landing


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    landing = Landing(spark, sf_dir)
    return landing.indexed_docs, landing.search_queries


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_validation_and_quality_match_sql(tables, con):
    docs, queries = tables
    assert_same_rows(search.validate(queries), con, search.VALIDATE_SEARCH_QUERIES_SQL)
    assert_same_rows(search.vector_problems(docs), con, search.VECTOR_QUALITY_CHECK_SQL)
    assert_same_rows(search.facets(docs), con, search.FACET_COUNTS_SQL)


@pytest.mark.parametrize("metric", ["cosine", "l2", "dot"])
def test_vector_knn_matches_sql(tables, con, metric):
    assert_same_rows(search.vector_search(*tables, metric=metric), con, search.vector_knn_sql(metric))


def test_filtered_vector_search_matches_sql(tables, con):
    docs, queries = tables
    got = search.filtered_vector_hits(docs, search.valid_queries(queries))
    assert_same_rows(got, con, search.FILTERED_VECTOR_SEARCH_SQL)


def test_keyword_search_matches_sql(tables, con):
    assert_same_rows(search.keyword_search(*tables), con, search.KEYWORD_SEARCH_BM25_SQL)


def test_hybrid_search_matches_sql(tables, con):
    assert_same_rows(search.hybrid(*tables), con, search.HYBRID_SEARCH_SQL)


def test_hits_with_catalogue_match_sql(spark, sf_dir, tables, con):
    got = search.with_catalogue(search.hybrid(*tables), StarModel.from_folder(spark, sf_dir))
    assert_same_rows(got, con, search.SEARCH_HITS_WITH_CATALOGUE_SQL)


def test_highlights_mark_matches(spark):
    hits = spark.createDataFrame(
        [(1, 1, "a", "Solar cells", " ".join(["w"] * 40 + ["solar"] + ["x"] * 40))],
        "query_id long, rank int, id string, title string, abstract string")
    queries = spark.createDataFrame([(1, "SOLAR power")], "query_id long, q string")
    row = search.highlight(hits, queries).first()
    assert row.highlights["title"] == "<mark>Solar</mark> cells"
    words = row.highlights["abstract"].split(" ")
    assert len(words) == 17 and words[8] == "<mark>solar</mark>"


def test_approximate_knn_recall_against_exact(tables):
    docs, queries = tables
    exact, approx = {}, {}
    for r in search.vector_search(docs, queries).collect():
        exact.setdefault(r.query_id, set()).add(r.id)
    rows = search.approximate_search(docs, queries).collect()
    for r in rows:
        approx.setdefault(r.query_id, []).append(r)
    n_docs = search.valid_documents(docs).count()
    ks = {r.query_id: r.k for r in search.valid_queries(queries).collect()}
    recall = sum(len({r.id for r in approx.get(q, [])} & exact.get(q, set())) / min(k, n_docs)
                 for q, k in ks.items()) / len(ks)
    assert recall >= 0.9
    for q, hits in approx.items():
        hits.sort(key=lambda r: r.rank)
        assert [r.rank for r in hits] == list(range(1, len(hits) + 1)) and len(hits) <= ks[q]
        assert len({r.id for r in hits}) == len(hits)
        assert all((a.distance, a.id) <= (b.distance, b.id) for a, b in zip(hits, hits[1:]))


def test_vector_cells_cover_valid_documents(tables):
    docs, _ = tables
    cells = search.vector_cell_assignments(docs)
    assert cells.count() == search.valid_documents(docs).count()
    assert cells.where("cell IS NULL OR centre_similarity > 1.000001").count() == 0
