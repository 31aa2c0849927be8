"""Search quality by clicks, and suggested topics."""

from __future__ import annotations

import os

import numpy as np
import pytest
from support import assert_same_rows, duck

from grantlake.plans import feedback, search, topic_suggestions
from grantlake.plans.gold import cached_model
from grantlake.sources.landing import Lake, Landing

SF01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_quality_by_hand(spark):
    # Made up: request 1 finds opened results at ranks 2 and 3 of 4, request 2 none.
    hits = [("keyword", 1, r, 10 + r, r in (2, 3)) for r in (1, 2, 3)] + [("keyword", 2, 1, 11, False)]
    judged = spark.createDataFrame([(1, 4), (2, 5)], "query_id long, k int")
    found = feedback.mode_quality(spark.createDataFrame(hits, "mode string, query_id long, rank int, project_id long, opened boolean"), judged)
    assert {r["mode"]: tuple(r)[1:] for r in found.collect()} == {
        "keyword": (2, 0.25, 0.25, 1), "vector": (2, 0.0, 0.0, 2), "hybrid": (2, 0.0, 0.0, 2)}
    none = feedback.mode_quality(found.sparkSession.createDataFrame([], "mode string, query_id long, rank int, opened boolean"), judged.limit(0))
    assert {tuple(r)[1:] for r in none.collect()} == {(0, None, None, 0)}


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_feedback_equals_sql(spark, lake_dir, request, name):
    folder = request.getfixturevalue(name)
    con = duck(folder)
    con.execute("CREATE TABLE asked AS SELECT * REPLACE (false AS vector_only) FROM search_queries WHERE query_id IN "
                f"(SELECT query_id FROM ({search.VALIDATE_SEARCH_QUERIES_SQL}) WHERE ok) "
                "AND query_id IN (SELECT query_id FROM search_clicks WHERE project_id IS NOT NULL) "
                "AND list_bool_or(list_transform(q_embedding, lambda x: x <> 0)) "
                "AND NOT list_bool_or(list_transform(q_embedding, lambda x: isnan(x) OR isinf(x)))")
    con.execute("CREATE OR REPLACE VIEW search_queries AS SELECT * FROM asked")
    hits = " UNION ALL ".join(f"SELECT '{mode}' AS mode, query_id, rank, project_id FROM ({sql})" for mode, sql in (
        ("keyword", search.KEYWORD_SEARCH_BM25_SQL), ("vector", search.FILTERED_VECTOR_SEARCH_SQL), ("hybrid", search.HYBRID_SEARCH_SQL)))
    sql = f"""
    WITH h AS ({hits}), o AS (SELECT DISTINCT query_id, project_id FROM search_clicks WHERE project_id IS NOT NULL),
    f AS (SELECT mode, query_id, count(*) AS n, min(rank) AS first FROM h JOIN o USING (query_id, project_id) GROUP BY mode, query_id)
    SELECT m.mode, count(*) AS queries, avg(coalesce(n, 0) / k) AS precision_at_k, avg(coalesce(1 / first, 0)) AS reciprocal_rank,
           count(*) FILTER (WHERE n IS NULL) AS unopened
    FROM asked a CROSS JOIN (SELECT unnest(['keyword', 'vector', 'hybrid']) AS mode) m
    LEFT JOIN f ON f.mode = m.mode AND f.query_id = a.query_id GROUP BY m.mode"""
    assert_same_rows(feedback.search_click_feedback(spark, folder, lake_dir), con, sql)
    assert Lake(spark, lake_dir).read("search", "judged_hits").count() > 0


def test_own_topics_do_not_count(spark, monkeypatch):
    monkeypatch.setattr(topic_suggestions, "TOPICS_AT_ONCE", 3)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(40, 384))
    known = {(i, t) for i in range(30) for t in random.integers(0, 7, 2).tolist()} | {(0, 99)}
    docs = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(vectors)] + [("x", None), ("z", [0.0] * 384)], "id string, embedding array<float>")
    links = spark.createDataFrame([(str(i), f"t{t:02}") for i, t in known] + [("x", "t50")], "id string, topic_code string")
    found: dict[int, list] = {}
    for r in topic_suggestions.suggest(docs, links).orderBy("id", "rank").collect():
        found.setdefault(int(r["id"]), []).append(r)
    assert found.keys() == set(range(40))
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    for i, rows in found.items():
        # Train again without the document.
        others = [j for j in range(30) if j != i]
        codes = sorted({t for j, t in known if j != i})
        labels = np.array([[(j, t) in known for t in codes] for j in others], float)
        x = unit[others]
        scores = unit[i] @ np.linalg.solve(x.T @ x + topic_suggestions.RIDGE * np.eye(384), x.T @ labels)
        assert [r["topic_code"] for r in rows] == [f"t{codes[t]:02}" for t in np.argsort(-scores)[:5]]
        assert np.allclose([r["score"] for r in rows], np.sort(scores)[::-1][:5])
        assert [r["known"] for r in rows] == [(i, int(r["topic_code"][1:])) in known for r in rows]


def test_suggestions_often_hold_a_known_topic(spark):
    found = topic_suggestions.suggest_topics(spark, SF01)
    hit = {r["id"] for r in found.where("known").select("id").distinct().collect()}
    labelled = topic_suggestions.known_topics(cached_model(spark, SF01)).join(
        search.valid_documents(Landing(spark, SF01).indexed_docs), "id", "left_semi").select("id").distinct().count()
    assert labelled >= 1000 and len(hit) >= 0.45 * labelled
