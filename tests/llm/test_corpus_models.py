"""Near duplicates, fingerprints, vector search, archives and classifiers on small made-up tables."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import fingerprints, near_duplicates, packing, site_quality, toxicity, vector_search, warc
from grantlake.llm.components import components


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def _groups(texts):
    sets, group = {i: _shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = []
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((3, 5, 30, 200)))]
        for _ in range(10):
            texts.append(" ".join(w if rng.random() > 0.01 * family else "x" for w in base))
    rows = list(enumerate(texts + [None, "", " \n", texts[0].upper(), "a b c d", "A b c d"]))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert dict(zip(found["doc_id"], found["component_id"])) == _groups(rows)
    assert dict(zip(found["doc_id"], found["n_shingles"])) == {i: len(_shingles(t)) for i, t in rows}


def test_large_blocks_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PART", 4)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(base[:i] + ["x"] + base[i + 1 :])) for i in range(30)] + [(99, "something else entirely is here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicates.keep_one_each(docs).collect()) == [0, 99]


def test_null_and_repeated_ids_lose_only_copies(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(20)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (2, c), (2, c), (None, c), (None, d), (None, d.upper()), (3, None), (None, "")]
    kept = near_duplicates.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], (r["text"] or "").lower()) for r in kept} == {(1, a), (2, b), (2, c), (None, d), (3, ""), (None, "")}
    assert len(kept) == 6


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_samples_collide_as_often_as_weights_overlap():
    rng = np.random.default_rng(5)
    sampler = fingerprints.WeightedSampler(4096)
    terms = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(0, 5, 60), rng.integers(0, 5, 60)
    equal = sampler.signature(np.repeat(terms, a)) == sampler.signature(np.repeat(terms, b))
    assert abs(equal.mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_signatures_of_odd_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a b",), ("A  b",), ("a b c d e f " * 4000,)], "text string")
    found = [r[0] for r in rows.select(fingerprints.signature(F.col("text"))).collect()]
    assert found[0] == found[1] != found[2] == found[3] and len(found[4]) == fingerprints.SAMPLES


def test_top_k_with_ties_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-4, 5, (300, 6))
    vectors[50:120] = vectors[50]
    rows = [(i, [float(x) / 64 for x in v]) for i, v in enumerate(vectors)] + [(900, None), (901, [None] * 6), (902, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").select(
        "vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    found = vector_search.top_k(table, table.filter("vec_id % 20 = 0"), 7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


def test_top_k_copies_no_vectors_for_the_blocks_they_meet(spark, monkeypatch):
    table = spark.range(90).selectExpr("id AS vec_id", "array(id % 7, id % 11 - 5, -id) AS vector")
    whole = sorted(map(tuple, vector_search.top_k(table, table, 4).collect()))
    monkeypatch.setattr(vector_search, "_QUERIES", 20)
    monkeypatch.setattr(vector_search, "_VECTORS", 10)
    found = vector_search.top_k(table, table, 4)
    assert sorted(map(tuple, found.collect())) == whole
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Broadcast" not in plan


def test_archives_round_trip(spark):
    folder = f"file://{tempfile.mkdtemp(prefix='grantlake-warc-')}"
    payloads = {"a": b"", "b": "é\r\n\r\nWARC/1.1".encode(), "c": b"x" * 3_000_000}
    path = f"{folder}/all.warc.gz"
    with gzip.open(path.removeprefix("file://"), "wb") as stream:
        for name, payload in payloads.items():
            stream.write(warc.record(f"urn:test:{name}", f"https://site.example/{name} \n", payload))
        stream.write(warc.record("urn:test:d", None, payloads["b"], "urn:test:b"))
    index = warc.normalise(spark.createDataFrame([(path,), (path,), (None,)], "archive string"), f"{folder}/new")
    assert index.count() == 4 and index.select("offset").distinct().count() == 4
    found = {r["record_id"]: r for r in warc.read_records(index).collect()}
    assert {k.rpartition(":")[2]: r["payload"] for k, r in found.items()} == payloads | {"d": None}
    assert found["urn:test:d"]["refers_to"] == "urn:test:b" and found["urn:test:d"]["payload_bytes"] == len(payloads["b"])


def test_archived_pages_match_brute_force(spark):
    folder = tempfile.mkdtemp(prefix="grantlake-pages-")
    texts = ["<p>a</p>", None, "é" * 70_000, "", "<p>a</p>", "b", "é" * 70_000, "<p>a</p>"]
    pages = [(10 * i + 3, None if i % 3 else f"https://site.example/{i}?q=ä b", x) for i, x in enumerate(texts)]
    spark.createDataFrame(pages[::-1], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    first, expected = {}, []
    for page_id, _, text in pages:
        payload = (text or "").encode()
        known = first.setdefault(payload, page_id)
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "response" if known == page_id else "revisit", None if known == page_id else known))
    assert sorted(map(tuple, warc.archive_pages(spark, folder).collect())) == expected


def test_revisits_of_null_and_short_payloads(spark):
    rows = spark.createDataFrame([(1, None, 9), (2, None, 9), (3, b"ab", 9), (4, b"ab", 9), (5, b"abc", 9), (6, b"abc", 9)],
                                 "page_id long, payload binary, refers_to long")
    found = warc.mark_revisits(rows, min_bytes=3)
    assert found.columns == ["page_id", "payload", "refers_to"]
    assert {r["page_id"]: r["refers_to"] for r in found.collect()} == dict.fromkeys(range(1, 6)) | {6: 5}
    assert warc.record("urn:page:1", None, None) == warc.record("urn:page:1", "", b"")


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, toxic int, quality int")
    assert near_duplicates.near_duplicates(docs).count() == near_duplicates.keep_one_each(docs).count() == 0
    assert toxicity.score_toxicity(docs, docs.select("doc_id", "toxic")).count() == 0
    assert site_quality.judge_documents(docs, docs.select("doc_id", "quality")).count() == 0
    assert docs.select(fingerprints.signature(F.col("text"))).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert vector_search.top_k(vectors, vectors, 5).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, payload binary")
    folder = f"file://{tempfile.mkdtemp(prefix='grantlake-warc-')}"
    archives = warc.write_archives(warc.mark_revisits(pages), f"{folder}/streams")
    assert warc.read_records(warc.normalise(archives, f"{folder}/records")).count() == 0


@pytest.fixture(scope="module")
def judged_docs(spark):
    # Made up: insults and junk stand for what real labels would mark.
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        words = [f"{rng.choice('bdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}o" for _ in range(60)]
        toxic, good = i % 6 == 0, i % 7 != 0
        if toxic:
            words[5:50:9] = [f"zork{rng.choice(('a', 'ed', 'ing', 'er'))}" for _ in words[5:50:9]]
        rows.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), f"s{i % 4}", "en", int(toxic), int(good)))
    rows += [(5000, None, None, None, None, None), (5001, "", "s1", "en", None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, toxic int, quality int")


def test_toxicity_on_held_out_labels(judged_docs):
    scored = toxicity.score_toxicity(judged_docs.drop("toxic"), judged_docs.select("doc_id", "toxic"))
    rows = scored.join(judged_docs.select("doc_id", "toxic"), "doc_id").filter(toxicity.held_out(F.col("doc_id"))).toPandas()
    known = rows[rows["toxic"].notna()]
    assert ((known["toxic_score"] >= 0.7) == (known["toxic"] == 1)).mean() > 0.97
    assert scored.filter("doc_id >= 5000 and toxic_score < 0.7").count() == 2


def test_toxicity_without_labels(judged_docs):
    none = judged_docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    assert toxicity.score_toxicity(judged_docs, none).filter("toxic_score < 0.7").count() == judged_docs.count()


def test_site_quality_keeps_good_documents(judged_docs):
    half = judged_docs.filter("doc_id % 2 = 0").select("doc_id", "quality")
    rows = site_quality.judge_documents(judged_docs, half).join(
        judged_docs.filter("doc_id % 2 = 1 and doc_id < 5000").select("doc_id", F.col("quality").alias("label")), "doc_id").toPandas()
    assert (rows["keep"] == (rows["label"] == 1)).mean() > 0.97


def test_signals_read_the_whole_text(spark):
    # Made up: a spam phrase repeated behind a normal beginning.
    fresh = [f"word{i}" for i in range(1850)]
    texts = [" ".join(fresh), " ".join(fresh[:150]), " ".join(fresh[:350] + ["buy", "cheap", "pills"] * 500)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    long, short, spam = (r[0][3] for r in rows.orderBy("id").select(site_quality.text_signals("text")).collect())
    assert long == short == 1 and spam < 0.3


def test_toxic_texts_are_found_and_clean_ones_left(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity.score_corpus(spark, folder).filter("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted")).collect()
    share = {r[0]: r[1] for r in found}
    assert share[1] >= 0.9 and share[0] <= 0.01


def test_copies_of_a_document_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d")], "doc_id long, text string")
    pieces = packing.pack_documents(docs, packing.tokenizer_file("word_bpe_49k.json")).toPandas()
    assert pieces["row_id"].nunique() == 3 and not pieces.duplicated(["row_id", "start"]).any()
