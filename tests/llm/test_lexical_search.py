"""Ranked search against scoring every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from grantlake.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if doc_id is not None]
    df = Counter(t for _, c in counts for t in c)
    n_docs, n_words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    asked: dict = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(_terms(text))
    rows = []
    for item_id, terms in asked.items():
        found = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_words, 1)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if c[t])
            if score > 0:
                found.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    pick = random.Random(4)
    # Made up: a few very common words and many rare ones, copies, odd characters, null and empty texts.
    words = [*"the of And in to".split() * 40, *(f"w{i}" for i in range(300)), "Éa", "éa", "x_y", "1٣", "<b>"]
    docs = [(i, pick.choice(" \n,.").join(pick.choices(words, k=pick.randint(1, 80)))) for i in range(700)]
    docs += [(1000 + i, docs[i % 3][1]) for i in range(60)] + [(2000, None), (2001, ""), (2002, "\x00--"), (None, "w1"), (5, docs[5][1])]
    items = [(i, " ".join(pick.choices(words, k=pick.randint(1, 30)))) for i in range(30)]
    items += [(50, None), (51, ""), (52, "nowhere"), (None, "w3 the"), (3, "w7 w8"), items[4]]
    return docs, items


@pytest.mark.parametrize("k, block_bytes, terms", [(10, 3000, 100_000), (3, 8_000_000, 100_000), (900, 20_000, 40)])
def test_search_equals_brute_force(spark, corpus, monkeypatch, k, block_bytes, terms):
    monkeypatch.setattr(lexical_search, "_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "_TERMS_AT_ONCE", terms)
    docs, items = corpus
    index = lexical_search.index_documents(spark.createDataFrame([(*x, 0) for x in docs], "doc_id long, text string, score int"))
    found = lexical_search.search(index, spark.createDataFrame([(*x, 0) for x in items], "item_id long, text string, term int"), k)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, items, k)


def test_pairs_bound_what_terms_add_together():
    import numpy as np

    # Two terms that peak in different documents.
    lists = {0: (np.array([0, 1]), np.array([9, 1])), 1: (np.array([0, 1]), np.array([2, 8]))}
    block = lexical_search._Block(np.array([5, 6]), lists, {0: 9, 1: 8}, {})
    block.together = {(a, b): s for a, b, s in lexical_search._joint_scores(block, [(0, 1)])}
    assert block.bounds(lexical_search._Query(1, [0, 1])) == ([0, 1], [0, 9, 11])


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(lexical_search.index_documents(docs), items).count() == 0
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(lexical_search.index_documents(docs), one).count() == 0
