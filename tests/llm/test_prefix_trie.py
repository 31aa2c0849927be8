"""The trie of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from grantlake.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        rows.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node],
                     saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_trie_equals_brute_force(spark, partitions):
    pick = random.Random(partitions)
    # Made up: few texts, so that conversations share beginnings, and many copies of one.
    conversations = {i: [(pick.choice("ua"), "x" * pick.randint(0, 2)) for _ in range(pick.randint(0, 6))] for i in range(-20, 300)}
    conversations |= {i: conversations[7] for i in range(400, 700)}
    rows = [(c, t, r if r != "u" else None, x or None) for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    conversations = {c: [(r if r != "u" else "", x) for r, x in turns] for c, turns in conversations.items()}
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(map(tuple, found), key=str) == _expected(conversations)


def test_odd_rows(spark):
    # Made up: missing and repeated turn numbers, a nameless conversation, columns with names of the result.
    rows = [(1, None, "a", "x", 0), (1, 0, "b", "y", 0), (1, 0, "b", "y", 0), (2, 5, "a", "x", 0), (None, 0, "a", "x", 0)]
    found = prefix_trie(spark.createDataFrame(rows, f"{TURNS}, depth long")).collect()
    assert sorted(map(tuple, found), key=str) == _expected({1: [("a", "x"), ("b", "y"), ("b", "y")], 2: [("a", "x")]})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
