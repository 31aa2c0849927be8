"""Mixing, chat formatting, packing and line dedup on small made-up tables."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import chat, mixing, packing, site_lines

DOCS = "doc_id long, text string, source string, lang string, n_chars long, size string"


@pytest.fixture(scope="module")
def docs(spark):
    # Made up: sources of very unequal sizes, with null, empty, blank and repeated texts.
    rows = [(i, " \n".join(f"w{i}x{j}" for j in range(40 + i % 90)), "big" if i % 3 else f"s{i % 5}", "en", 0, "?")
            for i in range(400)]
    rows += [(900, None, "big", None, None, None), (901, "", None, "en", 0, "?"), (902, " \t ", "s1", "en", 3, "?"),
             (903, "one two", None, "en", 7, "?"), (3, rows[3][1], rows[3][2], "en", 0, "?")]
    return spark.createDataFrame(rows, DOCS)


def test_mix_reaches_targets(docs):
    plan = mixing.plan_mix(docs, block_words=4, shard_bytes=20_000)
    rows = plan.toPandas()
    assert len(rows) == docs.count() and (rows["taken"] <= 3 * rows["size"]).all()
    sources = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"),
                                                       taken=("taken", "sum"))
    assert abs(sources["target"].sum() - sources["size"].sum()) < 1e-6 * sources["size"].sum()
    assert (sources["target"] <= 3 * sources["size"] + 1e-9).all()
    assert ((sources["taken"] - sources["target"]).abs() <= 8).all()
    again = mixing.plan_mix(docs.repartition(7), block_words=4, shard_bytes=20_000).toPandas()
    key = ["doc_id", "source", "size", "taken"]
    assert sorted(map(str, rows[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))


def test_mixed_texts_hold_the_words_taken(docs):
    taken = mixing.plan_mix(docs, block_words=4).agg(F.sum("taken")).first()[0]
    mixed = mixing.mix_documents(docs, block_words=4)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == taken


def test_seats_go_to_the_highest_quotients(spark):
    votes = {"a": 53000.0, "b": 24000.0, "c": 23000.0, "d": 10.0, "e": 0.0}
    for seats in (0, 1, 7, 50, 333):
        table = spark.createDataFrame([(k, v, seats) for k, v in votes.items()], "key string, votes double, seats long")
        found = {r["key"]: r["won"] for r in mixing.apportion(table, [], "key", "votes", "seats", "won").collect()}
        expected = dict.fromkeys(votes, 0)
        for _ in range(seats):
            best = max(votes, key=lambda k: votes[k] / (2 * expected[k] + 1))
            expected[best] += 1
        assert found == expected


def test_chats_read_back(spark):
    # Made up: texts that hold the template's own markers.
    odd = ["<turn>", "a</turn>", r"<\next> \<", r"x<\\text>", "", None]
    rows = [(c, t, ("user", "assistant", "user", None)[(c + t // 2) % 4], odd[(c + t) % 6]) for c in range(6) for t in range(7)]
    rows.append((0, 0, rows[0][2], rows[0][3]))
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss_text(F.col("segments")).alias("loss")).collect()
    assert len(read) == 6
    for row in read:
        own = sorted((t, r or "", x or "") for c, t, r, x in rows if c == row["conv_id"])
        assert [tuple(x) for x in row["turns"]] == [x[1:] for x in own]
        assert row["loss"] == "".join(x for _, r, x in own if r == "assistant")


def test_packing_matches_the_tokenizer(spark):
    from tokenizers import Tokenizer

    name = "word_bpe_49k.json"
    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["It's 12a b!!&& Ünïcode, ΣΑΣ. İx y\x1cz", "", None, "word " * 5000, "é <|endoftext|> don't", "a,b. (c)"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(rows, packing.tokenizer_file(name), max_length=256).toPandas()
    assert pieces["sequence_id"].is_unique and (pieces["offset"] == 0).all()
    assert all(n & (n - 1) == 0 and n <= 256 for n in pieces["length"])
    for doc_id, text in enumerate(texts):
        own = pieces[pieces["doc_id"] == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == direct.encode(text or "", add_special_tokens=False).ids + [1]
        assert list(own["start"]) == list(np.cumsum(own["length"]) - own["length"])


def test_site_lines_go_where_common(spark):
    rows = [(i, f"Menu \nstory {i}\n\nshared" if i < 5 else f"Menu\nstory {i}", "a") for i in range(60)]
    rows += [(100 + i, f"Menu\nother {i}", "b" if i else None) for i in range(3)] + [(200, None, "a"), (201, "", "a")]
    found = {r["doc_id"]: r for r in site_lines.drop_site_lines(spark.createDataFrame(
        rows, "doc_id long, text string, source string")).collect()}
    assert found[1]["text"] == "story 1\n\nshared" and found[1]["lines_dropped"] == 1
    assert found[101]["text"] == "Menu\nother 1" and found[200]["text"] is None and found[201]["text"] == ""


def test_line_common_to_all_sites_goes_everywhere(spark):
    rows = [(held, f"Subscribe\nstory {i}" if i < held else f"story {i}") for held in (8, 10, 13) for i in range(100)]
    found = site_lines.drop_site_lines(spark.createDataFrame(rows, "source long, text string"))
    assert {r[0]: r[1] for r in found.groupBy("source").agg(F.sum("lines_dropped")).collect()} == {8: 8, 10: 10, 13: 13}


def test_small_sites_lose_menus_but_not_copied_pages(spark):
    rows = [(n, f"Menu\nstory {n} {i}") for n in (3, 4) for i in range(n)]
    rows += [(9, f"story {i}") for i in range(6)] + [(9, "copied\nstory")] * 5
    found = site_lines.drop_site_lines(spark.createDataFrame(rows, "source long, text string"))
    assert {r[0]: r[1] for r in found.groupBy("source").agg(F.sum("lines_dropped")).collect()} == {3: 3, 4: 4, 9: 0}


def test_dropped_lines_match_brute_force(spark):
    rng = random.Random(8)
    lines = [f"line {i}" for i in range(30)]
    rows = [(i, "\n".join(x for k, x in enumerate(lines) if rng.random() < 0.3 / (k % 10 + 1)), f"s{min(i % 7, 3)}")
            for i in range(400)]
    held = defaultdict(set)
    for _, text, source in rows:
        held[source].add(text)
    share = {(s, x): sum(x in t.split("\n") for t in texts) for s, texts in held.items() for x in lines}
    pages = {k: n / len(held[k[0]]) for k, n in share.items() if n >= 3}
    sites = Counter(x for (_, x), part in pages.items() if part > 0.05)
    common = {(s, x) for (s, x), part in pages.items() if part > (0.05 if sites[x] > 1 else 0.1)}
    expected = {i: "\n".join(x for x in text.split("\n") if (s, x) not in common) for i, text, s in rows}
    found = site_lines.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected
    assert 0 < len(common) < len(share)


def test_empty_tables(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).count() == 0
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix_documents(docs).count() == 0
    assert site_lines.drop_site_lines(docs).count() == 0
    assert packing.pack_documents(docs, packing.tokenizer_file("word_bpe_49k.json")).count() == 0
