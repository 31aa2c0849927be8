"""Word-aligned coding and token files: exact round trips."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from grantlake.llm import token_files, word_coding
from grantlake.llm.packing import tokenizer_file

NAME = "word_bpe_49k.json"


@pytest.mark.parametrize("bits", [1, 4, 9, 16, 33, 60, 64])
@pytest.mark.parametrize("n", [0, 1, 61, word_coding.BLOCK, 3 * word_coding.BLOCK + 7])
def test_numbers_round_trip(bits, n):
    random = np.random.default_rng(n + bits)
    numbers = random.integers(0, 1 << bits, n, np.uint64, endpoint=False) if bits < 64 else random.integers(0, 2**64, n, np.uint64)
    numbers >>= random.integers(0, bits, n).astype(np.uint64) * (random.random(n) < 0.5)
    words, offsets = word_coding.encode(numbers)
    assert len(offsets) == -(-n // word_coding.BLOCK)
    assert (word_coding.decode(words, offsets, n) == numbers).all()


def test_small_numbers_share_words():
    words, _ = word_coding.encode(np.ones(word_coding.BLOCK, np.uint64))
    assert len(words) == -(-word_coding.BLOCK // 60)


@pytest.mark.parametrize("kind", [np.uint16, np.uint32, np.uint64])
def test_words_hold_as_many_numbers_as_fit(kind):
    random = np.random.default_rng(4)
    numbers = (2 ** random.uniform(0, 16, word_coding.BLOCK + 99)).astype(kind)
    expected = []
    for block in (numbers[: word_coding.BLOCK].tolist(), numbers[word_coding.BLOCK :].tolist()):
        while block:
            count = next(n for n in word_coding.COUNTS if max(block[:n]) >> 60 // n == 0)
            expected.append(word_coding.COUNTS.index(count) + 1)
            block = block[count:]
    words, _ = word_coding.encode(numbers)
    assert (words >> np.uint64(60)).tolist() == expected


def test_files_give_back_all_ids(spark):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    texts = ["Some words, 12 of them.", "", None, "long " * 60_000, "É<|endoftext|> x"]
    # Made up: repeated and missing ids, and columns that files do not hold.
    rows = [(i * 7 % 101 - 3, texts[i % 5], i, "x") for i in range(101)] + [(5, "again", 0, "y"), (5, "again", 0, "y"), (None, "no id", 0, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, ids string").repartition(5)
    files = token_files.write_token_files(docs, f"file://{tempfile.mkdtemp(prefix='run-')}", tokenizer_file(NAME))
    found = sorted(token_files.read_documents(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    at = 0
    for row in found:
        assert row["start"] == at
        at += len(row["ids"]) // 4
    expected = sorted((str(r[0]), np.asarray([*direct.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in rows)
    assert sorted((str(r["doc_id"]), bytes(r["ids"])) for r in found) == expected


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, f"file://{tempfile.mkdtemp(prefix='run-')}", tokenizer_file(NAME))
    assert token_files.read_documents(files).count() == 0
