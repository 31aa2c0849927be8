"""File-order operators against brute force, with blocks small enough to matter."""

from __future__ import annotations

import random

import pytest

from grantlake.operators.ordering import dense_ids_by_first_seen, first_rows, number_in_order


def _rows(seed: int, n: int = 200):
    rnd = random.Random(seed)
    files = ["a.csv", "b.csv", "c.CSV", "z/late.csv"]
    positions = rnd.sample([(f, line) for f in files for line in range(1, 120)], n)
    # Codes repeat, some are null, and labels are sometimes missing.
    return [(f, line, rnd.choice(["x", "y", "Y", " y", None, "w"]),
             rnd.choice(["L1", None, "L2"])) for f, line in positions]


@pytest.mark.parametrize("block", [1, 3, 7, 1 << 20])
def test_number_in_order_is_gap_free_in_file_order(spark, block):
    rows = _rows(block)
    df = spark.createDataFrame(rows, "src_file string, src_line bigint, code string, label string")
    got = {(r.src_file, r.src_line): r.n for r in number_in_order(df, "n", block_lines=block).collect()}
    expected = {pos: i + 1 for i, pos in enumerate(sorted((f, l) for f, l, _, _ in rows))}
    assert got == expected


def test_first_rows_and_dense_ids_match_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "src_file string, src_line bigint, code string, label string")
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    first = {}
    for f, l, code, label in ordered:
        first.setdefault(code, (f, l, label))
    got = {r.code: (r.src_file, r.src_line, r.label) for r in first_rows(df, ["code"], ["label"]).collect()}
    assert got == first
    codes = []
    for _, _, code, _ in ordered:
        if code is not None and code not in codes:
            codes.append(code)
    labels = {}
    for _, _, code, label in ordered:
        if code is not None and label is not None:
            labels.setdefault(code, label)
    dim = {r.code: (r.id, r.label) for r in dense_ids_by_first_seen(df, "code", "id", "label").collect()}
    assert dim == {c: (i + 1, labels.get(c)) for i, c in enumerate(codes)}
