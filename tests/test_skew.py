"""Split joins equal plain joins, with a key holding most of the rows."""

from __future__ import annotations

import pytest

from grantlake.operators.skew import hot_keys, split_join


@pytest.fixture(scope="module")
def tables(spark):
    # One key holds 60% of the rows; nulls and keys missing from the dimension are included.
    rows = [(i, "HOT" if i % 5 < 3 else (None if i % 17 == 0 else f"k{i % 7}")) for i in range(500)]
    big = spark.createDataFrame(rows, "row_id int, key string")
    dim = spark.createDataFrame([("HOT", 1), ("k1", 2), ("k2", 3), ("k9", 4)], "key string, val int")
    return big, dim


def test_hot_keys_are_bounded(tables):
    big, _ = tables
    assert hot_keys(big, "key", share=0.5) == ["HOT"]
    assert set(hot_keys(big, "key", share=0.01)) == {"HOT", "k0", "k1", "k2", "k3", "k4", "k5", "k6"}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("share", [0.01, 0.3, 0.99])
def test_split_join_equals_join(tables, how, share):
    big, dim = tables
    expected = sorted(map(tuple, big.join(dim, "key", how).select("row_id", "key", "val").collect()),
                      key=repr)
    got = sorted(map(tuple, split_join(big, dim, "key", how, share).select("row_id", "key", "val")
                     .collect()), key=repr)
    assert got == expected
