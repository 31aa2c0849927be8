"""Properties of the Gold build: partition independence and gap-free unique keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from grantlake.plans import analytics, gold

KEYS = [("dim_organization", "org_sk"), ("dim_topic", "topic_id"), ("dim_program", "program_id"),
        ("dim_status", "status_id"), ("dim_policy_priority", "priority_id")]


def _snapshot(spark, sf_dir, partitions: int) -> dict:
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        model = gold.StarModel.from_folder(spark, sf_dir)
        out = {name: sorted(map(repr, model.table(name).collect()))
               for name in ["dim_organization", "fact_funding", "dim_topic", "dim_status"]}
        out["pairs"] = sorted(map(repr, analytics.collaboration_pairs(model).collect()))
        return out
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    assert _snapshot(spark, sf_dir, 1) == _snapshot(spark, sf_dir, 7)


@pytest.mark.parametrize("table,key", KEYS)
def test_surrogate_keys_are_unique_and_gap_free(spark, sf_dir, table, key):
    df = gold.StarModel.from_folder(spark, sf_dir).table(table)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("d"),
                 F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    assert row.n == row.d and (row.n == 0 or (row.lo == 1 and row.hi == row.n))
