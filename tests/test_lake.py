"""The versioned lake and where it lives."""

from __future__ import annotations

import os
import tempfile

from grantlake.session import lake_dir_for
from grantlake.sources.landing import Lake, list_names


def test_writes_add_versions_and_never_remove_files(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="grantlake-lake-"))
    assert lake.read("gold", "t") is None and lake.current("gold", "t") is None
    first = lake.write(spark.createDataFrame([(1,)], "x int"), "gold", "t", tag="a")
    old_location = lake.current("gold", "t")
    old_files = sorted(os.listdir(old_location.replace("file:", "")))
    second = lake.write(spark.createDataFrame([(2,), (3,)], "x int"), "gold", "t", tag="b")
    assert first.count() == 1 and second.count() == 2
    assert lake.read("gold", "t").count() == 2
    assert lake.has("gold", "t", "b") and not lake.has("gold", "t", "a")
    assert sorted(os.listdir(old_location.replace("file:", ""))) == old_files
    assert len([n for n in list_names(spark, lake.table_dir("gold", "t")) if n.startswith("v")]) == 2


def test_lake_folder_defaults(spark):
    explicit = lake_dir_for(spark, "/data/landing", "/data/lake/")
    assert explicit == "/data/lake"
    derived_a = lake_dir_for(spark, "/data/landing-a")
    derived_b = lake_dir_for(spark, "/data/landing-b")
    assert derived_a != derived_b and "grantlake" in derived_a
    spark.conf.set("grantlake.lake.dir", "/data/shared-lake")
    try:
        assert lake_dir_for(spark, "/data/landing-a") == "/data/shared-lake"
    finally:
        spark.conf.unset("grantlake.lake.dir")
