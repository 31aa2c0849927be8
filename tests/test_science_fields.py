"""Science fields: a roll-up worked out by hand, and equivalent SQL."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck

from grantlake.plans import science_fields
from grantlake.sources.landing import Lake


def test_each_project_counts_once_per_field(spark):
    # Made up: one project with two topics of one field, links to a middle level, untidy and empty paths.
    links = [("1", "/a/b/c"), ("1", "/A / b/d/"), ("2", " /a/b"), ("2", "/a/b"), (" 3", "/a"), ("3", None), ("3", " / "), ("9", "/a")]
    projects = spark.createDataFrame([("1", 10.0), ("2", None), ("3", 5.0)], "projectID string, ecMaxContribution double")
    found = science_fields.field_funding(spark.createDataFrame(links, "projectID string, path string"), projects)
    assert sorted(map(tuple, found.collect())) == [
        ("a", 1, None, 1, 3, 15.0), ("a/b", 2, "a", 1, 2, 10.0), ("a/b/c", 3, "a/b", 1, 1, 10.0), ("a/b/d", 3, "a/b", 1, 1, 10.0)]


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_funding_equals_sql(spark, lake_dir, request, name):
    folder = request.getfixturevalue(name)
    found = science_fields.science_field_funding(spark, folder, lake_dir)
    assert_same_rows(found, duck(folder), science_fields.SCIENCE_FIELD_FUNDING_SQL)
    landed = spark.read.parquet(f"{folder}/science_links.parquet")
    assert sorted(map(str, Lake(spark, lake_dir).read("silver", "euroSciVoc").collect())) == sorted(map(str, landed.collect()))
