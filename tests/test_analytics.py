"""Reporting and quality queries against their equivalent SQL (sf0.01)."""

from __future__ import annotations

import itertools

import pandas as pd
import pytest
from support import assert_same_rows, duck

from grantlake.operators.pairs import shared_group_pairs
from grantlake.plans import analytics, gold, quality
from grantlake.sources.landing import Landing


@pytest.fixture(scope="module")
def model(spark, sf_dir):
    return gold.StarModel.from_folder(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


CASES = [
    (analytics.funding_by_country_year, analytics.FUNDING_BY_COUNTRY_YEAR_SQL),
    (analytics.funding_by_program_year, analytics.FUNDING_BY_PROGRAM_YEAR_SQL),
    (analytics.funding_by_topic, analytics.FUNDING_BY_TOPIC_SQL),
    (analytics.top_organizations_by_funding, analytics.TOP_ORGANIZATIONS_BY_FUNDING_SQL),
    (analytics.collaboration_pairs, analytics.COLLABORATION_PAIRS_SQL),
    (analytics.country_collaboration, analytics.COUNTRY_COLLABORATION_SQL),
    (analytics.project_duration_by_status, analytics.PROJECT_DURATION_BY_STATUS_SQL),
    (analytics.project_countries, analytics.PROJECT_COUNTRIES_SQL),
    (analytics.funding_by_activity_type, analytics.FUNDING_BY_ACTIVITY_TYPE_SQL),
    (analytics.programme_topic_overlap, analytics.PROGRAMME_TOPIC_OVERLAP_SQL),
    (analytics.new_participants_by_year, analytics.NEW_PARTICIPANTS_BY_YEAR_SQL),
    (quality.key_violations, quality.GOLD_KEY_VIOLATIONS_SQL),
    (quality.dangling_keys, quality.GOLD_DANGLING_KEYS_SQL),
    (quality.load_report, quality.GOLD_LOAD_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(model, con, fn, sql):
    assert_same_rows(fn(model), con, sql)


def test_landing_reports_match_sql(spark, sf_dir, con):
    landing = Landing(spark, sf_dir)
    assert_same_rows(quality.duplicate_rows(landing), con, quality.DUPLICATE_LANDING_ROWS_SQL)
    assert_same_rows(quality.name_variants(landing.participations), con,
                     quality.ORGANISATION_NAME_VARIANTS_SQL)


def _brute_force_pairs(rows, min_shared):
    groups = {}
    for g, m in set(rows):
        if g is not None and m is not None:
            groups.setdefault(g, set()).add(m)
    counts = {}
    for members in groups.values():
        for a, b in itertools.combinations(sorted(members), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return sorted((a, b, n) for (a, b), n in counts.items() if n >= min_shared)


@pytest.mark.parametrize("large", [1, 2, 3, 100])
def test_shared_pairs_match_brute_force(spark, large):
    # Groups of mixed sizes, one holding most members, plus nulls and repeats.
    rows = [(g, m) for g in range(6) for m in range(g * 2, g * 2 + 3)]
    rows += [(10, m) for m in range(12)] + [(11, m) for m in range(0, 12, 2)]
    rows += [(12, 1), (12, 3), (12, 1), (None, 4), (13, None)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["g", "m"]).astype("Int64"))
    for min_shared in (2, 3):
        got = shared_group_pairs(df, "g", "m", min_shared=min_shared, large_group_size=large)
        assert sorted(tuple(r) for r in got.collect()) == _brute_force_pairs(rows, min_shared)
