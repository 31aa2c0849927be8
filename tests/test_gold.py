"""Silver and Gold tables against their equivalent SQL, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck

from grantlake.plans import catalogue, gold, silver


@pytest.fixture(scope="module")
def model(spark, sf_dir):
    return gold.StarModel.from_folder(spark, sf_dir)


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


SILVER_CASES = [
    ("project", silver.CLEAN_PROJECTS_SQL),
    ("organizations_project", silver.CLEAN_ORGANIZATION_PARTICIPATIONS_SQL),
    ("topics", silver.LAND_TOPICS_SQL),
    ("legalBasis", silver.LAND_LEGAL_BASIS_SQL),
    ("policyPriorities", silver.LAND_POLICY_PRIORITIES_SQL),
    ("webLink", silver.LAND_WEB_LINKS_SQL),
    ("webItem", silver.LAND_WEB_ITEMS_SQL),
]


@pytest.mark.parametrize("name,sql", SILVER_CASES)
def test_silver_matches_sql(model, con, name, sql):
    assert_same_rows(model.silver.table(name), con, sql)


def test_organization_info_matches_sql(model, con):
    info = model.silver.organizations_info.drop("src_file", "src_line")
    assert_same_rows(info, con, silver.CLEAN_ORGANIZATION_INFO_SQL)


GOLD_CASES = [
    ("dim_project", gold.DIM_PROJECT_SQL),
    ("dim_organization", gold.DIM_ORGANIZATION_SQL),
    ("fact_funding", gold.FACT_FUNDING_SQL),
    ("dim_time", gold.DIM_TIME_SQL),
    ("dim_country", gold.DIM_COUNTRY_SQL),
    ("dim_topic", gold.DIM_TOPIC_SQL),
    ("bridge_project_topic", gold.BRIDGE_PROJECT_TOPIC_SQL),
    ("dim_program", gold.DIM_PROGRAM_SQL),
    ("bridge_project_program", gold.BRIDGE_PROJECT_PROGRAM_SQL),
    ("dim_status", gold.DIM_STATUS_SQL),
    ("bridge_project_status", gold.BRIDGE_PROJECT_STATUS_SQL),
    ("dim_policy_priority", gold.DIM_POLICY_PRIORITY_SQL),
    ("bridge_project_priority", gold.BRIDGE_PROJECT_PRIORITY_SQL),
    ("project_link_counts", gold.PROJECT_LINK_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", GOLD_CASES)
def test_gold_matches_sql(model, con, name, sql):
    assert_same_rows(model.table(name), con, sql)


def test_row_grain_organizations_match_sql(spark, sf_dir, con):
    model = gold.StarModel.from_folder(spark, sf_dir, organization_grain="row")
    assert_same_rows(model.dim_organization, con, gold.DIM_ORGANIZATION_ROW_GRAIN_SQL)


@pytest.mark.parametrize("country,year", [(None, None), (" fr ", None), (None, 2020), ("de", 2019)])
def test_catalogue_matches_sql(model, con, country, year):
    df = catalogue.catalogue(model, country=country, year=year)
    assert_same_rows(df, con, catalogue.catalogue_sql(country, year))
