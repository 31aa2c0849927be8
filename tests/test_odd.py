"""Every SQL-stated job on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from support import assert_same_rows, duck

from grantlake.plans import analytics, catalogue, files, gold, quality, search, silver
from grantlake.sources import csv_text
from grantlake.sources.landing import Landing


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return gold.StarModel.from_folder(spark, odd_dir)


@pytest.fixture(scope="module")
def landing(spark, odd_dir):
    return Landing(spark, odd_dir)


@pytest.fixture(scope="module")
def con(odd_dir):
    return duck(odd_dir)


MODEL_CASES = {
    "silver_project": (lambda m: m.silver.project, silver.CLEAN_PROJECTS_SQL),
    "silver_relation": (lambda m: m.silver.organizations_project,
                        silver.CLEAN_ORGANIZATION_PARTICIPATIONS_SQL),
    "silver_info": (lambda m: m.silver.organizations_info.drop("src_file", "src_line"),
                    silver.CLEAN_ORGANIZATION_INFO_SQL),
    **{name: (lambda m, n=name: m.table(n), sql) for name, sql in [
        ("dim_project", gold.DIM_PROJECT_SQL), ("dim_organization", gold.DIM_ORGANIZATION_SQL),
        ("fact_funding", gold.FACT_FUNDING_SQL), ("dim_time", gold.DIM_TIME_SQL),
        ("dim_country", gold.DIM_COUNTRY_SQL), ("dim_topic", gold.DIM_TOPIC_SQL),
        ("bridge_project_topic", gold.BRIDGE_PROJECT_TOPIC_SQL),
        ("dim_program", gold.DIM_PROGRAM_SQL), ("bridge_project_program", gold.BRIDGE_PROJECT_PROGRAM_SQL),
        ("dim_status", gold.DIM_STATUS_SQL), ("bridge_project_status", gold.BRIDGE_PROJECT_STATUS_SQL),
        ("dim_policy_priority", gold.DIM_POLICY_PRIORITY_SQL),
        ("bridge_project_priority", gold.BRIDGE_PROJECT_PRIORITY_SQL),
        ("project_link_counts", gold.PROJECT_LINK_COUNTS_SQL)]},
    "catalogue": (lambda m: catalogue.catalogue(m), catalogue.PROJECT_CATALOGUE_SQL),
    "catalogue_country": (lambda m: catalogue.catalogue(m, country=" de "),
                          catalogue.PROJECT_CATALOGUE_BY_COUNTRY_SQL),
    "funding_by_country_year": (analytics.funding_by_country_year, analytics.FUNDING_BY_COUNTRY_YEAR_SQL),
    "funding_by_program_year": (analytics.funding_by_program_year, analytics.FUNDING_BY_PROGRAM_YEAR_SQL),
    "funding_by_topic": (analytics.funding_by_topic, analytics.FUNDING_BY_TOPIC_SQL),
    "top_organizations": (analytics.top_organizations_by_funding,
                          analytics.TOP_ORGANIZATIONS_BY_FUNDING_SQL),
    "collaboration_pairs": (analytics.collaboration_pairs, analytics.COLLABORATION_PAIRS_SQL),
    "country_collaboration": (analytics.country_collaboration, analytics.COUNTRY_COLLABORATION_SQL),
    "duration_by_status": (analytics.project_duration_by_status,
                           analytics.PROJECT_DURATION_BY_STATUS_SQL),
    "project_countries": (analytics.project_countries, analytics.PROJECT_COUNTRIES_SQL),
    "key_violations": (quality.key_violations, quality.GOLD_KEY_VIOLATIONS_SQL),
    "dangling_keys": (quality.dangling_keys, quality.GOLD_DANGLING_KEYS_SQL),
    "load_report": (quality.load_report, quality.GOLD_LOAD_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(MODEL_CASES))
def test_model_jobs_on_odd_tables(model, con, name):
    fn, sql = MODEL_CASES[name]
    assert_same_rows(fn(model), con, sql)


LANDING_CASES = {
    "duplicates": (quality.duplicate_rows, quality.DUPLICATE_LANDING_ROWS_SQL),
    "name_variants": (lambda l: quality.name_variants(l.participations),
                      quality.ORGANISATION_NAME_VARIANTS_SQL),
    "inventory": (lambda l: files.inventory(l.file_drops), files.LANDING_INVENTORY_SQL),
    "snapshot": (lambda l: files.snapshot(l.file_drops), files.FILE_SNAPSHOT_COMMIT_SQL),
    "versions": (lambda l: files.versions(l.file_drops), files.LATEST_FILE_VERSIONS_SQL),
    "parse_csv": (lambda l: csv_text.parse_lines(l.csv_lines), csv_text.PARSE_LANDED_CSV_SQL),
    "reject_report": (lambda l: csv_text.reject_report(l.csv_lines), csv_text.CSV_REJECT_REPORT_SQL),
    "validate": (lambda l: search.validate(l.search_queries), search.VALIDATE_SEARCH_QUERIES_SQL),
    "vector_quality": (lambda l: search.vector_problems(l.indexed_docs), search.VECTOR_QUALITY_CHECK_SQL),
    "knn_l2": (lambda l: search.vector_search(l.indexed_docs, l.search_queries, "l2"),
               search.VECTOR_KNN_L2_SQL),
    "keyword": (lambda l: search.keyword_search(l.indexed_docs, l.search_queries),
                search.KEYWORD_SEARCH_BM25_SQL),
    "hybrid": (lambda l: search.hybrid(l.indexed_docs, l.search_queries), search.HYBRID_SEARCH_SQL),
    "facets": (lambda l: search.facets(l.indexed_docs), search.FACET_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(LANDING_CASES))
def test_landing_jobs_on_odd_tables(landing, con, name):
    fn, sql = LANDING_CASES[name]
    assert_same_rows(fn(landing), con, sql)
