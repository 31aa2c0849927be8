"""Data-quality reports over landed and Gold tables.

Reports are single DataFrames built as unions of per-table aggregates, so
one Spark job computes all of them; nothing is looped over on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.text import utrim
from grantlake.operators.ordering import POSITION
from grantlake.plans.gold import GOLD_CTES, GOLD_TABLES, StarModel, cached_model
from grantlake.plans.silver import sql_trim
from grantlake.sources.landing import STAR_DATASETS, Landing

# Gold dimension keys that must be unique: (table, key column).
UNIQUE_KEYS = [
    ("dim_organization", "org_sk"),
    ("dim_time", "date_key"),
    ("dim_country", "country_key"),
    ("dim_program", "program_id"),
    ("dim_topic", "topic_id"),
    ("dim_status", "status_id"),
]

# Foreign keys: (referencing table, column, dimension table, dimension column).
FOREIGN_KEYS = [
    ("fact_funding", "projectID", "dim_project", "projectID"),
    ("bridge_project_topic", "projectID", "dim_project", "projectID"),
    ("bridge_project_program", "projectID", "dim_project", "projectID"),
    ("bridge_project_priority", "projectID", "dim_project", "projectID"),
    ("fact_funding", "org_sk", "dim_organization", "org_sk"),
    ("bridge_project_topic", "topic_id", "dim_topic", "topic_id"),
    ("bridge_project_program", "program_id", "dim_program", "program_id"),
    ("bridge_project_priority", "priority_id", "dim_policy_priority", "priority_id"),
    ("bridge_project_status", "status_id", "dim_status", "status_id"),
]

REPORT_SCHEMA = "table_name string, key_column string, key_value string, rows bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(model: StarModel) -> DataFrame:
    """Values of the unique dimension keys that occur in more than one row."""
    frames = []
    for table, key in UNIQUE_KEYS:
        counts = (model.table(table).where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))
        frames.append(counts.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                                    F.col(key).cast("string").alias("key_value"), "rows"))
    return _union(frames)


def dangling_keys(model: StarModel) -> DataFrame:
    """Fact and bridge key values with no row in their dimension."""
    frames = []
    for table, col, dim, dim_col in FOREIGN_KEYS:
        counts = (model.table(table).where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("rows")))
        known = model.table(dim).select(F.col(dim_col).alias(col))
        missing = counts.join(known, col, "left_anti")
        frames.append(missing.select(F.lit(table).alias("table_name"), F.lit(col).alias("key_column"),
                                     F.col(col).cast("string").alias("key_value"), "rows"))
    return _union(frames)


def row_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows, status) for each table; empty tables are 'SKIPPED'."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    return _union(frames).select(
        "table_name", "rows",
        F.when(F.col("rows") > 0, F.lit("OK")).otherwise(F.lit("SKIPPED")).alias("status"))


def load_report(model: StarModel) -> DataFrame:
    """Row counts of every Gold table."""
    from grantlake.plans.gold import materialize_tables
    return row_count_report(materialize_tables(model, list(GOLD_TABLES)))


def duplicate_rows(landing: Landing) -> DataFrame:
    """Per landed dataset: rows, distinct rows ignoring load metadata, and repeats.

    One aggregation per table: rows are grouped by content (nulls equal),
    then the group sizes are summed and counted.
    """
    frames = []
    for name in STAR_DATASETS:
        df = landing.table(name)
        content = [c for c in df.columns if c not in POSITION]
        groups = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                      .select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    return _union(frames).withColumn("repeated", F.col("rows") - F.col("distinct_rows"))


def name_variants(participations: DataFrame) -> DataFrame:
    """Organisation ids landed with more than one distinct name."""
    rows = (participations.select(utrim("organisationID").alias("organisationID"), "name")
            .where(F.col("organisationID").isNotNull() & (F.col("organisationID") != "")))
    totals = rows.groupBy("organisationID").agg(F.count(F.lit(1)).alias("rows"))
    names = (rows.where(F.col("name").isNotNull()).distinct()
             .groupBy("organisationID")
             .agg(F.count(F.lit(1)).alias("variants"),
                  F.array_sort(F.collect_list("name")).alias("names"))
             .where(F.col("variants") > 1))
    return names.join(totals, "organisationID").select(
        "organisationID", F.col("variants").cast("bigint"), "names", "rows")


def gold_key_violations(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Duplicate values of the unique Gold dimension keys."""
    return key_violations(cached_model(spark, landed_dir))


def gold_dangling_keys(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Fact and bridge keys pointing at no dimension row."""
    return dangling_keys(cached_model(spark, landed_dir))


def gold_load_report(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Row counts of the Gold tables built from the landing folder."""
    return load_report(cached_model(spark, landed_dir))


def duplicate_landing_rows(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Rows landed more than once with identical content, per dataset."""
    return duplicate_rows(Landing(spark, landed_dir))


def organisation_name_variants(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Organisation ids landed with several spellings of their name."""
    return name_variants(Landing(spark, landed_dir).participations)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB).

GOLD_KEY_VIOLATIONS_SQL = f"""
WITH {GOLD_CTES}
SELECT * FROM (
  SELECT 'dim_organization' AS table_name, 'org_sk' AS key_column, CAST(org_sk AS VARCHAR) AS key_value, count(*) AS rows FROM dorg GROUP BY org_sk
  UNION ALL SELECT 'dim_time', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dt GROUP BY date_key
  UNION ALL SELECT 'dim_country', 'country_key', country_key, count(*) FROM dc GROUP BY country_key
  UNION ALL SELECT 'dim_program', 'program_id', CAST(program_id AS VARCHAR), count(*) FROM dim_program GROUP BY program_id
  UNION ALL SELECT 'dim_topic', 'topic_id', CAST(topic_id AS VARCHAR), count(*) FROM dim_topic GROUP BY topic_id
  UNION ALL SELECT 'dim_status', 'status_id', CAST(status_id AS VARCHAR), count(*) FROM dstat GROUP BY status_id)
WHERE rows > 1 AND key_value IS NOT NULL
"""

GOLD_DANGLING_KEYS_SQL = f"""
WITH {GOLD_CTES}
SELECT * FROM (
  SELECT 'fact_funding' AS table_name, 'projectID' AS key_column, projectID AS key_value, count(*) AS rows
    FROM ff WHERE projectID NOT IN (SELECT projectID FROM dp) GROUP BY projectID
  UNION ALL SELECT 'bridge_project_topic', 'projectID', projectID, count(*)
    FROM bridge_topic WHERE projectID NOT IN (SELECT projectID FROM dp) GROUP BY projectID
  UNION ALL SELECT 'bridge_project_program', 'projectID', projectID, count(*)
    FROM bridge_program WHERE projectID NOT IN (SELECT projectID FROM dp) GROUP BY projectID
  UNION ALL SELECT 'bridge_project_priority', 'projectID', projectID, count(*)
    FROM bridge_priority WHERE projectID NOT IN (SELECT projectID FROM dp) GROUP BY projectID
  UNION ALL SELECT 'fact_funding', 'org_sk', CAST(org_sk AS VARCHAR), count(*)
    FROM ff WHERE org_sk NOT IN (SELECT org_sk FROM dorg) GROUP BY org_sk
  UNION ALL SELECT 'bridge_project_topic', 'topic_id', CAST(topic_id AS VARCHAR), count(*)
    FROM bridge_topic WHERE topic_id NOT IN (SELECT topic_id FROM dim_topic) GROUP BY topic_id
  UNION ALL SELECT 'bridge_project_program', 'program_id', CAST(program_id AS VARCHAR), count(*)
    FROM bridge_program WHERE program_id NOT IN (SELECT program_id FROM dim_program) GROUP BY program_id
  UNION ALL SELECT 'bridge_project_priority', 'priority_id', CAST(priority_id AS VARCHAR), count(*)
    FROM bridge_priority WHERE priority_id NOT IN (SELECT priority_id FROM dim_priority) GROUP BY priority_id
  UNION ALL SELECT 'bridge_project_status', 'status_id', CAST(status_id AS VARCHAR), count(*)
    FROM bstat WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM dstat) GROUP BY status_id)
"""

GOLD_LOAD_REPORT_SQL = f"""
WITH {GOLD_CTES},
c AS (
  SELECT 'dim_project' AS table_name, (SELECT count(*) FROM dp) AS rows
  UNION ALL SELECT 'dim_organization', (SELECT count(*) FROM dorg)
  UNION ALL SELECT 'fact_funding', (SELECT count(*) FROM ff)
  UNION ALL SELECT 'dim_time', (SELECT count(*) FROM dt)
  UNION ALL SELECT 'dim_country', (SELECT count(*) FROM dc)
  UNION ALL SELECT 'dim_topic', (SELECT count(*) FROM dim_topic)
  UNION ALL SELECT 'bridge_project_topic', (SELECT count(*) FROM bridge_topic)
  UNION ALL SELECT 'dim_program', (SELECT count(*) FROM dim_program)
  UNION ALL SELECT 'bridge_project_program', (SELECT count(*) FROM bridge_program)
  UNION ALL SELECT 'dim_status', (SELECT count(*) FROM dstat)
  UNION ALL SELECT 'bridge_project_status', (SELECT count(*) FROM bstat)
  UNION ALL SELECT 'dim_policy_priority', (SELECT count(*) FROM dim_priority)
  UNION ALL SELECT 'bridge_project_priority', (SELECT count(*) FROM bridge_priority)
  UNION ALL SELECT 'project_link_counts', (SELECT count(*) FROM plc))
SELECT table_name, rows, CASE WHEN rows > 0 THEN 'OK' ELSE 'SKIPPED' END AS status FROM c
"""


def _duplicate_sql(table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {table})) AS distinct_rows")


# Content columns of each landed dataset (all but src_file, src_line).
LANDED_CONTENT_COLUMNS = {
    "projects": ["id", "acronym", "status", "title", "abstract", "startDate", "endDate",
                 "totalCost", "ecMaxContribution", "country", "keywords", "fundingScheme",
                 "contentUpdateDate", "rcn", "unnamed_14"],
    "participations": ["projectID", "projectAcronym", "organisationID", "vatNumber", "name",
                       "shortName", "SME", "activityType", "street", "postCode", "city", "country",
                       "nutsCode", "geolocation", "organizationURL", "role", "ecContribution",
                       "netEcContribution", "totalCost", "endOfParticipation"],
    "topic_links": ["projectID", "topic", "title"],
    "legal_basis": ["projectID", "legalBasis", "title", "uniqueProgrammePart"],
    "priority_links": ["projectID", "code", "label"],
    "web_links": ["projectID", "physUrl", "type", "title", "availableLanguages", "archivedDate"],
    "web_items": ["projectID", "language", "type", "uri", "title", "availableDate"],
}

DUPLICATE_LANDING_ROWS_SQL = ("SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated "
                              "FROM (" + " UNION ALL ".join(
                                  _duplicate_sql(t, c) for t, c in LANDED_CONTENT_COLUMNS.items()) + ")")

ORGANISATION_NAME_VARIANTS_SQL = f"""
WITH r AS (SELECT {sql_trim('organisationID')} AS organisationID, name FROM participations
           WHERE {sql_trim('organisationID')} <> '')
SELECT organisationID, count(DISTINCT name) AS variants,
       list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names, count(*) AS rows
FROM r GROUP BY organisationID
HAVING count(DISTINCT name) > 1
"""
