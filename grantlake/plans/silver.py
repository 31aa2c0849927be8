"""Bronze -> Silver: clean landed CSV rows into typed Silver tables.

Each cleaner is a pure ``DataFrame -> DataFrame`` function over a landed
table; the ``clean_*``/``land_*`` jobs read the landing folder, write the
Silver table below the lake root and return it.

Silver tables keep load metadata (``src_file``, ``src_line`` of the first row
they came from) where Gold needs file order to number keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.text import day_diff, parse_number, parse_timestamp, utrim
from grantlake.operators.ordering import POSITION, first_rows
from grantlake.session import lake_dir_for
from grantlake.sources.landing import Lake, Landing, drop_blank_headers

PROJECT_KEY = "projectID"

# Organisation attributes split out of the participation rows, in Silver order.
ORGANIZATION_INFO_COLUMNS = [
    "organisationID", "vatNumber", "name", "shortName", "street", "postCode",
    "city", "country", "nutsCode", "geolocation", "organizationURL",
]
# Participation amounts typed as doubles in the Silver relation.
RELATION_AMOUNTS = ["ecContribution", "netEcContribution", "totalCost"]
# Project columns typed in Silver.
PROJECT_DATES = ["startDate", "endDate"]
PROJECT_AMOUNTS = ["totalCost", "ecMaxContribution"]
# The last project column kept; later columns are dropped.
PROJECT_LAST_COLUMN = "keywords"


def canonical_project_key(df: DataFrame) -> DataFrame:
    """Rename ``projectId`` or ``id`` to ``projectID`` unless it already exists."""
    if PROJECT_KEY in df.columns:
        return df
    for alias in ("projectId", "id"):
        if alias in df.columns:
            return df.withColumnRenamed(alias, PROJECT_KEY)
    return df


def _value_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in POSITION]


def silver_projects(projects: DataFrame) -> DataFrame:
    """Typed projects, one row per trimmed project id, first row in file order wins."""
    df = canonical_project_key(drop_blank_headers(projects))
    values = _value_columns(df)
    if PROJECT_LAST_COLUMN in values:
        values = values[: values.index(PROJECT_LAST_COLUMN) + 1]
    df = df.withColumn(PROJECT_KEY, utrim(PROJECT_KEY))
    df = df.where(F.col(PROJECT_KEY).isNotNull() & (F.col(PROJECT_KEY) != ""))
    others = [c for c in values if c != PROJECT_KEY]
    first = first_rows(df, [PROJECT_KEY], others)
    typed = []
    for c in values:
        if c in PROJECT_DATES:
            typed.append(parse_timestamp(c).alias(c))
        elif c in PROJECT_AMOUNTS:
            typed.append(parse_number(c).alias(c))
        else:
            typed.append(F.col(c))
    out = first.select(*typed, *POSITION)
    if all(c in values for c in PROJECT_DATES):
        out = out.withColumn("duration_days", day_diff("startDate", "endDate"))
    return out.select(*values, *[c for c in out.columns if c not in values and c not in POSITION],
                      *POSITION)


def silver_organization_info(participations: DataFrame) -> DataFrame:
    """Distinct organisation attribute rows, each with the position of its first row."""
    df = drop_blank_headers(participations)
    cols = [c for c in ORGANIZATION_INFO_COLUMNS if c in df.columns]
    trimmed = [utrim(c).alias(c) if c in ("organisationID", "country") else F.col(c)
               for c in cols]
    rows = df.select(*trimmed, *POSITION)
    first = F.min(F.struct(*[F.col(c) for c in POSITION])).alias("_pos")
    return (rows.groupBy(*cols).agg(first)
            .select(*cols, *[F.col(f"_pos.{c}").alias(c) for c in POSITION]))


def silver_organization_relation(participations: DataFrame) -> DataFrame:
    """Distinct project-organisation rows: keys trimmed, amounts typed."""
    df = canonical_project_key(drop_blank_headers(participations))
    drop = set(ORGANIZATION_INFO_COLUMNS) - {"organisationID"}
    cols = [c for c in _value_columns(df) if c not in drop]
    exprs = []
    for c in cols:
        if c in (PROJECT_KEY, "organisationID"):
            exprs.append(utrim(c).alias(c))
        elif c in RELATION_AMOUNTS:
            exprs.append(parse_number(c).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs).distinct()


def landed_copy(df: DataFrame) -> DataFrame:
    """A landed table as Silver: every row and value kept, blank-header columns dropped."""
    return drop_blank_headers(df)


class SilverTables:
    """The Silver tables derived lazily from one landing folder."""

    # Silver table name -> landed table it is cleaned from.
    SOURCES = {
        "project": "projects",
        "organizations_info": "participations",
        "organizations_project": "participations",
        "topics": "topic_links",
        "legalBasis": "legal_basis",
        "policyPriorities": "priority_links",
        "webLink": "web_links",
        "webItem": "web_items",
        "euroSciVoc": "science_links",
    }
    # Those that the star schema is built from.
    STAR = [name for name in SOURCES if name != "euroSciVoc"]

    def __init__(self, landing: Landing):
        self.landing = landing

    @classmethod
    def from_folder(cls, spark: SparkSession, landed_dir: str) -> "SilverTables":
        return cls(Landing(spark, landed_dir))

    @cached_property
    def project(self) -> DataFrame:
        return silver_projects(self.landing.projects)

    @cached_property
    def organizations_info(self) -> DataFrame:
        return silver_organization_info(self.landing.participations)

    @cached_property
    def organizations_project(self) -> DataFrame:
        return silver_organization_relation(self.landing.participations)

    @cached_property
    def topics(self) -> DataFrame:
        return landed_copy(self.landing.topic_links)

    @cached_property
    def legalBasis(self) -> DataFrame:
        return landed_copy(self.landing.legal_basis)

    @cached_property
    def policyPriorities(self) -> DataFrame:
        return landed_copy(self.landing.priority_links)

    @cached_property
    def webLink(self) -> DataFrame:
        return landed_copy(self.landing.web_links)

    @cached_property
    def webItem(self) -> DataFrame:
        return landed_copy(self.landing.web_items)

    @cached_property
    def euroSciVoc(self) -> DataFrame:
        return landed_copy(self.landing.science_links)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def write_silver(spark: SparkSession, landed_dir: str, name: str,
                 lake_dir: str | None = None) -> tuple[DataFrame, bool]:
    """Clean one landed dataset into its Silver table.

    Returns the Silver table and whether it was written.  An empty source
    leaves the stored table untouched (and returns the empty cleaned frame).
    """
    silver = SilverTables.from_folder(spark, landed_dir)
    source = silver.landing.table(SilverTables.SOURCES[name])
    cleaned = silver.table(name)
    if source.isEmpty():
        return cleaned, False
    from grantlake.plans.gold import LandingState
    lake = Lake(spark, lake_dir_for(spark, landed_dir, lake_dir))
    return lake.write(cleaned, "silver", name, tag=LandingState(spark, landed_dir).silver(name)), True


def clean_projects(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Silver project table: typed dates and amounts, duration, first row per id."""
    return write_silver(spark, landed_dir, "project", lake_dir)[0]


def clean_organization_info(spark: SparkSession, landed_dir: str,
                            lake_dir: str | None = None) -> DataFrame:
    """Silver organisation-info table (distinct attribute rows)."""
    table = write_silver(spark, landed_dir, "organizations_info", lake_dir)[0]
    return table.select(*[c for c in ORGANIZATION_INFO_COLUMNS if c in table.columns])


def clean_organization_participations(spark: SparkSession, landed_dir: str,
                                      lake_dir: str | None = None) -> DataFrame:
    """Silver project-organisation relation."""
    return write_silver(spark, landed_dir, "organizations_project", lake_dir)[0]


def land_topics(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Silver topics: landed topic links copied as they are."""
    return write_silver(spark, landed_dir, "topics", lake_dir)[0]


def land_legal_basis(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Silver legal bases: landed rows copied as they are."""
    return write_silver(spark, landed_dir, "legalBasis", lake_dir)[0]


def land_policy_priorities(spark: SparkSession, landed_dir: str,
                           lake_dir: str | None = None) -> DataFrame:
    """Silver policy priorities: landed rows copied as they are."""
    return write_silver(spark, landed_dir, "policyPriorities", lake_dir)[0]


def land_web_links(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Silver web links: landed rows copied as they are."""
    return write_silver(spark, landed_dir, "webLink", lake_dir)[0]


def land_web_items(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Silver web items: landed rows copied as they are."""
    return write_silver(spark, landed_dir, "webItem", lake_dir)[0]


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, landed tables as views under their names).  The
# fragments are CTE bodies; the tests compare each cleaner with them.

def sql_trim(expr: str) -> str:
    """DuckDB expression stripping leading and trailing Unicode whitespace."""
    ws = r"[\t-\r\x{85}\p{Z}]"
    return f"regexp_replace({expr}, '^{ws}+|{ws}+$', '', 'g')"


def sql_number(expr: str) -> str:
    """DuckDB expression parsing a plain decimal number, else null."""
    t = sql_trim(expr)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def sql_timestamp(expr: str) -> str:
    """DuckDB expression parsing 'YYYY-MM-DD[ HH:MM:SS]', else null."""
    t = sql_trim(expr)
    return (f"CASE WHEN regexp_full_match({t}, "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN TRY_CAST({t} AS TIMESTAMP) END")


SILVER_PROJECT_CTE = f"""
  SELECT projectID, acronym, status, title, abstract,
         {sql_timestamp('startDate')} AS startDate, {sql_timestamp('endDate')} AS endDate,
         {sql_number('totalCost')} AS totalCost, {sql_number('ecMaxContribution')} AS ecMaxContribution,
         country, keywords,
         CAST(floor(datediff('microsecond', {sql_timestamp('startDate')}, {sql_timestamp('endDate')})
                    / 86400000000.0) AS INTEGER) AS duration_days,
         src_file, src_line
  FROM (SELECT *, {sql_trim('id')} AS projectID,
               row_number() OVER (PARTITION BY {sql_trim('id')} ORDER BY src_file, src_line) AS rn
        FROM projects WHERE {sql_trim('id')} <> '')
  WHERE rn = 1
"""

SILVER_ORGANIZATION_INFO_CTE = f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
             PARTITION BY organisationID, vatNumber, name, shortName, street, postCode, city,
                          country, nutsCode, geolocation, organizationURL
             ORDER BY src_file, src_line) AS rn
    FROM (SELECT {sql_trim('organisationID')} AS organisationID, vatNumber, name, shortName,
                 street, postCode, city, {sql_trim('country')} AS country, nutsCode, geolocation,
                 organizationURL, src_file, src_line
          FROM participations))
  WHERE rn = 1
"""

SILVER_ORGANIZATION_RELATION_CTE = f"""
  SELECT DISTINCT {sql_trim('projectID')} AS projectID, projectAcronym,
         {sql_trim('organisationID')} AS organisationID, SME, activityType, role,
         {sql_number('ecContribution')} AS ecContribution,
         {sql_number('netEcContribution')} AS netEcContribution,
         {sql_number('totalCost')} AS totalCost, endOfParticipation
  FROM participations
"""

CLEAN_PROJECTS_SQL = f"WITH p AS ({SILVER_PROJECT_CTE}) SELECT * FROM p"

CLEAN_ORGANIZATION_INFO_SQL = f"""
SELECT DISTINCT {sql_trim('organisationID')} AS organisationID, vatNumber, name, shortName,
       street, postCode, city, {sql_trim('country')} AS country, nutsCode, geolocation,
       organizationURL
FROM participations
"""

CLEAN_ORGANIZATION_PARTICIPATIONS_SQL = SILVER_ORGANIZATION_RELATION_CTE

LAND_TOPICS_SQL = "SELECT projectID, topic, title, src_file, src_line FROM topic_links"
LAND_LEGAL_BASIS_SQL = ("SELECT projectID, legalBasis, title, uniqueProgrammePart, src_file, "
                        "src_line FROM legal_basis")
LAND_POLICY_PRIORITIES_SQL = "SELECT projectID, code, label, src_file, src_line FROM priority_links"
LAND_WEB_LINKS_SQL = ("SELECT projectID, physUrl, type, title, availableLanguages, archivedDate, "
                      "src_file, src_line FROM web_links")
LAND_WEB_ITEMS_SQL = ("SELECT projectID, language, type, uri, title, availableDate, src_file, "
                      "src_line FROM web_items")
