"""Silver -> Gold: the star schema of dimensions, the funding fact and bridges.

Pure builders take Silver DataFrames and return Gold DataFrames.  ``StarModel``
wires them together lazily; given a ``materialize`` hook (as the ``build_*``
jobs and ``gold_refresh`` do) every table is written once, in dependency
order, and the written copy feeds the tables that use its keys, so a
dimension and its facts always come from the same build.

Surrogate and dense ids follow file order and are assigned by the
distributed numbering in ``grantlake.operators.ordering``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.text import slug, utrim
from grantlake.operators.ordering import POSITION, dense_ids_by_first_seen, first_rows, number_in_order
from grantlake.plans.files import DATASET_TARGETS
from grantlake.plans.silver import ORGANIZATION_INFO_COLUMNS, PROJECT_KEY, SilverTables, canonical_project_key
from grantlake.session import lake_dir_for
from grantlake.sources.landing import LANDED_DATASETS, Lake, landing_fingerprints

DIM_PROJECT_COLUMNS = [
    "projectID", "acronym", "title", "abstract", "startDate", "endDate", "duration_days",
    "totalCost", "ecMaxContribution", "country", "status", "year",
]
# Types of project columns that a landing may lack; the others are text.
_ABSENT_TYPES = {"startDate": "timestamp_ntz", "endDate": "timestamp_ntz", "duration_days": "int",
                 "totalCost": "double", "ecMaxContribution": "double"}
DIM_ORGANIZATION_COLUMNS = [
    "org_sk", "organisationID", "name", "shortName", "country", "vatNumber", "street",
    "postCode", "city", "organizationURL", "nutsCode", "geolocation",
]
FACT_FUNDING_AMOUNTS = ["ecContribution", "netEcContribution", "totalCost"]

# Gold tables in dependency order (dimensions before what uses their keys).
GOLD_TABLES = [
    "dim_project", "dim_organization", "fact_funding", "dim_time", "dim_country",
    "dim_topic", "bridge_project_topic", "dim_program", "bridge_project_program",
    "dim_status", "bridge_project_status", "dim_policy_priority",
    "bridge_project_priority", "project_link_counts",
]

# What each Gold table is built from (dimensions before the tables using their keys).
GOLD_DEPENDENCIES = {
    "dim_project": [],
    "dim_organization": [],
    "dim_topic": [],
    "dim_program": [],
    "dim_policy_priority": [],
    "fact_funding": ["dim_organization", "dim_project"],
    "dim_time": ["dim_project"],
    "dim_country": ["dim_organization"],
    "bridge_project_topic": ["dim_topic"],
    "bridge_project_program": ["dim_program"],
    "bridge_project_priority": ["dim_policy_priority"],
    "dim_status": ["dim_project"],
    "project_link_counts": ["dim_project"],
    "bridge_project_status": ["dim_project", "dim_status"],
}

_LABELS = ("name", "title", "label", "description")

# Code dimensions: Silver table, accepted code and label columns (the first present one counts), output names.
CODE_DIMENSIONS = {
    "topic": ("topics", ("topicCode", "topic", "code", "id"), ("topicName", *_LABELS), "topic_id", "topic_code", "topic_name"),
    "program": ("legalBasis", ("legalBasis", "code", "id"), _LABELS, "program_id", "program_code", "program_name"),
    "policy_priority": ("policyPriorities", ("code", "id"), ("label", "name", "title", "description"), "priority_id", "priority_code",
                        "priority_name"),
}


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def dim_project_rows(silver_project: DataFrame) -> DataFrame:
    """Project dimension rows with the Silver position kept (for first-seen ordering)."""
    df = silver_project
    year = (F.year("startDate") if "startDate" in df.columns else F.lit(None)).cast("int")
    df = df.withColumn("year", year)
    absent = {c: F.lit(None).cast(_ABSENT_TYPES.get(c, "string"))
              for c in DIM_PROJECT_COLUMNS if c not in df.columns}
    if absent:
        df = df.withColumns(absent)
    return df.select(*DIM_PROJECT_COLUMNS, *POSITION)


def dim_project(silver_project: DataFrame) -> DataFrame:
    """One row per project id with its attributes and start year."""
    return dim_project_rows(silver_project).drop(*POSITION)


def dim_organization(organizations_info: DataFrame) -> DataFrame:
    """One row per organisation id, attributes of its first row, gap-free ``org_sk``."""
    info = organizations_info.where(
        F.col("organisationID").isNotNull() & (F.col("organisationID") != ""))
    attrs = [c for c in ORGANIZATION_INFO_COLUMNS if c in info.columns and c != "organisationID"]
    first = first_rows(info, ["organisationID"], attrs)
    numbered = number_in_order(first, "org_sk")
    return numbered.select(*_present(numbered, DIM_ORGANIZATION_COLUMNS))


def dim_organization_row_grain(organizations_info: DataFrame) -> DataFrame:
    """One surrogate key per distinct attribute row (spelling variants get their own)."""
    info = organizations_info.where(F.col("organisationID").isNotNull())
    numbered = number_in_order(info, "org_sk")
    return numbered.select(*_present(numbered, DIM_ORGANIZATION_COLUMNS))


def fact_funding(relation: DataFrame, organizations: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct (project, organisation key, amounts) rows with the project's year.

    Amounts are copied, never summed.  Unknown organisations are dropped;
    projects missing from the dimension keep a null year.
    """
    from grantlake.operators.skew import split_join
    keys = organizations.select("organisationID", "org_sk")
    rel = relation.where(F.col(PROJECT_KEY).isNotNull() & (F.col(PROJECT_KEY) != ""))
    amounts = _present(rel, FACT_FUNDING_AMOUNTS)
    # One organisation may take part in a large share of all projects.
    facts = (split_join(rel, keys, "organisationID")
             .select(PROJECT_KEY, "org_sk", *amounts).distinct())
    years = projects.select(PROJECT_KEY, "year")
    # One project may also hold a large share of the participations.
    return (split_join(facts, years, PROJECT_KEY, "left")
            .select(PROJECT_KEY, "org_sk", *amounts, "year"))


def dim_time(projects: DataFrame) -> DataFrame:
    """Calendar attributes of every observed project start and end date."""
    cols = _present(projects, ["startDate", "endDate"])
    if not cols:
        return projects.sparkSession.createDataFrame(
            [], "date date, date_key int, year int, quarter int, month int, "
                "month_name string, week int, dow int")
    dates = (projects.select(F.explode(F.array(*[F.to_date(c) for c in cols])).alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    d = F.col("date")
    return dates.select(
        d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week"),
        (F.weekday(d) + 1).alias("dow"),
    )


def dim_country(organizations: DataFrame) -> DataFrame:
    """Distinct organisation countries with an upper-case slug key."""
    countries = organizations.select("country").where(F.col("country").isNotNull()).distinct()
    return countries.select(slug("country").alias("country_key"), "country")


def _first_present(df: DataFrame, names: tuple[str, ...]) -> F.Column:
    return next((F.col(c) for c in names if c in df.columns), F.lit(None).cast("string"))


def _code_rows(links: DataFrame, codes: tuple[str, ...], labels: tuple[str, ...] = ()) -> DataFrame:
    df = canonical_project_key(links)
    return df.select(utrim(PROJECT_KEY).alias(PROJECT_KEY), _first_present(df, codes).alias("_code"),
                     _first_present(df, labels).alias("_label"), *POSITION)


def code_dimension(links: DataFrame, codes: tuple[str, ...], labels: tuple[str, ...], id_col: str,
                   code_out: str, name_out: str) -> DataFrame:
    """One row per distinct non-null code: dense id in first-seen order, first non-null label."""
    rows = _code_rows(links, codes, labels)
    dim = dense_ids_by_first_seen(rows, "_code", id_col, "_label", name_out)
    return dim.select(id_col, F.col("_code").alias(code_out), name_out)


def code_bridge(links: DataFrame, dimension: DataFrame, codes: tuple[str, ...], id_col: str,
                code_out: str) -> DataFrame:
    """Distinct (project, code id) pairs; rows without project id or code are dropped."""
    rows = _code_rows(links, codes)
    pairs = (rows.where(F.col(PROJECT_KEY).isNotNull() & (F.col(PROJECT_KEY) != "")
                        & F.col("_code").isNotNull())
             .select(PROJECT_KEY, "_code").distinct())
    ids = dimension.select(F.col(code_out).alias("_code"), id_col)
    return pairs.join(ids, "_code").select(PROJECT_KEY, id_col).distinct()


def dim_status(project_rows: DataFrame) -> DataFrame:
    """Distinct non-null statuses (exact text), dense ids by first project row."""
    rows = project_rows.select("status", *POSITION)
    dim = dense_ids_by_first_seen(rows, "status", "status_id")
    return dim.select(F.col("status").alias("status_name"), "status_id")


def bridge_project_status(projects: DataFrame, statuses: DataFrame) -> DataFrame:
    """Every project with the id of its status (null when it has none)."""
    ids = statuses.select(F.col("status_name").alias("status"), "status_id")
    return projects.select(PROJECT_KEY, "status").join(ids, "status", "left").select(
        PROJECT_KEY, "status_id")


def _distinct_per_project(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    pairs = (df.select(utrim(PROJECT_KEY).alias(PROJECT_KEY), F.col(value_col).alias("_v"))
             .where(F.col("_v").isNotNull()).distinct())
    return pairs.groupBy(PROJECT_KEY).agg(F.count(F.lit(1)).alias(out_col))


def project_link_counts(projects: DataFrame, web_links: DataFrame, web_items: DataFrame) -> DataFrame:
    """Distinct web links and web items per project of the project dimension (0 when none)."""
    links = _distinct_per_project(canonical_project_key(web_links), "physUrl", "num_links")
    items = _distinct_per_project(canonical_project_key(web_items), "uri", "num_web_items")
    return (projects.select(PROJECT_KEY)
            .join(links, PROJECT_KEY, "left").join(items, PROJECT_KEY, "left")
            .select(PROJECT_KEY,
                    F.coalesce("num_links", F.lit(0)).cast("bigint").alias("num_links"),
                    F.coalesce("num_web_items", F.lit(0)).cast("bigint").alias("num_web_items")))


Materialize = Callable[[str, Callable[[], DataFrame]], DataFrame]


class StarModel:
    """All Gold tables of one Silver snapshot, built lazily and at most once each."""

    def __init__(self, silver: SilverTables, materialize: Materialize | None = None,
                 organization_grain: str = "organisation"):
        self.silver = silver
        self._materialize = materialize or (lambda name, build: build())
        if organization_grain not in ("organisation", "row"):
            raise ValueError("organization_grain must be 'organisation' or 'row'")
        self.organization_grain = organization_grain

    @classmethod
    def from_folder(cls, spark: SparkSession, landed_dir: str, **kwargs) -> "StarModel":
        return cls(SilverTables.from_folder(spark, landed_dir), **kwargs)

    @cached_property
    def _project_rows(self) -> DataFrame:
        return dim_project_rows(self.silver.project)

    @cached_property
    def dim_project(self) -> DataFrame:
        return self._materialize("dim_project", lambda: self._project_rows.drop(*POSITION))

    @cached_property
    def dim_organization(self) -> DataFrame:
        build = dim_organization if self.organization_grain == "organisation" \
            else dim_organization_row_grain
        return self._materialize("dim_organization",
                                 lambda: build(self.silver.organizations_info))

    @cached_property
    def fact_funding(self) -> DataFrame:
        return self._materialize("fact_funding", lambda: fact_funding(
            self.silver.organizations_project, self.dim_organization, self.dim_project))

    @cached_property
    def dim_time(self) -> DataFrame:
        return self._materialize("dim_time", lambda: dim_time(self.dim_project))

    @cached_property
    def dim_country(self) -> DataFrame:
        return self._materialize("dim_country", lambda: dim_country(self.dim_organization))

    def _code_dimension(self, kind: str) -> DataFrame:
        table, code, label, id_col, code_out, name_out = CODE_DIMENSIONS[kind]
        return code_dimension(self.silver.table(table), code, label, id_col, code_out, name_out)

    def _code_bridge(self, kind: str, dimension: DataFrame) -> DataFrame:
        table, code, _, id_col, code_out, _ = CODE_DIMENSIONS[kind]
        return code_bridge(self.silver.table(table), dimension, code, id_col, code_out)

    @cached_property
    def dim_topic(self) -> DataFrame:
        return self._materialize("dim_topic", lambda: self._code_dimension("topic"))

    @cached_property
    def bridge_project_topic(self) -> DataFrame:
        return self._materialize("bridge_project_topic",
                                 lambda: self._code_bridge("topic", self.dim_topic))

    @cached_property
    def dim_program(self) -> DataFrame:
        return self._materialize("dim_program", lambda: self._code_dimension("program"))

    @cached_property
    def bridge_project_program(self) -> DataFrame:
        return self._materialize("bridge_project_program",
                                 lambda: self._code_bridge("program", self.dim_program))

    @cached_property
    def dim_policy_priority(self) -> DataFrame:
        return self._materialize("dim_policy_priority",
                                 lambda: self._code_dimension("policy_priority"))

    @cached_property
    def bridge_project_priority(self) -> DataFrame:
        return self._materialize("bridge_project_priority", lambda: self._code_bridge(
            "policy_priority", self.dim_policy_priority))

    @cached_property
    def dim_status(self) -> DataFrame:
        return self._materialize("dim_status", lambda: dim_status(self._project_rows))

    @cached_property
    def bridge_project_status(self) -> DataFrame:
        def build() -> DataFrame:
            bridge = bridge_project_status(self.dim_project, self.dim_status)
            # A landing without a status column says nothing about any project's status.
            return bridge if "status" in self.silver.project.columns else bridge.limit(0)
        return self._materialize("bridge_project_status", build)

    @cached_property
    def project_link_counts(self) -> DataFrame:
        return self._materialize("project_link_counts", lambda: project_link_counts(
            self.dim_project, self.silver.webLink, self.silver.webItem))

    def table(self, name: str) -> DataFrame:
        if name not in GOLD_TABLES:
            raise KeyError(f"unknown Gold table {name!r}")
        return getattr(self, name)


def build_waves(names: list[str]) -> list[list[str]]:
    """Group tables into waves; every table's dependencies are in earlier waves."""
    wanted = set(names)
    for name in names:
        wanted.update(GOLD_DEPENDENCIES[name])
    done: set[str] = set()
    waves = []
    while wanted - done:
        wave = [t for t in GOLD_TABLES if t in wanted - done
                and all(d in done for d in GOLD_DEPENDENCIES[t])]
        waves.append(wave)
        done.update(wave)
    return waves


def materialize_tables(model: StarModel, names: list[str], parallel: int = 4) -> dict[str, DataFrame]:
    """Build ``names`` (and what they need) wave by wave, independent tables concurrently.

    Spark runs jobs submitted from several driver threads side by side, so
    small tables no longer wait for each other.
    """
    from concurrent.futures import ThreadPoolExecutor
    built: dict[str, DataFrame] = {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for wave in build_waves(names):
            for name, df in zip(wave, pool.map(model.table, wave)):
                built[name] = df
    return {n: built[n] for n in names}


def written_model(spark: SparkSession, landed_dir: str, lake_dir: str | None = None,
                  **kwargs) -> StarModel:
    """A model whose tables are written to the lake as they are first used, and read back."""
    lake = Lake(spark, lake_dir_for(spark, landed_dir, lake_dir))
    state = LandingState(spark, landed_dir)
    return StarModel.from_folder(
        spark, landed_dir, materialize=lambda name, build: lake.write(build(), "gold", name, tag=state.gold(name)), **kwargs)


# Format of the stored Silver and Gold tables; a new format never reuses older tables.
TABLE_FORMAT = "t2"


class LandingState:
    """Tags that tell which landed files a stored table was built from.

    Each tag covers only the landed tables that feed its table, so a new file
    makes no other table stale.
    """

    def __init__(self, spark: SparkSession, landed_dir: str):
        self._files = landing_fingerprints(spark, landed_dir, list(LANDED_DATASETS))

    def _tag(self, sources: list[str]) -> str:
        files = "/".join(f"{name}:{self._files[name]}" for name in sources)
        return f"{blake2b(files.encode(), digest_size=16).hexdigest()}-{TABLE_FORMAT}"

    def silver(self, name: str) -> str:
        return self._tag([SilverTables.SOURCES[name]])

    def gold(self, name: str) -> str:
        return self._tag([table for table, dataset in LANDED_DATASETS.items() if name in DATASET_TARGETS[dataset]])


def cached_model(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> StarModel:
    """Gold from the lake where it was built from the current landed files, else built once.

    Every Gold write leaves a ``_BUILT_<tag>`` marker (see ``LandingState``).  A
    stored table with the current marker is read as it is; any other table
    is built (with what it needs), written and marked, so reports after a
    refresh read its tables and changed inputs always get a fresh build.
    """
    lake = Lake(spark, lake_dir_for(spark, landed_dir, lake_dir))
    state = LandingState(spark, landed_dir)

    def materialize(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if lake.has("gold", name, state.gold(name)):
            return lake.read("gold", name)
        return lake.write(build(), "gold", name, tag=state.gold(name))

    return StarModel.from_folder(spark, landed_dir, materialize=materialize)


def _build(name: str) -> Callable[..., DataFrame]:
    def job(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
        return written_model(spark, landed_dir, lake_dir).table(name)
    job.__name__ = f"build_{name}"
    job.__doc__ = (f"Build Gold ``{name}`` from the landing folder (with the dimensions "
                   f"it needs), replace it in the lake and return it.")
    return job


build_dim_project = _build("dim_project")
build_dim_organization = _build("dim_organization")
build_fact_funding = _build("fact_funding")
build_dim_time = _build("dim_time")
build_dim_country = _build("dim_country")
build_dim_topic = _build("dim_topic")
build_bridge_project_topic = _build("bridge_project_topic")
build_dim_program = _build("dim_program")
build_bridge_project_program = _build("bridge_project_program")
build_dim_status = _build("dim_status")
build_bridge_project_status = _build("bridge_project_status")
build_dim_policy_priority = _build("dim_policy_priority")
build_bridge_project_priority = _build("bridge_project_priority")
build_project_link_counts = _build("project_link_counts")


def build_dim_organization_row_grain(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Organisation dimension at attribute-row grain (one key per spelling variant)."""
    return StarModel.from_folder(spark, landed_dir, organization_grain="row").dim_organization


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB over the landed tables).  ``GOLD_CTES`` defines every
# Gold table as a CTE; each ``*_SQL`` constant selects one of them.

def _sql_code_dimension(name: str, table: str, code: str, label: str, id_col: str,
                        code_out: str, name_out: str) -> str:
    from grantlake.plans.silver import sql_trim
    return f"""
{name}_rows AS (
  SELECT {sql_trim('projectID')} AS projectID, {code} AS code, {label} AS label, src_file, src_line
  FROM {table}),
{name}_first AS (
  SELECT code, src_file, src_line FROM (
    SELECT code, src_file, src_line,
           row_number() OVER (PARTITION BY code ORDER BY src_file, src_line) AS rn
    FROM {name}_rows WHERE code IS NOT NULL) WHERE rn = 1),
{name}_label AS (
  SELECT code, label FROM (
    SELECT code, label, row_number() OVER (PARTITION BY code ORDER BY src_file, src_line) AS rn
    FROM {name}_rows WHERE code IS NOT NULL AND label IS NOT NULL) WHERE rn = 1),
dim_{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY f.src_file, f.src_line) AS INTEGER) AS {id_col},
         f.code AS {code_out}, l.label AS {name_out}
  FROM {name}_first f LEFT JOIN {name}_label l USING (code)),
bridge_{name} AS (
  SELECT DISTINCT r.projectID, d.{id_col}
  FROM {name}_rows r JOIN dim_{name} d ON r.code = d.{code_out}
  WHERE r.projectID <> '' AND r.code IS NOT NULL)"""


def _gold_ctes() -> str:
    from grantlake.plans.silver import SILVER_ORGANIZATION_INFO_CTE, SILVER_ORGANIZATION_RELATION_CTE, SILVER_PROJECT_CTE, sql_trim
    ws = r"[\t-\r\x{85}\p{Z}]"
    return f"""
silver_project AS ({SILVER_PROJECT_CTE}),
dp AS (
  SELECT projectID, acronym, title, abstract, startDate, endDate, duration_days, totalCost,
         ecMaxContribution, country, status, CAST(year(startDate) AS INTEGER) AS year,
         src_file, src_line
  FROM silver_project),
org_info AS ({SILVER_ORGANIZATION_INFO_CTE}),
dorg AS (
  SELECT CAST(row_number() OVER (ORDER BY src_file, src_line) AS BIGINT) AS org_sk,
         organisationID, name, shortName, country, vatNumber, street, postCode, city,
         organizationURL, nutsCode, geolocation
  FROM (SELECT *, row_number() OVER (PARTITION BY organisationID ORDER BY src_file, src_line) AS rn
        FROM org_info WHERE organisationID <> '')
  WHERE rn = 1),
dorg_rows AS (
  SELECT CAST(row_number() OVER (ORDER BY src_file, src_line) AS BIGINT) AS org_sk,
         organisationID, name, shortName, country, vatNumber, street, postCode, city,
         organizationURL, nutsCode, geolocation
  FROM org_info WHERE organisationID IS NOT NULL),
rel AS ({SILVER_ORGANIZATION_RELATION_CTE}),
ff AS (
  SELECT f.*, p.year FROM (
    SELECT DISTINCT r.projectID, o.org_sk, r.ecContribution, r.netEcContribution, r.totalCost
    FROM rel r JOIN dorg o ON r.organisationID = o.organisationID
    WHERE r.projectID <> '') f
  LEFT JOIN dp p ON f.projectID = p.projectID),
dt AS (
  SELECT d AS date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS week, CAST(isodow(d) AS INTEGER) AS dow
  FROM (SELECT DISTINCT CAST(x AS DATE) AS d
        FROM (SELECT startDate AS x FROM dp UNION ALL SELECT endDate FROM dp)
        WHERE x IS NOT NULL)),
dc AS (
  SELECT regexp_replace(upper(country), '{ws}+', '_', 'g') AS country_key, country
  FROM (SELECT DISTINCT country FROM dorg WHERE country IS NOT NULL)),
{_sql_code_dimension('topic', 'topic_links', 'topic', 'title', 'topic_id', 'topic_code', 'topic_name')},
{_sql_code_dimension('program', 'legal_basis', 'legalBasis', 'title', 'program_id', 'program_code', 'program_name')},
{_sql_code_dimension('priority', 'priority_links', 'code', 'label', 'priority_id', 'priority_code', 'priority_name')},
status_first AS (
  SELECT status, src_file, src_line FROM (
    SELECT status, src_file, src_line,
           row_number() OVER (PARTITION BY status ORDER BY src_file, src_line) AS rn
    FROM dp WHERE status IS NOT NULL) WHERE rn = 1),
dstat AS (
  SELECT status AS status_name,
         CAST(row_number() OVER (ORDER BY src_file, src_line) AS INTEGER) AS status_id
  FROM status_first),
bstat AS (
  SELECT p.projectID, s.status_id FROM dp p LEFT JOIN dstat s ON p.status = s.status_name),
plc AS (
  SELECT p.projectID, coalesce(l.n, 0) AS num_links, coalesce(i.n, 0) AS num_web_items
  FROM dp p
  LEFT JOIN (SELECT {sql_trim('projectID')} AS pid, count(DISTINCT physUrl) AS n
             FROM web_links GROUP BY 1) l ON l.pid = p.projectID
  LEFT JOIN (SELECT {sql_trim('projectID')} AS pid, count(DISTINCT uri) AS n
             FROM web_items GROUP BY 1) i ON i.pid = p.projectID)"""


GOLD_CTES = _gold_ctes()

DIM_PROJECT_SQL = f"WITH {GOLD_CTES} SELECT * EXCLUDE (src_file, src_line) FROM dp"
DIM_ORGANIZATION_SQL = f"WITH {GOLD_CTES} SELECT * FROM dorg"
DIM_ORGANIZATION_ROW_GRAIN_SQL = f"WITH {GOLD_CTES} SELECT * FROM dorg_rows"
FACT_FUNDING_SQL = f"WITH {GOLD_CTES} SELECT * FROM ff"
DIM_TIME_SQL = f"WITH {GOLD_CTES} SELECT * FROM dt"
DIM_COUNTRY_SQL = f"WITH {GOLD_CTES} SELECT * FROM dc"
DIM_TOPIC_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_topic"
BRIDGE_PROJECT_TOPIC_SQL = f"WITH {GOLD_CTES} SELECT * FROM bridge_topic"
DIM_PROGRAM_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_program"
BRIDGE_PROJECT_PROGRAM_SQL = f"WITH {GOLD_CTES} SELECT * FROM bridge_program"
DIM_POLICY_PRIORITY_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_priority"
BRIDGE_PROJECT_PRIORITY_SQL = f"WITH {GOLD_CTES} SELECT * FROM bridge_priority"
DIM_STATUS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dstat"
BRIDGE_PROJECT_STATUS_SQL = f"WITH {GOLD_CTES} SELECT * FROM bstat"
PROJECT_LINK_COUNTS_SQL = f"WITH {GOLD_CTES} SELECT * FROM plc"
