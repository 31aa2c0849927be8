"""Reporting queries over the Gold star schema.

Each function takes a ``StarModel`` and returns a DataFrame; the job
variants take ``(spark, landed_dir)``.  Distinct counts are computed from
distinct pairs first, so a very large project or organisation is reduced
map-side before it is shuffled, and arrays are only collected over bounded
value sets (countries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.text import utrim
from grantlake.operators.pairs import shared_group_pairs
from grantlake.operators.skew import split_join
from grantlake.plans.catalogue import project_country_pairs, sorted_countries
from grantlake.plans.gold import GOLD_CTES, StarModel, cached_model

TOP_ORGANIZATIONS = 100


def funding_by_country_year(model: StarModel) -> DataFrame:
    """EU contribution, participations and projects per organisation country and year."""
    orgs = model.dim_organization.select("org_sk", "country")
    return (split_join(model.fact_funding, orgs, "org_sk")
            .groupBy("country", "year")
            .agg(F.sum("ecContribution").alias("ec_total"),
                 F.count(F.lit(1)).alias("participations"),
                 F.countDistinct("projectID").alias("projects")))


def funding_by_program_year(model: StarModel) -> DataFrame:
    """Projects and summed maximum EU contribution per programme code and project year."""
    codes = model.dim_program.select("program_id", "program_code")
    projects = model.dim_project.select("projectID", "year", "ecMaxContribution")
    pairs = (model.bridge_project_program.join(codes, "program_id")
             .select("program_code", "projectID").distinct())
    return (pairs.join(projects, "projectID")
            .groupBy("program_code", "year")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.sum("ecMaxContribution").alias("ec_max_total")))


def funding_by_topic(model: StarModel) -> DataFrame:
    """Projects, summed project cost and year span per topic code."""
    codes = model.dim_topic.select("topic_id", "topic_code")
    projects = model.dim_project.select("projectID", "year", "totalCost")
    pairs = (model.bridge_project_topic.join(codes, "topic_id")
             .select("topic_code", "projectID").distinct())
    return (pairs.join(projects, "projectID")
            .groupBy("topic_code")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.sum("totalCost").alias("cost_total"),
                 F.min("year").alias("first_year"),
                 F.max("year").alias("last_year")))


def top_organizations_by_funding(model: StarModel, n: int = TOP_ORGANIZATIONS) -> DataFrame:
    """The ``n`` organisations with the largest total EU contribution."""
    per_org = (model.fact_funding.groupBy("org_sk")
               .agg(F.coalesce(F.sum("ecContribution"), F.lit(0.0)).alias("ec_total"),
                    F.countDistinct("projectID").alias("projects")))
    named = per_org.join(model.dim_organization.select("org_sk", "organisationID", "name"), "org_sk")
    order = [F.col("ec_total").desc(), F.col("organisationID").asc()]
    top = named.orderBy(*order).limit(n)
    # At most n rows: ranking them in one partition is bounded work.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "organisationID", "name", "ec_total", "projects")


def collaboration_pairs(model: StarModel, min_shared: int = 2,
                        large_group_size: int | None = None) -> DataFrame:
    """Organisation pairs (org_a < org_b) sharing at least ``min_shared`` projects."""
    kwargs = {} if large_group_size is None else {"large_group_size": large_group_size}
    return shared_group_pairs(model.fact_funding, "projectID", "org_sk", min_shared=min_shared,
                              out_a="org_a", out_b="org_b", out_count="shared", **kwargs)


def country_collaboration(model: StarModel) -> DataFrame:
    """Distinct projects joining organisations of each pair of countries.

    Pairs are formed from distinct (project, country) rows, so a project
    contributes at most (countries choose 2) pairs however many members it has.
    """
    pairs = project_country_pairs(model.fact_funding, model.dim_organization)
    a = pairs.select("projectID", F.col("country").alias("country_a"))
    b = pairs.select("projectID", F.col("country").alias("country_b"))
    return (a.join(b, "projectID").where(F.col("country_a") < F.col("country_b"))
            .groupBy("country_a", "country_b").agg(F.count(F.lit(1)).alias("projects")))


def project_duration_by_status(model: StarModel) -> DataFrame:
    """Project counts, mean duration and negative durations per status and start year."""
    names = model.dim_status.select("status_id", "status_name")
    rows = (model.dim_project.select("projectID", "year", "duration_days")
            .join(model.bridge_project_status, "projectID", "left")
            .join(names, "status_id", "left"))
    return (rows.groupBy("status_name", "year")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.avg("duration_days").alias("mean_days"),
                 F.count(F.when(F.col("duration_days") < 0, 1)).alias("negative_durations")))


def project_countries(model: StarModel) -> DataFrame:
    """Per project: sorted distinct participant countries and distinct participants."""
    countries = sorted_countries(project_country_pairs(model.fact_funding, model.dim_organization))
    participants = (model.fact_funding.select("projectID", "org_sk").distinct()
                    .groupBy("projectID").agg(F.count(F.lit(1)).alias("n_participants")))
    return (model.dim_project.select("projectID")
            .join(countries, "projectID", "left").join(participants, "projectID", "left")
            .select("projectID",
                    F.coalesce("countries", F.array().cast("array<string>")).alias("countries"),
                    F.coalesce("n_participants", F.lit(0)).cast("bigint").alias("n_participants")))


def funding_by_activity_type(model: StarModel) -> DataFrame:
    """EU contribution, participations and organisations per activity type and project year.

    Reads the Silver participation relation (which keeps the activity type)
    with the project's year; orphan projects have a null year.
    """
    rel = model.silver.organizations_project.where(
        F.col("projectID").isNotNull() & (F.col("projectID") != ""))
    years = model.dim_project.select("projectID", "year")
    org = F.when(F.col("organisationID") != "", F.col("organisationID"))
    return (rel.join(years, "projectID", "left")
            .groupBy("activityType", "year")
            .agg(F.sum("ecContribution").alias("ec_total"),
                 F.count(F.lit(1)).alias("participations"),
                 F.countDistinct(org).alias("organisations")))


def programme_topic_overlap(model: StarModel) -> DataFrame:
    """Projects shared by each programme code and topic code.

    Pairs come from distinct (project, programme) and (project, topic) rows,
    so a project adds at most programmes x topics of its own codes.
    """
    programs = (model.bridge_project_program.join(
        model.dim_program.select("program_id", "program_code"), "program_id")
        .select("projectID", "program_code").distinct())
    topics = (model.bridge_project_topic.join(
        model.dim_topic.select("topic_id", "topic_code"), "topic_id")
        .select("projectID", "topic_code").distinct())
    return (programs.join(topics, "projectID").groupBy("program_code", "topic_code")
            .agg(F.count(F.lit(1)).alias("projects")))


def new_participants_by_year(model: StarModel) -> DataFrame:
    """Organisations whose first funded participation starts in each year, per country."""
    first = (model.fact_funding.where(F.col("year").isNotNull())
             .groupBy("org_sk").agg(F.min("year").alias("year")))
    orgs = model.dim_organization.select("org_sk", "country")
    return (first.join(orgs, "org_sk").groupBy("year", "country")
            .agg(F.count(F.lit(1)).alias("new_organisations")))


def project_contributions(relation: DataFrame) -> DataFrame:
    """Per project: coordinators' and all participants' EU contribution, and the parts without an amount."""
    coordinator = F.coalesce(F.lower(utrim("role")) == "coordinator", F.lit(False))
    return (relation.where(F.col("projectID") != "").groupBy("projectID")
            .agg(F.sum(F.when(coordinator, F.col("ecContribution"))).alias("coordinator"),
                 F.sum(F.when(~coordinator, F.col("ecContribution"))).alias("other"),
                 F.sum("ecContribution").alias("ec_parts"),
                 F.count_if(F.col("ecContribution").isNull()).alias("missing")))


def funding_share_by_role(model: StarModel) -> DataFrame:
    """Coordinators' and other participants' share of the EU contribution, per programme code.

    Each project with a positive total weighs the same in the mean shares;
    projects without a programme count under a null code.
    """
    zero = F.lit(0.0)
    amounts = (project_contributions(model.silver.organizations_project)
               .select("projectID", F.coalesce("coordinator", zero).alias("coordinator"),
                       F.coalesce("other", zero).alias("other"))
               .withColumn("total", F.col("coordinator") + F.col("other")).where("total > 0"))
    programs = (model.bridge_project_program.join(model.dim_program, "program_id")
                .select("projectID", "program_code").distinct())
    return (amounts.join(programs, "projectID", "left").groupBy("program_code")
            .agg(F.count(F.lit(1)).alias("projects"),
                 F.sum("coordinator").alias("coordinator_ec"), F.sum("other").alias("other_ec"),
                 F.avg(F.col("coordinator") / F.col("total")).alias("coordinator_share"),
                 F.avg(F.col("other") / F.col("total")).alias("other_share")))


def project_budget_reconciliation(model: StarModel) -> DataFrame:
    """Each project's granted EU budget against what its participants receive, with a verdict."""
    budgets = model.dim_project.select("projectID", F.col("ecMaxContribution").alias("ec_max"),
                                       F.lit(True).alias("known"))
    parts = project_contributions(model.silver.organizations_project).select(
        "projectID", "ec_parts", "missing", F.lit(True).alias("has_parts"))
    difference = F.round(F.col("ec_parts") - F.col("ec_max"), 2)
    verdict = (F.when(F.col("known").isNull(), "no_project")
               .when(F.col("has_parts").isNull(), "no_participants")
               .when(F.col("difference").isNull(), "unknown")
               .when(F.col("difference") > 1, "over")
               .when(F.col("missing") > 0, "incomplete")
               .when(F.col("difference") < -1, "under")
               .otherwise("match"))
    return (budgets.join(parts, "projectID", "full").withColumn("difference", difference)
            .select("projectID", "ec_max", "ec_parts", F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
                    "difference", verdict.alias("verdict")))


def _job(fn):
    def job(spark: SparkSession, landed_dir: str) -> DataFrame:
        return fn(cached_model(spark, landed_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


funding_by_country_year_job = _job(funding_by_country_year)
funding_by_program_year_job = _job(funding_by_program_year)
funding_by_topic_job = _job(funding_by_topic)
top_organizations_by_funding_job = _job(top_organizations_by_funding)
collaboration_pairs_job = _job(collaboration_pairs)
country_collaboration_job = _job(country_collaboration)
project_duration_by_status_job = _job(project_duration_by_status)
project_countries_job = _job(project_countries)
funding_by_activity_type_job = _job(funding_by_activity_type)
programme_topic_overlap_job = _job(programme_topic_overlap)
new_participants_by_year_job = _job(new_participants_by_year)
funding_share_by_role_job = _job(funding_share_by_role)
project_budget_reconciliation_job = _job(project_budget_reconciliation)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB over the landed tables, Gold as CTEs).

FUNDING_BY_COUNTRY_YEAR_SQL = f"""
WITH {GOLD_CTES}
SELECT o.country, f.year, sum(f.ecContribution) AS ec_total, count(*) AS participations,
       count(DISTINCT f.projectID) AS projects
FROM ff f JOIN dorg o ON o.org_sk = f.org_sk
GROUP BY o.country, f.year
"""

FUNDING_BY_PROGRAM_YEAR_SQL = f"""
WITH {GOLD_CTES}
SELECT g.program_code, p.year, count(DISTINCT p.projectID) AS projects,
       sum(p.ecMaxContribution) AS ec_max_total
FROM bridge_program b JOIN dp p ON p.projectID = b.projectID
JOIN dim_program g ON g.program_id = b.program_id
GROUP BY g.program_code, p.year
"""

FUNDING_BY_TOPIC_SQL = f"""
WITH {GOLD_CTES}
SELECT t.topic_code, count(DISTINCT p.projectID) AS projects, sum(p.totalCost) AS cost_total,
       min(p.year) AS first_year, max(p.year) AS last_year
FROM bridge_topic b JOIN dp p ON p.projectID = b.projectID
JOIN dim_topic t ON t.topic_id = b.topic_id
GROUP BY t.topic_code
"""

TOP_ORGANIZATIONS_BY_FUNDING_SQL = f"""
WITH {GOLD_CTES},
per_org AS (
  SELECT org_sk, coalesce(sum(ecContribution), 0) AS ec_total,
         count(DISTINCT projectID) AS projects
  FROM ff GROUP BY org_sk)
SELECT CAST(row_number() OVER (ORDER BY p.ec_total DESC, o.organisationID) AS INTEGER) AS rank,
       o.organisationID, o.name, p.ec_total, p.projects
FROM per_org p JOIN dorg o ON o.org_sk = p.org_sk
ORDER BY p.ec_total DESC, o.organisationID
LIMIT {TOP_ORGANIZATIONS}
"""

COLLABORATION_PAIRS_SQL = f"""
WITH {GOLD_CTES},
m AS (SELECT DISTINCT projectID, org_sk FROM ff)
SELECT a.org_sk AS org_a, b.org_sk AS org_b, count(*) AS shared
FROM m a JOIN m b ON a.projectID = b.projectID AND a.org_sk < b.org_sk
GROUP BY a.org_sk, b.org_sk
HAVING count(*) >= 2
"""

COUNTRY_COLLABORATION_SQL = f"""
WITH {GOLD_CTES},
pc AS (SELECT DISTINCT f.projectID, o.country FROM ff f JOIN dorg o ON o.org_sk = f.org_sk
       WHERE o.country IS NOT NULL)
SELECT a.country AS country_a, b.country AS country_b, count(DISTINCT a.projectID) AS projects
FROM pc a JOIN pc b ON a.projectID = b.projectID AND a.country < b.country
GROUP BY a.country, b.country
"""

PROJECT_DURATION_BY_STATUS_SQL = f"""
WITH {GOLD_CTES}
SELECT s.status_name, p.year, count(*) AS projects, avg(p.duration_days) AS mean_days,
       count(*) FILTER (WHERE p.duration_days < 0) AS negative_durations
FROM dp p LEFT JOIN bstat b ON b.projectID = p.projectID
LEFT JOIN dstat s ON s.status_id = b.status_id
GROUP BY s.status_name, p.year
"""

PROJECT_COUNTRIES_SQL = f"""
WITH {GOLD_CTES}
SELECT p.projectID,
       coalesce(list_sort(list(DISTINCT o.country) FILTER (WHERE o.country IS NOT NULL)),
                CAST([] AS VARCHAR[])) AS countries,
       count(DISTINCT f.org_sk) AS n_participants
FROM dp p LEFT JOIN ff f ON f.projectID = p.projectID
LEFT JOIN dorg o ON o.org_sk = f.org_sk
GROUP BY p.projectID
"""

FUNDING_BY_ACTIVITY_TYPE_SQL = f"""
WITH {GOLD_CTES}
SELECT r.activityType, p.year, sum(r.ecContribution) AS ec_total, count(*) AS participations,
       count(DISTINCT CASE WHEN r.organisationID <> '' THEN r.organisationID END) AS organisations
FROM rel r LEFT JOIN dp p ON p.projectID = r.projectID
WHERE r.projectID <> ''
GROUP BY r.activityType, p.year
"""

PROGRAMME_TOPIC_OVERLAP_SQL = f"""
WITH {GOLD_CTES}
SELECT g.program_code, t.topic_code, count(DISTINCT b.projectID) AS projects
FROM bridge_program b JOIN dim_program g ON g.program_id = b.program_id
JOIN bridge_topic bt ON bt.projectID = b.projectID
JOIN dim_topic t ON t.topic_id = bt.topic_id
GROUP BY g.program_code, t.topic_code
"""

NEW_PARTICIPANTS_BY_YEAR_SQL = f"""
WITH {GOLD_CTES},
first AS (SELECT org_sk, min(year) AS year FROM ff WHERE year IS NOT NULL GROUP BY org_sk)
SELECT f.year, o.country, count(*) AS new_organisations
FROM first f JOIN dorg o ON o.org_sk = f.org_sk
GROUP BY f.year, o.country
"""
