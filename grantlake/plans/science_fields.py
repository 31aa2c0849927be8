"""Projects and EU budget by science field, rolled up a tree of fields.

A landed link names a field by its path from the top of the tree, as in
``/field/subfield/topic``. A project belongs to the fields it is linked to and
to every field above them; each field counts it once, however many of its links
lead there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.functions.text import utrim
from grantlake.plans.gold import GOLD_CTES, cached_model
from grantlake.plans.silver import PROJECT_KEY, canonical_project_key, sql_trim, write_silver


def field_parts(path: str) -> F.Column:
    """The fields on a path from the top down: trimmed, lower-case, without empty parts."""
    parts = F.transform(F.split(path, "/"), lambda x: F.lower(utrim(x)))
    return F.filter(parts, lambda x: x != "")


def field_funding(links: DataFrame, projects: DataFrame) -> DataFrame:
    """Per field: level, parent, directly linked projects, all its projects and their EU budget."""
    df = canonical_project_key(links)
    linked = (df.select(utrim(PROJECT_KEY).alias(PROJECT_KEY), field_parts("path").alias("parts"))
              .where(F.size("parts") > 0).distinct()
              .join(projects.select(PROJECT_KEY, "ecMaxContribution"), PROJECT_KEY))
    above = linked.select(PROJECT_KEY, "ecMaxContribution", "parts",
                          F.explode(F.sequence(F.lit(1), F.size("parts"))).alias("level"))
    field = F.array_join(F.slice("parts", 1, F.col("level")), "/")
    # One row per project and field, so that a project counts once in each.
    belongs = (above.groupBy(PROJECT_KEY, field.alias("field"), "level")
               .agg(F.bool_or(F.col("level") == F.size("parts")).alias("direct"),
                    F.first("ecMaxContribution").alias("ec_max")))
    parent = F.when(F.col("level") > 1, F.call_function("substring_index", F.col("field"), F.lit("/"), F.col("level") - 1))
    return (belongs.groupBy("field", "level")
            .agg(F.count_if("direct").alias("direct"), F.count(F.lit(1)).alias("projects"),
                 F.sum("ec_max").alias("ec_max_total"))
            .select("field", F.col("level").cast("int").alias("level"), parent.alias("parent"),
                    "direct", "projects", "ec_max_total"))


def land_science_fields(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Silver science fields: landed rows copied as they are."""
    return write_silver(spark, landed_dir, "euroSciVoc", lake_dir)[0]


def science_field_funding(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write Silver science fields and roll projects and budget up their tree."""
    links = land_science_fields(spark, landed_dir, lake_dir)
    return field_funding(links, cached_model(spark, landed_dir, lake_dir).dim_project)


SCIENCE_FIELD_FUNDING_SQL = f"""
WITH {GOLD_CTES},
l AS (SELECT DISTINCT {sql_trim('s.projectID')} AS projectID,
             list_filter(list_transform(string_split(path, '/'), lambda x: lower({sql_trim('x')})),
                         lambda x: x <> '') AS parts
      FROM science_links s WHERE path IS NOT NULL),
a AS (SELECT l.projectID, len(parts) AS depth, unnest(range(1, len(parts) + 1)) AS level, parts, ecMaxContribution AS ec
      FROM l JOIN dp ON dp.projectID = l.projectID),
b AS (SELECT projectID, array_to_string(parts[1:level], '/') AS field, CAST(level AS INTEGER) AS level,
             CASE WHEN level > 1 THEN array_to_string(parts[1:level - 1], '/') END AS parent,
             bool_or(level = depth) AS direct, any_value(ec) AS ec
      FROM a GROUP BY 1, 2, 3, 4)
SELECT field, level, parent, count(*) FILTER (WHERE direct) AS direct, count(*) AS projects, sum(ec) AS ec_max_total
FROM b GROUP BY field, level, parent
"""
