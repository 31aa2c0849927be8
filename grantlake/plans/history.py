"""Every landed version of a project, and what each amendment changed.

The cleaned project table keeps a project's first row. Here each row is compared
with the one before it in file order; rows of equal content belong to one
version. A project's rows are compared in blocks of lines of one file, and only
the last row of a block is carried to the next, so that no task holds all rows
of a project that lands again and again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.text import utrim
from grantlake.operators.ordering import DEFAULT_BLOCK_LINES, FILE_COL, LINE_COL, POSITION
from grantlake.plans.silver import PROJECT_KEY, canonical_project_key, sql_trim
from grantlake.session import lake_dir_for
from grantlake.sources.landing import Lake, Landing

# Columns whose change makes a new version, in the order in which changes are listed.
CONTENT = sorted(["acronym", "status", "title", "abstract", "startDate", "endDate", "totalCost", "ecMaxContribution",
                  "country", "keywords", "fundingScheme", "contentUpdateDate", "rcn"])


def project_versions(projects: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One row per project and version; values are compared exactly as landed, nulls equal each other."""
    df = canonical_project_key(projects)
    digests = [F.when(F.col(c).isNotNull(), F.xxhash64(c)) if c in df.columns else F.lit(None).cast("long") for c in CONTENT]
    rows = (df.select(utrim(PROJECT_KEY).alias(PROJECT_KEY), *POSITION, F.array(*digests).alias("_content"),
                      F.floor(F.col(LINE_COL) / block_lines).alias("_block"))
            .where(F.col(PROJECT_KEY) != ""))
    block = [PROJECT_KEY, FILE_COL, "_block"]
    lines = Window.partitionBy(*block).orderBy(LINE_COL)
    blocks = Window.partitionBy(PROJECT_KEY).orderBy(FILE_COL, "_block")

    last = rows.groupBy(*block).agg(F.max_by("_content", LINE_COL).alias("_last"))
    carried = last.select(*block, F.lag("_last").over(blocks).alias("_carried"))
    before = F.coalesce(F.lag("_content").over(lines), "_carried")
    differing = F.array_compact(F.array(*[
        F.when(~F.get("_content", F.lit(i)).eqNullSafe(F.get("_before", F.lit(i))), F.lit(c)) for i, c in enumerate(CONTENT)]))
    compared = (rows.join(carried, block).withColumn("_before", before)
                .withColumn("changed", F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(differing))
                .withColumn("_new", (F.col("_before").isNull() | (F.size("changed") > 0)).cast("int"))
                .select(*block, LINE_COL, "changed", "_new"))

    counts = compared.groupBy(*block).agg(F.sum("_new").alias("_n"))
    earlier = blocks.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(PROJECT_KEY)).alias("_versions"))
    numbered = compared.join(offsets, block).withColumn("version", F.col("_offset") + F.sum("_new").over(lines))
    first = F.min(F.struct(*POSITION, "changed")).alias("_first")
    return (numbered.groupBy(PROJECT_KEY, "version", "_versions").agg(first, F.count(F.lit(1)).alias("_rows"))
            .select(PROJECT_KEY, F.col("version").cast("int").alias("version"), "_first.*",
                    (F.col("_rows") - 1).alias("repeats"), (F.col("version") == F.col("_versions")).alias("is_last")))


def project_version_history(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Write the history of all landed projects as a table and return it."""
    lake = Lake(spark, lake_dir_for(spark, landed_dir, lake_dir))
    return lake.write(project_versions(Landing(spark, landed_dir).projects), "silver", "project_versions")


_CHANGED_SQL = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in CONTENT)

PROJECT_VERSION_HISTORY_SQL = f"""
WITH r AS (SELECT {sql_trim('id')} AS projectID, src_file, src_line, {', '.join(CONTENT)} FROM projects WHERE {sql_trim('id')} <> ''),
c AS (SELECT projectID, src_file, src_line, row_number() OVER w AS n,
             list_filter([{_CHANGED_SQL}], lambda x: x IS NOT NULL) AS changed
      FROM r WINDOW w AS (PARTITION BY projectID ORDER BY src_file, src_line)),
v AS (SELECT *, sum(CAST(n = 1 OR len(changed) > 0 AS INTEGER)) OVER (PARTITION BY projectID ORDER BY n) AS version FROM c)
SELECT projectID, CAST(version AS INTEGER) AS version, arg_min(src_file, n) AS src_file, arg_min(src_line, n) AS src_line,
       CASE WHEN version = 1 THEN CAST([] AS VARCHAR[]) ELSE arg_min(changed, n) END AS changed, count(*) - 1 AS repeats,
       version = max(version) OVER (PARTITION BY projectID) AS is_last
FROM v GROUP BY projectID, version
"""
