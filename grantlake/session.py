"""Spark session and lake locations.

The library never invents storage locations on its own: jobs take paths as
arguments, and the helpers here derive a lake folder from the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) when the caller gives none.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(master: str = "local[*]", app_name: str = "grantlake",
                   shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            "no shared folder: set spark.checkpoint.dir (or pass lake_dir explicitly)")
    return folder.rstrip("/")


# On-disk layout of the lake; a new layout starts from a new root folder.
LAKE_LAYOUT = "layout-3"


def lake_dir_for(spark: SparkSession, landed_dir: str, lake_dir: str | None = None) -> str:
    """Lake folder for data landed at ``landed_dir``.

    An explicit ``lake_dir`` wins; else ``grantlake.lake.dir`` on the session;
    else a folder under the shared checkpoint folder keyed by the landing path.
    """
    if lake_dir:
        return lake_dir.rstrip("/")
    configured = spark.conf.get("grantlake.lake.dir", None)
    if configured:
        return configured.rstrip("/")
    key = hashlib.sha1(landed_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/grantlake/{LAKE_LAYOUT}/lake-{key}"
