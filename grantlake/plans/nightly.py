"""Replay of a nightly change check over the whole landing log.

Each midnight the watched files are compared with a snapshot of modification
times. If any file is newer or was not there, the refresh runs and the snapshot
is taken anew, for all files; otherwise it stays. So what a night finds depends
on which nights before it found something.

The replay needs no walk through the files night by night. For each night on
which a file's state changes, there is a first night since which the file has
been older than it is now: the file counts as changed if the snapshot was taken
in that time. The earliest such night over all files is one date per night; from
these dates alone follows which nights refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.functions.text import base_name, is_top_level_csv
from grantlake.plans.files import DATASET_TARGETS
from grantlake.sources.landing import Landing

_NEVER = dt.date(1900, 1, 1)


def nightly_states(drops: DataFrame) -> DataFrame:
    """Per watched file and night after new observations: the modification time that the check finds."""
    seen = F.unix_micros("seen_at")
    night = F.date_from_unix_date(F.ceil(seen / 86_400_000_000).cast("int"))
    latest = F.max(F.struct("seen_at", "mtime")).getField("mtime").alias("mtime")
    return drops.where(is_top_level_csv("path")).groupBy("path", night.alias("night")).agg(latest)


def refresh_nights(states: DataFrame) -> list[dt.date]:
    """The nights that found a change. The driver only sees one row per night."""
    # A file has one state per night at most.
    ordered = states.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("night", "mtime"))).alias("s"))
    at = F.explode(F.sequence(F.lit(0), F.size("s") - 1)).alias("i")
    reached = F.filter(F.transform("s", lambda x, i: F.when((i < F.col("i")) & (x["mtime"] >= F.get("s", F.col("i"))["mtime"]), i)),
                       lambda i: i.isNotNull())
    since = F.coalesce(F.get("s", F.array_max(reached) + 1)["night"], F.lit(_NEVER))
    changes = ordered.select("s", at).select(F.get("s", F.col("i"))["night"].alias("night"), since.alias("since")).where("since < night")
    found, last = [], _NEVER
    for night, since in changes.groupBy("night").agg(F.min("since")).orderBy("night").collect():
        if since <= last:
            found.append(night)
            last = night
    return found


def changes_by_night(drops: DataFrame) -> DataFrame:
    """One row per refresh and changed file: times before and after, and the tables the file feeds."""
    spark = drops.sparkSession
    states = nightly_states(drops)
    nights = refresh_nights(states)
    # One row per day of the log.
    until = spark.createDataFrame(list(zip([_NEVER, *nights], nights)), "after date, refresh date")
    taken = (states.join(F.broadcast(until), (F.col("night") > F.col("after")) & (F.col("night") <= F.col("refresh")))
             .groupBy("path", "refresh").agg(F.max_by("mtime", "night").alias("curr_mtime")))
    before = F.lag("curr_mtime").over(Window.partitionBy("path").orderBy("refresh"))
    targets = spark.createDataFrame([(name.lower(), sorted(tables)) for name, tables in DATASET_TARGETS.items()],
                                    "stem string, targets array<string>")
    stem = F.lower(F.regexp_replace(base_name("path"), r"\.[^.]*$", ""))
    midnight = F.timestamp_micros(F.unix_date("refresh").cast("long") * 86_400_000_000)
    return (taken.withColumn("prev_mtime", before)
            .where(F.col("prev_mtime").isNull() | (F.col("curr_mtime") > F.col("prev_mtime")))
            .withColumn("stem", stem).join(F.broadcast(targets), "stem", "left")
            .select(midnight.alias("checked_at"), "path", "prev_mtime", "curr_mtime",
                    F.coalesce("targets", F.array().cast("array<string>")).alias("targets")))


def nightly_refresh_history(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Which landed files would have triggered which rebuilds, night by night."""
    return changes_by_night(Landing(spark, landed_dir).file_drops)
