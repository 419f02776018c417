"""Hourly activity kept as versions of hours, so that a landing day rewrites only the hours it touches.

Landed rows are stored by event date (see `plans.incremental`), beside a small table of the hours
that each landing day has rows for. Applying landing days adds one version of each hour that has
new rows, counted over everything landed so far, with the landing day that changed it last. Only
the event dates of these hours are read again. A reader takes the newest version of every hour.
Each step writes one folder of its own, so a stopped replay goes on after the last folder that is
complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepulse.functions import times
from tradepulse.operators.activity import ACTIVITY_COLUMNS, ACTIVITY_KEYS, hourly_activity
from tradepulse.operators.cleansing import cleanse
from tradepulse.plans.daily_batch import ACTIVITY_SCHEMA
from tradepulse.plans.incremental import read_history, store_landed_rows
from tradepulse.sources import tables
from tradepulse.workspace import is_complete, run_folder

STEP_DAYS = 14
VERSION_SCHEMA = T.StructType([*ACTIVITY_SCHEMA.fields, T.StructField("rewritten_on", T.DateType())])
TOUCHED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("landing_date", "event_date", "hour")])


def _with_hour(rows: DataFrame) -> DataFrame:
    """`rows` with the hour of their event time, '' where it can't be read."""
    return rows.withColumn("hour", F.coalesce(times.hour_bucket("timestamp"), F.lit("")))


def apply_landing_days(spark: SparkSession, history_root: str, touched: DataFrame, table_root: str, first: dt.date, last: dt.date) -> None:
    """Add a version of each hour that rows landed from `first` to `last` fall in. `touched` has the
    hours of every landing day.

    Days of one step give what they would give one by one: an hour counts all rows landed up to the
    last of these days that touched it, as no later day of the step has any for it.
    """
    touched = touched.where(F.col("landing_date").between(first.isoformat(), last.isoformat()))
    # Touched dates are few, and let the scan skip most of the history.
    dates = [r["event_date"] for r in touched.select("event_date").distinct().collect()]
    on_dates = F.col("event_date").isin([d for d in dates if d]) | (F.col("event_date").isNull() if None in dates else F.lit(False))
    landed = read_history(spark, history_root).where(on_dates & (F.col("landing_date") <= last.isoformat()))
    versions = hourly_activity(cleanse(_with_hour(landed).join(touched, "hour", "left_semi")))
    hours = touched.groupBy("hour").agg(F.to_date(F.max("landing_date")).alias("rewritten_on"))
    dated = versions.withColumn("hour", F.coalesce("time_bucket", F.lit(""))).join(hours, "hour")
    dated.select(*ACTIVITY_COLUMNS, "rewritten_on").write.mode("overwrite").parquet(f"{table_root}/step={last.isoformat()}")


def read_hours(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest version of every hour: the columns of hourly activity and rewritten_on.

    A later version of an hour counts the rows of the earlier ones and more, so it has all their
    groups, and the newest value of each column is the largest.
    """
    versions = spark.read.schema(VERSION_SCHEMA).parquet(table_root)
    return versions.groupBy(*ACTIVITY_KEYS).agg(*(F.max(c).alias(c) for c in ("activity_count", "user_count", "rewritten_on")))


def replay_landing_days(spark: SparkSession, events: DataFrame, folder: str, step_days: int = STEP_DAYS) -> DataFrame:
    """Apply every landing day of `events` in order, `step_days` at a time; returns the table.

    Called again with the same folder and events, it goes on with the first step not yet applied.
    """
    history_root, touched_root, table_root = f"{folder}/history", f"{folder}/touched_hours", f"{folder}/hours"
    if not is_complete(spark, touched_root):
        store_landed_rows(events, history_root, split_by="event_date")
        _with_hour(read_history(spark, history_root)).select(*TOUCHED_SCHEMA.fieldNames()).distinct().write.mode("overwrite").parquet(touched_root)
    # Every step looks up its hours; their number follows the calendar, not the events.
    touched = spark.read.schema(TOUCHED_SCHEMA).parquet(touched_root).persist()
    try:
        bounds = touched.agg(*(F.to_date(f("landing_date")).alias(f.__name__) for f in (F.min, F.max))).first()
        if bounds["min"] is None:
            return spark.createDataFrame([], VERSION_SCHEMA)
        first = bounds["min"]
        while first <= bounds["max"]:
            last = min(first + dt.timedelta(days=step_days - 1), bounds["max"])
            if not is_complete(spark, f"{table_root}/step={last.isoformat()}"):
                apply_landing_days(spark, history_root, touched, table_root, first, last)
            first = last + dt.timedelta(days=1)
    finally:
        touched.unpersist()
    return read_hours(spark, table_root)


def differing_groups(replayed: DataFrame, events: DataFrame) -> DataFrame:
    """Groups that a replay and one pass over all events count differently, with the side that
    has them; no rows when all is well."""
    once, steps = hourly_activity(cleanse(events)).select(*ACTIVITY_COLUMNS), replayed.select(*ACTIVITY_COLUMNS)
    sides = steps.withColumn("side", F.lit(1)).union(once.withColumn("side", F.lit(-1)))
    differing = sides.groupBy(*ACTIVITY_COLUMNS).agg(F.sum("side").cast("int").alias("more")).where("more != 0")
    found_in = F.when(F.col("more") > 0, "replay").otherwise("one pass")
    return differing.select(*ACTIVITY_COLUMNS, F.explode(F.array_repeat(found_in, F.abs("more"))).alias("found_in"))


def landing_day_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity after replaying all landing days; groups that differ from the one-pass table
    are written beside it."""
    folder, events = run_folder(spark, "landing_day_replay"), tables.web_events(spark, tables_dir)
    replayed = replay_landing_days(spark, events, folder)
    differing_groups(replayed, events).write.parquet(f"{folder}/differing_groups")
    return replayed
