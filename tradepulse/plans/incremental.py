"""Incremental upkeep of the hourly activity table, one landing day at a time.

Landed rows are kept in a history folder partitioned by landing date, each partition
sorted by event date. A landing day's rows overwrite exactly their own partition, so storing
a day twice changes nothing; the number of partitions follows the calendar, not the data
volume. The hourly table is partitioned by event date. A day can hold events of old hours
(late arrivals), so the event dates in its rows are recounted over every row landed so far,
and only their partitions are overwritten. The recount's event-date filter is pushed into the
Parquet scan, where the sort lets row-group statistics skip everything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepulse.functions import times
from tradepulse.operators.activity import ACTIVITY_COLUMNS, ACTIVITY_KEYS, hourly_activity
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.dedup import landing_day_batch
from tradepulse.operators.quality import utc_date
from tradepulse.plans.daily_batch import ACTIVITY_SCHEMA
from tradepulse.sources import tables
from tradepulse.sources.tables import EVENT_SCHEMA
from tradepulse.workspace import is_complete, run_folder

HISTORY_DATES = ["landing_date", "event_date"]
LANDED_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField("landed_at", T.TimestampType()), T.StructField("source_file", T.StringType())]
)
HISTORY_SCHEMA = T.StructType(
    LANDED_SCHEMA.fields + [T.StructField("event_date", T.StringType()), T.StructField("landing_date", T.StringType())]
)


def store_landed_rows(rows: DataFrame, history_root: str, split_by: str = "landing_date") -> None:
    """Write landed rows into the history, overwriting exactly the landing-date partitions
    they fall in, sorted by event date; a large landing day is spread over many tasks. Rows
    without a readable time keep a null event date.

    With `split_by` event_date the two dates change places. That suits a history which is stored
    once and then read by event date.
    """
    order = sorted(HISTORY_DATES, key=lambda date: date != split_by)
    staged = rows.select(*LANDED_SCHEMA.fieldNames()).withColumns(
        {
            "event_date": F.date_format(times.event_date(F.col("timestamp")), "yyyy-MM-dd"),
            "landing_date": F.date_format(utc_date(F.col("landed_at")), "yyyy-MM-dd"),
        }
    )
    (
        staged.repartitionByRange(*order, F.xxhash64("event_id", "timestamp"))
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(split_by)
        .parquet(history_root)
    )


def read_history(spark: SparkSession, history_root: str) -> DataFrame:
    """The stored history with its partition columns as text."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_root)


def recount_dates(events: DataFrame, table_path: str) -> None:
    """Write the hourly activity of `events` into the table, replacing exactly the event dates
    they hold. The files of all other dates stay as they are."""
    hourly = hourly_activity(cleanse(events)).withColumn("event_date", F.substring("time_bucket", 1, 8))
    (
        hourly.repartitionByRange(*ACTIVITY_KEYS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table_path)
    )


def read_hourly(spark: SparkSession, table_path: str) -> DataFrame:
    """The hourly table, without its partition column."""
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(table_path).select(*ACTIVITY_COLUMNS)


def apply_landing_day(spark: SparkSession, history_root: str, table_path: str, day: dt.date) -> None:
    """Apply stored landing day `day` to the hourly table: the event dates of its rows are
    recounted over every row landed so far. Applying a day again changes nothing.

    The event dates of one landing day are few (its rows land at most some days late), so
    they are read on the driver and become a filter pushed into the history scan.
    """
    history = read_history(spark, history_root)
    landing = day.isoformat()
    dates = [r["event_date"] for r in history.where(F.col("landing_date") == landing).select("event_date").distinct().collect()]
    known = [d for d in dates if d is not None]
    in_dates = F.col("event_date").isin(*known) if known else F.lit(False)
    if None in dates:
        in_dates = in_dates | F.col("event_date").isNull()
    recount_dates(history.where((F.col("landing_date") <= landing) & in_dates), table_path)


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def hourly_activity_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity kept current up to landing day 2024-03-15: the history and table of
    everything landed before that day, then the day stored and applied, twice (the rerun
    changes nothing)."""
    day = dt.date(2024, 3, 15)
    folder = run_folder(spark, "hourly_incremental")
    history_root = f"{folder}/history"
    events = tables.web_events(spark, tables_dir)
    store_landed_rows(events.where(F.col("landed_at") < F.lit(_midnight(day))), history_root)
    recount_dates(read_history(spark, history_root), f"{folder}/hourly")
    for _ in range(2):
        store_landed_rows(landing_day_batch(events, day), history_root)
        apply_landing_day(spark, history_root, f"{folder}/hourly", day)
    return read_hourly(spark, f"{folder}/hourly")


def replay_landing_days(
    spark: SparkSession, events: DataFrame, folder: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Apply every landing day from first_day to last_day in order, starting from the rows
    landed before first_day. Each finished day leaves a marker under `folder`/applied, and a
    stopped replay resumes after the last one. Returns the table after last_day."""
    history_root, table_path = f"{folder}/history", f"{folder}/hourly"
    day = first_day - dt.timedelta(days=1)
    while day <= last_day:
        marker = f"{folder}/applied/{day.isoformat()}"
        if not is_complete(spark, marker):
            if day < first_day:
                store_landed_rows(events.where(F.col("landed_at") < F.lit(_midnight(first_day))), history_root)
                recount_dates(read_history(spark, history_root), table_path)
            else:
                store_landed_rows(landing_day_batch(events, day), history_root)
                apply_landing_day(spark, history_root, table_path, day)
            spark.range(0).write.mode("overwrite").parquet(marker)
        day += dt.timedelta(days=1)
    return read_hourly(spark, table_path)
