"""Keyed event tables: one row per event id, by first landing (dedup) or last landing (upsert).

Choosing a row per id is a `min` over a struct whose fields are the ordering keys, so it
runs as a partial aggregate on every task: a hot id such as the placeholder '0' is reduced
locally before the shuffle and never gathered raw into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.sources import tables

KEYED_COLUMNS = ["event_id", "session_id", "user_id", "ip", "action", "url", "timestamp", "landed_at", "source_file"]


def flatten_events(events: DataFrame) -> DataFrame:
    """Landed events with the user struct flattened to session_id, user_id and ip."""
    return events.select(
        "event_id",
        F.col("user.session_id").alias("session_id"),
        F.col("user.id").alias("user_id"),
        F.col("user.ip").alias("ip"),
        "action", "url", "timestamp", "landed_at", "source_file",
    )


# Tie order among rows of one id landed at the same instant; nulls sort first in a struct.
TIE_ORDER = ["source_file", "action", "url", "timestamp", "user_id", "session_id", "ip"]


def _pick(flat: DataFrame, sign: int, *counts: Column) -> DataFrame:
    """The row of each event id with the smallest landing time times `sign`. The ordering fields
    are the row's own columns, so each value is shuffled once."""
    landing = (F.unix_micros("landed_at") * sign).alias("landing")
    picked = flat.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min(F.struct(landing, *TIE_ORDER)).alias("row"), *counts
    )
    return picked.select("*", "row.*").withColumn("landed_at", F.timestamp_micros(F.col("landing") * sign))


def dedup_first_landed(flat: DataFrame) -> DataFrame:
    """One row per non-null event id: the earliest landed copy, and the number of copies."""
    return _pick(flat, 1, F.count("*").alias("copies")).select(*KEYED_COLUMNS, "copies")


def latest_per_id(flat: DataFrame) -> DataFrame:
    """One row per non-null event id: the latest landed copy (ties by the row order)."""
    return _pick(flat, -1).select(*KEYED_COLUMNS)


def event_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed web events deduplicated to their first landed copy."""
    return dedup_first_landed(flatten_events(tables.web_events(spark, tables_dir)))


def upsert_events(table: DataFrame, batch: DataFrame) -> DataFrame:
    """The keyed table after merging a batch: new ids inserted, known ids replaced by the
    later copy. Rows without an id are left out. Merging the same batch again is a no-op,
    because the result is the same choice over the same rows."""
    return latest_per_id(table.select(*KEYED_COLUMNS).unionByName(batch.select(*KEYED_COLUMNS)))


def landing_day_batch(flat: DataFrame, day: dt.date) -> DataFrame:
    """Rows landed on one UTC day, as a range of instants that the scan can filter by."""
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    return flat.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(start + dt.timedelta(days=1))))


def event_upsert_run(spark: SparkSession, flat: DataFrame, day: dt.date, folder: str) -> DataFrame:
    """Copy-on-write variant: build the keyed table of rows landed before `day`, merge that
    day's batch into it and store the whole merged table as a new version; returns it read
    back. Rows without an id are counted and left out. Every merge rewrites the table, so
    large tables should use the merge-on-read table of `plans.keyed_table` instead."""
    before = flat.where(F.col("landed_at") < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)))
    base_path = f"{folder}/table_v0"
    latest_per_id(before).write.mode("overwrite").parquet(base_path)
    batch = landing_day_batch(flat, day)
    merged_path = f"{folder}/table_v1"
    upsert_events(spark.read.parquet(base_path), batch).write.mode("overwrite").parquet(merged_path)
    summary = batch.agg(
        F.count("*").alias("batch_rows"), F.count_if(F.col("event_id").isNull()).alias("rows_without_id")
    ).withColumn("run_day", F.lit(day))
    summary.write.mode("overwrite").parquet(f"{folder}/run_summary")
    return spark.read.parquet(merged_path)
