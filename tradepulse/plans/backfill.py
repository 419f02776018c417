"""Restartable day-by-day rebuild of the snapshot table from the landing files.

Each run date D writes partition ds=D from batch D (the rows of landing file
events_D.jsonl) merged over partition D-1, exactly as the daily job does. A partition
counts as done when its folder holds Spark's success marker, so a stopped backfill resumes
at the first date not yet written; dates run in order because each reads the one before.

`operators.snapshots.replay_snapshots` computes the same rows for all dates in one pass and
is the faster choice for a full rebuild; this runner is for resuming or extending a table
that daily runs maintain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.snapshots import DS_FORMAT, SNAPSHOT_SCHEMA, merge_snapshot
from tradepulse.operators.trades import monthly_top_trade
from tradepulse.sources import published
from tradepulse.workspace import is_complete


def backfill_snapshots(
    spark: SparkSession, events: DataFrame, root: str, first_ds: str, last_ds: str
) -> list[str]:
    """Write every missing partition from first_ds to last_ds in date order; returns the
    run dates written by this call. `events` should be stored partitioned by landing file
    so each day's batch read is pruned to one file."""
    day = dt.datetime.strptime(first_ds, DS_FORMAT).date()
    end = dt.datetime.strptime(last_ds, DS_FORMAT).date()
    written = []
    while day <= end:
        ds = day.strftime(DS_FORMAT)
        if not is_complete(spark, f"{root}/ds={ds}"):
            batch = events.where(F.col("source_file") == f"events_{ds}.jsonl")
            prev = (day - dt.timedelta(days=1)).strftime(DS_FORMAT)
            previous = published.read_partition(spark, root, "ds", prev, SNAPSHOT_SCHEMA)
            merged = merge_snapshot(monthly_top_trade(cleanse(batch)), previous, ds)
            published.overwrite_partition(merged, root, "ds", ds)
            written.append(ds)
        day += dt.timedelta(days=1)
    return written
