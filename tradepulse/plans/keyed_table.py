"""A keyed event table (one row per event id, the latest landed copy) kept merge-on-read.

Files never need row-level updates: a merge stores the landing day's batch as its own
partition under `deltas/landing_date=<day>` (overwriting it, so a rerun of the day changes
nothing), and reading the table resolves the latest copy per id over the newest compacted
base plus the deltas landed after it. The resolution is a partial-then-final aggregate per
id, so a hot id is reduced on every task before the shuffle. Compaction writes a new base
version under `base/through=<day>` and never rewrites the version being read; which base is
newest is found by a scalar subquery over the partition column, not by listing folders.

A merge costs one write of the batch; the whole-table work is paid by readers and by
compaction, whose frequency the owner chooses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepulse.operators.dedup import KEYED_COLUMNS, flatten_events, landing_day_batch, latest_per_id
from tradepulse.sources import tables
from tradepulse.workspace import run_folder

KEYED_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "landed_at" else T.StringType()) for c in KEYED_COLUMNS]
)


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def compact(spark: SparkSession, root: str, through: dt.date, rows: DataFrame | None = None) -> None:
    """Write a new base holding the latest copy per id of everything landed through `through`
    (the current table's rows, or `rows` when given)."""
    source = rows if rows is not None else read_table(spark, root)
    cutoff = dt.datetime(through.year, through.month, through.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    resolved = latest_per_id(source.select(*KEYED_COLUMNS).where(F.col("landed_at") < F.lit(cutoff)))
    resolved.write.mode("overwrite").parquet(f"{root}/base/through={through.isoformat()}")


def merge_landing_day(flat: DataFrame, root: str, day: dt.date) -> None:
    """Store one landing day's rows as the day's delta, and a one-row run summary that
    counts the rows left out for lacking an event id."""
    batch = landing_day_batch(flat, day)
    batch.where(F.col("event_id").isNotNull()).select(*KEYED_COLUMNS).write.mode("overwrite").parquet(
        f"{root}/deltas/landing_date={day.isoformat()}"
    )
    batch.agg(
        F.count("*").alias("batch_rows"), F.count_if(F.col("event_id").isNull()).alias("rows_without_id")
    ).write.mode("overwrite").parquet(f"{root}/runs/landing_date={day.isoformat()}")


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table: latest copy per event id over the newest base and later deltas."""
    base_all = _read_or_none(spark, f"{root}/base", T.StructType(KEYED_SCHEMA.fields + [
        T.StructField("through", T.StringType())]))
    deltas = _read_or_none(spark, f"{root}/deltas", T.StructType(KEYED_SCHEMA.fields + [
        T.StructField("landing_date", T.StringType())]))
    parts = []
    if base_all is not None:
        newest = base_all.agg(F.max("through")).scalar()
        parts.append(base_all.where(F.col("through") == newest).select(*KEYED_COLUMNS))
        if deltas is not None:
            deltas = deltas.where(F.col("landing_date") > newest)
    if deltas is not None:
        parts.append(deltas.select(*KEYED_COLUMNS))
    if not parts:
        return spark.createDataFrame([], KEYED_SCHEMA)
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return latest_per_id(rows)


def event_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed event table after merging landing day 2024-03-15 (twice; the rerun
    changes nothing) into a base compacted through 2024-03-14."""
    day = dt.date(2024, 3, 15)
    root = f"{run_folder(spark, 'keyed_events')}/events"
    flat = flatten_events(tables.web_events(spark, tables_dir))
    compact(spark, root, day - dt.timedelta(days=1), rows=flat)
    merge_landing_day(flat, root, day)
    merge_landing_day(flat, root, day)
    return read_table(spark, root)
