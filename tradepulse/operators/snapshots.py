"""Daily snapshot table of each month's most-searched trade, partitioned by run date ds.

A run date's partition is that batch's monthly winners plus the previous calendar day's
rows for months the batch lacks: a new row replaces the old one, even with a smaller count,
and counts are never added. Only the named previous partition is read. All snapshot frames
are small (one row per month per day), so these operators are cheap at any event volume;
the event-level work is the monthly ranking that produces the new rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.trades import TOP_TRADE_COLUMNS, monthly_top_trade, search_events
from tradepulse.sources import published, tables
from tradepulse.workspace import run_folder

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("month_bucket", T.StringType()),
        T.StructField("trade", T.StringType()),
        T.StructField("search_frequency", T.LongType()),
    ]
)
SNAPSHOT_TABLE_SCHEMA = T.StructType(SNAPSHOT_SCHEMA.fields + [T.StructField("ds", T.StringType())])
DS_FORMAT = "%Y%m%d"


def run_dates(ds: str, previous_ds: str | None = None) -> tuple[str, str]:
    """(ds, previous ds) as yyyyMMdd text; the previous date defaults to the day before."""
    day = dt.datetime.strptime(ds, DS_FORMAT).date()
    prev = previous_ds or (day - dt.timedelta(days=1)).strftime(DS_FORMAT)
    return day.strftime(DS_FORMAT), prev


def merge_snapshot(new_rows: DataFrame, previous_rows: DataFrame, ds: str) -> DataFrame:
    """The run date's partition: new rows, then previous rows whose month (null equal to
    null) has no new row, each tagged with ds.

    A new row replaces the old one whatever its count. Both inputs hold one row per month.
    """
    fresh = new_rows.select(*TOP_TRADE_COLUMNS)
    months = fresh.select(F.col("month_bucket").alias("fresh_month"))
    carried = previous_rows.select(*TOP_TRADE_COLUMNS).join(
        months, F.col("month_bucket").eqNullSafe(F.col("fresh_month")), "left_anti"
    )
    return fresh.unionByName(carried).withColumn("ds", F.lit(ds))


def snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition 20240401 as computed: this batch's winners over partition 20240331."""
    ds, prev = run_dates("20240401", "20240331")
    new_rows = monthly_top_trade(cleanse(tables.web_events(spark, tables_dir)))
    previous = tables.trade_snapshot(spark, tables_dir).where(F.col("ds") == prev)
    return merge_snapshot(new_rows, previous, ds)


def _table_copy(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    root = f"{run_folder(spark, job)}/s_trade_demand_df"
    tables.trade_snapshot(spark, tables_dir).write.mode("overwrite").partitionBy("ds").parquet(root)
    table = "s_trade_demand_df"
    published.register_table(spark, table, root, SNAPSHOT_TABLE_SCHEMA, fmt="parquet", partition_by=["ds"],
                             relocate=True)
    return root, table


def snapshot_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition 20240401 written into a partitioned copy of the snapshot table (only that
    partition is overwritten) and read back."""
    root, table = _table_copy(spark, tables_dir, "snapshot_merge")
    new_rows = monthly_top_trade(cleanse(tables.web_events(spark, tables_dir)))
    return publish_snapshot_partition(spark, new_rows, table, root, "20240401", "20240331")


def latest_snapshot(snapshot: DataFrame) -> DataFrame:
    """Rows of the greatest ds present (string order); no rows for an empty table.

    The greatest ds is an uncorrelated scalar subquery evaluated once; on a partitioned
    table the outer scan then reads only that partition.
    """
    return snapshot.where(F.col("ds") == snapshot.agg(F.max("ds")).scalar())


def snapshot_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest partition of the snapshot table."""
    return latest_snapshot(tables.trade_snapshot(spark, tables_dir)).select(
        "ds", "month_bucket", "trade", "search_frequency"
    )


def snapshot_partition_job(spark: SparkSession, tables_dir: str, ds: str = "20240325") -> DataFrame:
    """One run date's partition, without the ds column."""
    return tables.trade_snapshot(spark, tables_dir).where(F.col("ds") == ds).select(*TOP_TRADE_COLUMNS)


def missing_snapshot_days(snapshot: DataFrame) -> DataFrame:
    """Calendar dates strictly between the first and last ds that have no partition.

    The date range is generated from the two bounds (one row), exploded, and anti-joined
    with the distinct ds values: no collect and no cross join.
    """
    days = snapshot.select(F.to_date("ds", "yyyyMMdd").alias("d")).distinct()
    bounds = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    between = bounds.where(F.datediff("hi", "lo") > 1).select(
        F.explode(F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("d")
    )
    missing = between.join(days, "d", "left_anti")
    return missing.select(F.date_format("d", "yyyyMMdd").alias("ds"))


def snapshot_missing_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run dates without a snapshot partition."""
    return missing_snapshot_days(tables.trade_snapshot(spark, tables_dir))


def snapshot_diff(snapshot: DataFrame, old_ds: str, new_ds: str) -> DataFrame:
    """Month-by-month comparison of two partitions: added, removed, changed or same."""
    old = snapshot.where(F.col("ds") == old_ds).select(
        F.col("month_bucket").alias("m_old"), F.col("trade").alias("old_trade"),
        F.col("search_frequency").alias("old_frequency"),
    )
    new = snapshot.where(F.col("ds") == new_ds).select(
        F.col("month_bucket").alias("m_new"), F.col("trade").alias("new_trade"),
        F.col("search_frequency").alias("new_frequency"),
    )
    both = old.join(new, old["m_old"].eqNullSafe(new["m_new"]), "full_outer")
    in_old = F.col("old_frequency").isNotNull()
    in_new = F.col("new_frequency").isNotNull()
    same = F.col("old_trade").eqNullSafe(F.col("new_trade")) & (F.col("old_frequency") == F.col("new_frequency"))
    change = (
        F.when(in_new & ~in_old, F.lit("added"))
        .when(in_old & ~in_new, F.lit("removed"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select(
        F.when(in_old, F.col("m_old")).otherwise(F.col("m_new")).alias("month_bucket"),
        "old_trade", "old_frequency", "new_trade", "new_frequency", change.alias("change"),
    )


def snapshot_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the 20240330 and 20240331 partitions."""
    return snapshot_diff(tables.trade_snapshot(spark, tables_dir), "20240330", "20240331")


def publish_snapshot_partition(
    spark: SparkSession,
    new_rows: DataFrame,
    table: str,
    root: str,
    ds: str,
    previous_ds: str | None = None,
    relocate: bool = False,
) -> DataFrame:
    """Merge new rows over the previous day's partition and overwrite partition ds only.

    The previous partition is read by path, the new one written by path, then registered
    in the table. A same-day rerun rewrites ds without reading it. Returns the written rows.
    """
    ds, prev = run_dates(ds, previous_ds)
    previous = published.read_partition(spark, root, "ds", prev, SNAPSHOT_SCHEMA)
    merged = merge_snapshot(new_rows, previous, ds)
    published.check_table(spark, table, root, relocate)
    published.overwrite_partition(merged, root, "ds", ds)
    published.register_table(spark, table, root, SNAPSHOT_TABLE_SCHEMA, fmt="parquet", partition_by=["ds"],
                             relocate=relocate)
    published.add_partition(spark, table, "ds", ds)
    return published.read_partition(spark, root, "ds", ds, SNAPSHOT_SCHEMA).withColumn("ds", F.lit(ds))


def snapshot_table_after_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table after writing partition 20240401 twice over a copy of the table."""
    root, table = _table_copy(spark, tables_dir, "snapshot_table")
    new_rows = monthly_top_trade(cleanse(tables.web_events(spark, tables_dir)))
    for _ in range(2):
        publish_snapshot_partition(spark, new_rows, table, root, "20240401", "20240331")
    return spark.table(table).select("ds", *TOP_TRADE_COLUMNS)


def replay_snapshots(cleansed: DataFrame, first_ds: str | Column, last_ds: str | Column) -> DataFrame:
    """Every partition of a day-by-day snapshot replay over landing files, in one pass.

    The daily merge carries a month's row forward until a later batch holds that month, so
    partition D's row for month m is the winner of the latest batch d <= D that holds m.
    The job therefore ranks each batch's trades once (grouped by batch, month and trade,
    with partial aggregation), links each batch winner to the next batch holding its month
    (a window over one row per batch and month), and expands it over the run dates it
    stays current. The result equals replaying the merge day by day from an empty table,
    without one job per day. Files not named after a day belong to no batch.
    """
    batch_day = F.try_to_date(F.regexp_extract(F.col("source_file"), r"^events_(\d{8})\.jsonl$", 1), "yyyyMMdd")
    lo = F.to_date(F.lit(first_ds) if isinstance(first_ds, str) else first_ds, "yyyyMMdd")
    hi = F.to_date(F.lit(last_ds) if isinstance(last_ds, str) else last_ds, "yyyyMMdd")
    searches = search_events(
        cleansed.withColumn("batch_day", batch_day).where(F.col("batch_day").between(lo, hi)), keep=("batch_day",)
    )
    freq = (
        searches.select("batch_day", "month_bucket", "trade", "user_id")
        .groupBy("batch_day", "month_bucket", "trade").agg(F.count("user_id").alias("search_frequency"))
    )
    rank = F.row_number().over(
        Window.partitionBy("batch_day", "month_bucket").orderBy(F.col("search_frequency").desc(),
                                                               F.col("trade").asc_nulls_last())
    )
    winners = freq.withColumn("r", rank).where(F.col("r") == 1).drop("r")
    next_day = F.lead("batch_day").over(Window.partitionBy("month_bucket").orderBy("batch_day"))
    spans = winners.withColumn("until", F.coalesce(F.date_sub(next_day, 1), hi))
    days = spans.select(
        F.explode(F.sequence("batch_day", "until")).alias("run_day"), "month_bucket", "trade", "search_frequency"
    )
    return days.select(F.date_format("run_day", "yyyyMMdd").alias("ds"), "month_bucket", "trade", "search_frequency")


def snapshot_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot history rebuilt for run dates 20231001 to 20240430, one partition per date
    (one file per date: the history holds a few rows per day, so each date is one task)."""
    history = replay_snapshots(cleanse(tables.web_events(spark, tables_dir)), "20231001", "20240430")
    root = f"{run_folder(spark, 'snapshot_backfill')}/s_trade_demand_df"
    history.repartition("ds").write.mode("overwrite").partitionBy("ds").parquet(root)
    return spark.read.schema(SNAPSHOT_TABLE_SCHEMA).parquet(root).select("ds", *TOP_TRADE_COLUMNS)



def snapshot_validity_periods(snapshot: DataFrame) -> DataFrame:
    """Each month's leading trade with the published days it held for, instead of daily copies.

    A period is a run of neighbouring published days on which a month has the same trade and
    frequency; days that were never published don't end it. Returns month_bucket, trade,
    search_frequency, valid_from, valid_to and published_days. The published days are numbered in
    one task: there is one row for each day of the table's history.
    """
    days = snapshot.select("ds").distinct().withColumn("day_no", F.row_number().over(Window.orderBy("ds")))
    same = Window.partitionBy(*TOP_TRADE_COLUMNS).orderBy("day_no")
    runs = snapshot.join(days, "ds").withColumn("run", F.col("day_no") - F.row_number().over(same))
    return runs.groupBy(*TOP_TRADE_COLUMNS, "run").agg(
        F.min("ds").alias("valid_from"), F.max("ds").alias("valid_to"), F.count(F.lit(1)).alias("published_days")
    ).drop("run")


def snapshot_validity_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of the published snapshot table."""
    return snapshot_validity_periods(tables.trade_snapshot(spark, tables_dir))
