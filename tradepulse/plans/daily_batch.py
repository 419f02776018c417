"""The daily batch: cleanse the landed events once and publish the four tables.

user_details (event detail, headerless CSV), activity_details (hourly activity, one CSV
file), trade_demand (monthly top trade, one CSV file) and the run date's partition of the
snapshot table s_trade_demand_df. The cleansed events are persisted with only the columns
the reports read (spread over the cluster's parallelism first when the input arrives in
fewer splits), so the input is scanned once for all four outputs; the two aggregates are
gathered into one file each only after aggregation, when their size is bounded by their
groups. A rerun with the same arguments overwrites the same outputs and partition.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepulse.functions.urls import is_search
from tradepulse.operators.activity import event_detail, hourly_activity
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.snapshots import publish_snapshot_partition, run_dates
from tradepulse.operators.trades import monthly_top_trade, search_columns, top_trades
from tradepulse.session import apply_cluster_settings
from tradepulse.sources import published, tables
from tradepulse.sources.tables import EVENT_SCHEMA
from tradepulse.workspace import checkpointed, run_folder

DETAIL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in
                              ("user_id", "time_stamp", "url_level1", "url_level2", "url_level3", "activity")])
ACTIVITY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("time_bucket", "url_level1", "url_level2", "activity")]
    + [T.StructField("activity_count", T.LongType()), T.StructField("user_count", T.LongType())]
)
TRADE_DEMAND_SCHEMA = T.StructType(
    [T.StructField("month_bucket", T.StringType()), T.StructField("trade", T.StringType()),
     T.StructField("search_frequency", T.LongType())]
)


def declared_events(events: DataFrame) -> DataFrame:
    """Events cast to the one declared event schema (extra columns dropped)."""
    return events.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields])


def publish_detail(spark: SparkSession, cleansed: DataFrame, path: str, relocate: bool = False) -> DataFrame:
    """Write the event detail as headerless CSV, register table user_details over it and
    return the table."""
    published.write_csv(event_detail(cleansed), path)
    published.register_table(spark, "user_details", path, DETAIL_SCHEMA, relocate=relocate)
    return spark.table("user_details")


def publish_activity(
    spark: SparkSession, cleansed: DataFrame, path: str, relocate: bool = False, rows: DataFrame | None = None
) -> DataFrame:
    """Write hourly activity (computed from `cleansed`, or given as `rows`) as one CSV
    file, register table activity_details, return it."""
    activity_rows = rows if rows is not None else hourly_activity(cleansed)
    published.write_csv(activity_rows, path, single_file=True,
                        sort_by=["time_bucket", "url_level1", "url_level2", "activity"])
    published.register_table(spark, "activity_details", path, ACTIVITY_SCHEMA, relocate=relocate)
    return spark.table("activity_details")


def publish_trade_demand(
    spark: SparkSession, cleansed: DataFrame, path: str, relocate: bool = False, rows: DataFrame | None = None
) -> DataFrame:
    """Write the monthly top trade (computed from `cleansed`, or given as `rows`) as one CSV
    file, register table trade_demand, return it."""
    demand_rows = rows if rows is not None else monthly_top_trade(cleansed)
    published.write_csv(demand_rows, path, single_file=True, sort_by=["month_bucket"])
    published.register_table(spark, "trade_demand", path, TRADE_DEMAND_SCHEMA, relocate=relocate)
    return spark.table("trade_demand")


def run_daily_batch(
    spark: SparkSession,
    events: DataFrame,
    output_root: str,
    ds: str | None,
    previous_ds: str | None = None,
    relocate: bool = False,
) -> DataFrame:
    """Publish the four tables for run date `ds` under `output_root`; returns one row per
    table with its row count. The snapshot's previous partition is read from
    `output_root/s_trade_demand_df/ds=<previous_ds>`."""
    if not ds:
        raise ValueError("run date ds (yyyyMMdd) is required")
    ds, previous_ds = run_dates(ds, previous_ds)
    root = output_root.rstrip("/")
    needed = ["event_id", "user", "action", "timestamp", "url_level1", "url_level2", "url_level3"]
    for name in ("user_details", "activity_details", "trade_demand", "s_trade_demand_df"):
        published.check_table(spark, name, f"{root}/{name}", relocate)
    cleansed = cleanse(declared_events(events)).select(*needed, is_search("cleansed_url").alias("is_search"))
    cleansed = cleansed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        detail_rows = cleansed.count()
        publish_detail(spark, cleansed, f"{root}/user_details", relocate)
        activity_rows = publish_activity(spark, cleansed, f"{root}/activity_details", relocate).count()
        top = top_trades(search_columns(cleansed.where("is_search")))
        demand = publish_trade_demand(spark, cleansed, f"{root}/trade_demand", relocate, rows=top)
        demand_rows = demand.count()
        snapshot = publish_snapshot_partition(
            spark, demand, "s_trade_demand_df", f"{root}/s_trade_demand_df", ds, previous_ds, relocate
        )
        snapshot_rows = snapshot.count()
    finally:
        cleansed.unpersist()
    counts = [("user_details", detail_rows), ("activity_details", activity_rows), ("trade_demand", demand_rows),
              ("s_trade_demand_df", snapshot_rows)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def daily_batch_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily batch for run date 20240401 over every landed web event, on top of the
    existing snapshot table."""
    root = run_folder(spark, "daily_batch")
    snapshot_root = f"{root}/s_trade_demand_df"
    tables.trade_snapshot(spark, tables_dir).write.mode("overwrite").partitionBy("ds").parquet(snapshot_root)
    events = tables.web_events(spark, tables_dir)
    return run_daily_batch(spark, events, root, "20240401", "20240331", relocate=True)


def csv_detail_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event detail published as CSV twice (the second write replaces the first) and read
    back through table user_details."""
    path = f"{run_folder(spark, 'csv_detail')}/user_details"
    cleansed = cleanse(tables.web_events(spark, tables_dir))
    publish_detail(spark, cleansed, path, relocate=True)
    return publish_detail(spark, cleansed, path, relocate=True)


def csv_single_file_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity written as exactly one CSV file and read back through its table."""
    path = f"{run_folder(spark, 'csv_activity')}/activity_details"
    cleansed = cleanse(tables.web_events(spark, tables_dir))
    publish_activity(spark, cleansed, path, relocate=True)
    return publish_activity(spark, cleansed, path, relocate=True)


def _published(spark: SparkSession, tables_dir: str, name: str):
    folder = run_folder(spark, f"publish_{name}")
    return cleanse(tables.web_events(spark, tables_dir)), f"{folder}/{name}"


def published_event_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event detail of every landed web event, published as table user_details."""
    cleansed, path = _published(spark, tables_dir, "user_details")
    publish_detail(spark, cleansed, path, relocate=True)
    return event_detail(cleansed)


def published_hourly_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity of every landed web event, published as table activity_details in
    one file. The aggregate is computed once (checkpointed) for both the file and the
    returned rows."""
    cleansed, path = _published(spark, tables_dir, "activity_details")
    rows = checkpointed(hourly_activity(cleansed))
    publish_activity(spark, cleansed, path, relocate=True, rows=rows)
    return rows


def published_monthly_top_trade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly top trade of every landed web event, published as table trade_demand in one
    file."""
    cleansed, path = _published(spark, tables_dir, "trade_demand")
    rows = checkpointed(monthly_top_trade(cleansed))
    publish_trade_demand(spark, cleansed, path, relocate=True, rows=rows)
    return rows


def main(argv: list[str] | None = None) -> None:
    """spark-submit entry: <events folder or JSON Lines path> <output root> --ds yyyyMMdd."""
    parser = argparse.ArgumentParser(description="Publish the daily clickstream tables.")
    parser.add_argument("events", help="web events: a Parquet folder, or JSON Lines with --json")
    parser.add_argument("output_root")
    parser.add_argument("--ds", required=True, help="run date yyyyMMdd")
    parser.add_argument("--previous-ds", default=None, help="previous run date; defaults to the day before")
    parser.add_argument("--json", action="store_true", help="read JSON Lines with the declared schema")
    parser.add_argument("--relocate", action="store_true",
                        help="re-register tables that exist at another location instead of failing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tradepulse-daily-batch").getOrCreate()
    apply_cluster_settings(spark)
    if args.json:
        events = tables.read_json_lines(spark, args.events)
        print(f"lines that are not JSON objects, left out: {tables.malformed_json_lines(spark, args.events).count()}")
    else:
        events = spark.read.parquet(args.events)
    run_daily_batch(spark, events, args.output_root, args.ds, args.previous_ds, relocate=args.relocate).show()


if __name__ == "__main__":
    main()

