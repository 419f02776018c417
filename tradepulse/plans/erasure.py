"""Erasing accounts from the landed events and from the tables published from them.

Landed events are a folder partitioned by landing file. Only partitions that hold erased rows are
written again; the files of all others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions.accounts import named_account
from tradepulse.operators.cleansing import cleanse
from tradepulse.plans.daily_batch import publish_activity, publish_detail, publish_trade_demand
from tradepulse.sources import tables
from tradepulse.sources.published import overwrite_partition
from tradepulse.workspace import run_folder


def _listed(accounts: list[str]) -> Column:
    return F.coalesce(named_account("user.id").isin(accounts), F.lit(False))


def visits_to_erase(events: DataFrame, accounts: list[str]) -> DataFrame:
    """Visits that name one or more of `accounts` and no other."""
    visit = F.col("user.session_id")
    named = events.where(visit.isNotNull() & named_account("user.id").isNotNull())
    return named.groupBy(visit.alias("visit")).agg(F.bool_and(_listed(accounts)).alias("gone")).where("gone")


def rows_to_erase(events: DataFrame, accounts: list[str], visits: DataFrame) -> DataFrame:
    """`events` with `erased`: whether a row names one of `accounts`, or names no account in one
    of `visits`, which come from `visits_to_erase`."""
    joined = events.join(visits, (F.col("user.session_id") == visits["visit"]) & named_account("user.id").isNull(), "left")
    return joined.withColumn("erased", _listed(accounts) | F.coalesce("gone", F.lit(False))).drop("visit", "gone")


def erase_accounts(spark: SparkSession, landed_root: str, published_root: str, accounts: list[str], relocate: bool = False) -> DataFrame:
    """Erase `accounts` from the landed events under `landed_root`, then publish user_details,
    activity_details and trade_demand anew from what is left.

    Returns source_file, rows_before and rows_erased for every landing file. The remaining rows of
    touched files are stored in the run's own folder before their partitions are replaced, so they
    are there should the replacement be cut off. Running it again erases what is left to erase.
    """
    folder = run_folder(spark, "erase_accounts")
    events = spark.read.parquet(landed_root)
    # Stored, the visits are found once, and their size tells whether they can be broadcast.
    visits_to_erase(events, accounts).write.parquet(f"{folder}/visits")
    judged = rows_to_erase(events, accounts, spark.read.parquet(f"{folder}/visits"))
    judged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_before"), F.count_if("erased").alias("rows_erased")
    ).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")

    touched = report.where("rows_erased > 0")
    judged.where("NOT erased").drop("erased").join(touched, "source_file", "left_semi").write.parquet(f"{folder}/left")
    left = spark.read.schema(events.schema).parquet(f"{folder}/left")
    if not left.isEmpty():
        left.repartition("source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(landed_root)
    # Overwriting by partition leaves partitions alone for which there is no row left.
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for row in touched.where("rows_before = rows_erased").select("source_file").toLocalIterator():
        overwrite_partition(left.limit(0), landed_root, "source_file", escape(row["source_file"]))

    remaining = cleanse(spark.read.schema(events.schema).parquet(landed_root))
    publish_detail(spark, remaining, f"{published_root}/user_details", relocate)
    publish_activity(spark, remaining, f"{published_root}/activity_details", relocate)
    publish_trade_demand(spark, remaining, f"{published_root}/trade_demand", relocate)
    return report


def account_erasure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts 1000003 and 1000007 erased from a copy of the landed events, split by landing file."""
    folder = run_folder(spark, "landed_events")
    events = tables.web_events(spark, tables_dir)
    events.repartition("source_file").write.partitionBy("source_file").parquet(f"{folder}/landed")
    return erase_accounts(spark, f"{folder}/landed", f"{folder}/published", ["1000003", "1000007"], relocate=True)
