"""How many accounts sites share, answered from small stored summaries of each day's audience.

A summary is a theta sketch of the accounts seen on a site on one event date. It is exact up to
2**16 accounts and stays at that size beyond. Sketches of any days can be joined, and two joined
sketches tell how many accounts are in both, so no question about a range of dates reads events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions import times, urls
from tradepulse.sources import tables
from tradepulse.workspace import checkpointed, run_folder

# Entries of a sketch, as a power of two: the shared audience is then within about 0.2% of both sites' joint one.
LG_ENTRIES = 16
SUMMARY_SCHEMA = "site string, accounts binary, event_date date"


def site_name(url: Column | str) -> Column:
    """The host of a URL in lower case, without port, query, fragment or outer spaces; null when empty."""
    host = urls.url_level_columns(url)["host"]
    name = F.lower(F.trim(F.regexp_extract(host, r"^[^:?#]*", 0)))
    return F.when(name != "", name)


def daily_audiences(events: DataFrame) -> DataFrame:
    """One summary for each site and event date: site, accounts, event_date."""
    seen = events.select(site_name("url").alias("site"), F.col("user.id").alias("user_id"), times.event_date("timestamp").alias("event_date"))
    known = seen.where("site IS NOT NULL AND user_id IS NOT NULL AND event_date IS NOT NULL")
    # Hashes, as a sketch skips empty text.
    return known.groupBy("site", "event_date").agg(F.theta_sketch_agg(F.xxhash64("user_id"), LG_ENTRIES).alias("accounts")).select("site", "accounts", "event_date")


def update_audiences(spark: SparkSession, root: str, landed: DataFrame) -> None:
    """Add newly landed events to the summaries under `root`. Only the event dates that they hold
    are written; adding the same events again changes nothing."""
    fresh = checkpointed(daily_audiences(landed))
    # Dates of one landing are few, and as a list they limit the read to their folders.
    dates = [r["event_date"] for r in fresh.select("event_date").distinct().collect()]
    if not dates:
        return
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        fresh = fresh.unionByName(read_audiences(spark, root).where(F.col("event_date").isin(dates)))
    joined = checkpointed(fresh.groupBy("site", "event_date").agg(F.theta_union_agg("accounts", LG_ENTRIES).alias("accounts")))
    joined.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(root)


def read_audiences(spark: SparkSession, root: str) -> DataFrame:
    """All stored summaries; a filter on event_date reads only those dates."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(root)


def audience_overlap(audiences: DataFrame, period: Column) -> DataFrame:
    """For each value of `period` and pair of sites seen in it: site, other_site (the larger name),
    and the estimated accounts of each, of both and of at least one."""
    sites = checkpointed(audiences.groupBy(period.alias("period"), "site").agg(F.theta_union_agg("accounts", LG_ENTRIES).alias("accounts")))
    others = sites.toDF("period", "other_site", "other_accounts")
    pairs = sites.join(others, "period").where("site < other_site")
    return pairs.select(
        "period", "site", "other_site",
        F.theta_sketch_estimate("accounts").alias("site_users"), F.theta_sketch_estimate("other_accounts").alias("other_users"),
        F.theta_sketch_estimate(F.theta_intersection("accounts", "other_accounts")).alias("both_users"),
        F.theta_sketch_estimate(F.theta_union("accounts", "other_accounts", LG_ENTRIES)).alias("all_users"),
    )


def site_audience_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly audience overlap of all sites, from summaries stored for each day."""
    root = f"{run_folder(spark, 'site_audiences')}/audiences"
    update_audiences(spark, root, tables.web_events(spark, tables_dir))
    return audience_overlap(read_audiences(spark, root), F.date_format("event_date", "yyyyMM")).withColumnRenamed("period", "month_bucket")
