"""Published event reports: event detail, hourly activity and its variants.

Each report is a function of cleansed events (see `operators.cleansing.cleanse`), so a
batch can cleanse once and feed every report from the same persisted columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions import times, urls
from tradepulse.operators.cleansing import cleanse, with_time_buckets
from tradepulse.sources import tables

DETAIL_COLUMNS = ["user_id", "time_stamp", "url_level1", "url_level2", "url_level3", "activity"]
ACTIVITY_KEYS = ["time_bucket", "url_level1", "url_level2", "activity"]
ACTIVITY_COLUMNS = ACTIVITY_KEYS + ["activity_count", "user_count"]


def event_detail(cleansed: DataFrame) -> DataFrame:
    """One row per event: user id, raw time text, three URL levels and action. Map-only."""
    return cleansed.select(
        F.col("user.id").alias("user_id"),
        F.col("timestamp").alias("time_stamp"),
        "url_level1",
        "url_level2",
        "url_level3",
        F.col("action").alias("activity"),
    )


def event_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event detail of every landed web event."""
    return event_detail(cleanse(tables.web_events(spark, tables_dir)))


def detail_preview(cleansed: DataFrame, rows: int = 20) -> DataFrame:
    """A repeatable preview: the first `rows` detail rows in full column order, nulls first.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own best rows and only
    those reach the final merge, so no full sort or shuffle of the table happens.
    """
    detail = event_detail(cleansed)
    return detail.orderBy(*[F.col(c).asc_nulls_first() for c in DETAIL_COLUMNS]).limit(rows)


def detail_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable 20-row preview of the event detail."""
    return detail_preview(cleanse(tables.web_events(spark, tables_dir)))


def hourly_activity(cleansed: DataFrame) -> DataFrame:
    """Events (non-null event_id) and exact distinct users per hour, site, section and action.

    Null and '' are group values of their own. The exact distinct count is planned as two
    aggregation levels keyed by (group, user id), each with a map-side partial aggregate, so
    a hot group's users spread over many tasks instead of one.
    """
    bucketed = with_time_buckets(cleansed).select(
        "time_bucket", "url_level1", "url_level2", F.col("action").alias("activity"),
        "event_id", F.col("user.id").alias("user_id"),
    )
    return bucketed.groupBy(*ACTIVITY_KEYS).agg(
        F.count("event_id").alias("activity_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def hourly_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly activity over every landed web event."""
    return hourly_activity(cleanse(tables.web_events(spark, tables_dir)))


def approx_distinct(col: str, lg_config_k: int = 14):
    """Estimated number of distinct non-null values (0 for none), from a DataSketches HLL
    sketch. The sketch keeps exact lists for small groups and grows into a fixed-size
    sketch (2^lg_config_k slots, about 0.8% relative error at 14) only for large ones, so
    many small groups stay cheap and large ones stay bounded."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)), F.lit(0))


def approx_hourly_users(cleansed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Hourly activity with a distinct-user estimate instead of the exact count.

    One aggregation level with mergeable sketches instead of a second shuffle of every
    distinct (group, user) pair; the estimate stays well inside 5% of the exact count.
    """
    bucketed = with_time_buckets(cleansed).select(
        "time_bucket", "url_level1", "url_level2", F.col("action").alias("activity"),
        "event_id", F.col("user.id").alias("user_id"),
    )
    return bucketed.groupBy(*ACTIVITY_KEYS).agg(
        F.count("event_id").alias("activity_count"),
        approx_distinct("user_id", lg_config_k).alias("approx_user_count"),
    )


def approx_hourly_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate hourly activity over every landed web event."""
    return approx_hourly_users(cleanse(tables.web_events(spark, tables_dir)))


# Actions that get their own pivot column; everything else, null included, is 'other'.
PIVOT_ACTIONS = ["page_view", "button_click", "claim", "quote_request"]


def hourly_action_pivot(events: DataFrame) -> DataFrame:
    """Rows per hour with one count column per main action and 'other' for the rest.

    Written as conditional counts in one aggregate rather than `pivot`, which would need a
    second pass to find the values and cannot express the catch-all column.
    """
    bucket = times.hour_bucket(F.col("timestamp")).alias("time_bucket")
    action = F.col("action")
    counts = [F.count_if(action == a).alias(a) for a in PIVOT_ACTIONS]
    other = F.count_if(action.isNull() | ~action.isin(*PIVOT_ACTIONS)).alias("other")
    return events.select(bucket, action).groupBy("time_bucket").agg(*counts, other)


def hourly_action_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly action pivot over every landed web event."""
    return hourly_action_pivot(tables.web_events(spark, tables_dir))


def daily_site_activity(cleansed: DataFrame) -> DataFrame:
    """Events and distinct users per UTC event date and site label."""
    return (
        with_time_buckets(cleansed)
        .select("event_date", "url_level1", F.col("user.id").alias("user_id"))
        .groupBy("event_date", "url_level1")
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    )


def daily_site_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily site activity over every landed web event."""
    return daily_site_activity(cleanse(tables.web_events(spark, tables_dir)))


def site_section_traffic(cleansed: DataFrame) -> DataFrame:
    """Events, distinct users and search events per site and top-level section."""
    return (
        cleansed.select(
            "url_level1", "url_level2", F.col("user.id").alias("user_id"),
            F.col("cleansed_url").contains("/find/").alias("searched"),
        )
        .groupBy("url_level1", "url_level2")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(F.col("searched")).alias("search_events"),
        )
    )


def site_section_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site and section traffic over every landed web event."""
    return site_section_traffic(cleanse(tables.web_events(spark, tables_dir)))


def url_host_inventory(cleansed: DataFrame) -> DataFrame:
    """Per host value (case kept, null and '' included): site label, events and
    rows whose non-null url lacked a scheme. The label is a function of the host, so it is
    computed once per host after grouping."""
    no_scheme = F.col("url").isNotNull() & ~F.col("url").contains("://")
    return (
        cleansed.select("host", no_scheme.alias("no_scheme"))
        .groupBy("host")
        .agg(F.count("*").alias("events"), F.count_if("no_scheme").alias("no_scheme_rows"))
        .select("host", urls.site_label(F.col("host")).alias("url_level1"), "events", "no_scheme_rows")
    )


def url_host_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host inventory over every landed web event."""
    return url_host_inventory(cleanse(tables.web_events(spark, tables_dir)))


def action_value_profile(events: DataFrame) -> DataFrame:
    """Per raw action value (exact text, null included): rows and its trimmed lower-case form.

    Trimming removes Unicode white space at both ends, not only the ASCII space.
    """
    trimmed = F.regexp_replace(F.col("action"), r"(?U)^\s+|\s+$", "")
    return (
        events.groupBy("action")
        .agg(F.count("*").alias("rows"))
        .select("action", "rows", F.lower(trimmed).alias("normalized"))
    )


def action_value_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action value profile of every landed web event."""
    return action_value_profile(tables.web_events(spark, tables_dir))
