"""Cleansing: add the scheme-normalised URL, host and two path levels to every event.

Map-only: no shuffle, no row dropped, no column changed. Downstream reports reuse the
derived columns, so a batch cleanses once and persists only the columns its reports read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions import times, urls
from tradepulse.sources import tables


def cleanse(events: DataFrame, url_col: str = "url", default_scheme: str = urls.DEFAULT_SCHEME) -> DataFrame:
    """All event columns plus cleansed_url, host, url_level1, url_level2 and url_level3."""
    return events.withColumns(urls.url_level_columns(F.col(url_col), default_scheme))


def with_time_buckets(events: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Adds event_date, time_bucket (yyyyMMddHH) and month_bucket (yyyyMM) of the event time."""
    ts = F.col(ts_col)
    return events.withColumns(
        {
            "event_date": times.event_date(ts),
            "time_bucket": times.hour_bucket(ts),
            "month_bucket": times.month_bucket(ts),
        }
    )


def cleanse_events(events: DataFrame) -> DataFrame:
    """event_id, url and the four derived URL columns, one row per input row."""
    c = cleanse(events)
    return c.select("event_id", "url", "cleansed_url", "host", "url_level2", "url_level3")


def cleanse_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed URL columns of every landed web event."""
    return cleanse_events(tables.web_events(spark, tables_dir))


def url_levels(events: DataFrame) -> DataFrame:
    """One row per distinct url value (null included) with its levels and search flag.

    Distinct first, then split: the expensive string work runs once per URL, not per event,
    and the distinct is a partial-then-final aggregate on url.
    """
    distinct_urls = events.select("url").distinct()
    c = cleanse(distinct_urls)
    return c.select(
        "url", "cleansed_url", "host", "url_level1", "url_level2", "url_level3",
        urls.is_search(F.col("cleansed_url")).alias("is_search"),
    )


def url_levels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL levels of every distinct landed URL."""
    return url_levels(tables.web_events(spark, tables_dir))


def time_buckets(events: DataFrame) -> DataFrame:
    """One row per distinct timestamp text (null included): epoch seconds, hour and month bucket."""
    ts = F.col("timestamp")
    return (
        events.select("timestamp").distinct().select(
            "timestamp",
            times.epoch_seconds(ts).alias("epoch_seconds"),
            times.hour_bucket(ts).alias("hour_bucket"),
            times.month_bucket(ts).alias("month_bucket"),
        )
    )


def time_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed event times of every distinct landed timestamp text."""
    return time_buckets(tables.web_events(spark, tables_dir))
