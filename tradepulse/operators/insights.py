"""Further reports on the same events: peak hours, bounce rates and a snapshot audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.functions import times
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.snapshots import replay_snapshots
from tradepulse.sources import tables


def site_peak_hours(cleansed: DataFrame) -> DataFrame:
    """Per (event date, site): the hour of day with the most events (ties to the earliest
    hour), its events, the day's events and the peak's share. Rows without a readable time
    are left out; a null site is a value."""
    timed = times.with_event_seconds(cleansed.select("timestamp", "url_level1")).where(
        F.col("event_seconds").isNotNull()
    )
    per_hour = (
        timed.select(
            F.date_from_unix_date(F.floor(F.col("event_seconds") / 86400).cast("int")).alias("event_date"),
            "url_level1",
            F.substring("timestamp", 12, 2).alias("peak_hour"),
        )
        .groupBy("event_date", "url_level1", "peak_hour")
        .agg(F.count("*").alias("peak_events"))
    )
    day = Window.partitionBy("event_date", "url_level1")
    ranked = per_hour.withColumns(
        {
            "day_events": F.sum("peak_events").over(day),
            "r": F.row_number().over(day.orderBy(F.col("peak_events").desc(), F.col("peak_hour"))),
        }
    )
    return ranked.where(F.col("r") == 1).select(
        "event_date", "url_level1", "peak_hour", "peak_events", F.col("day_events").cast("bigint"),
        (F.col("peak_events") / F.col("day_events")).alias("peak_share"),
    )


def site_peak_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak hour per site and day over every landed web event."""
    return site_peak_hours(cleanse(tables.web_events(spark, tables_dir)))


def session_bounce_rate(cleansed: DataFrame) -> DataFrame:
    """Per (month, site) of a visit's first event: visits, single-event visits (bounces) and
    the bounce rate. Visits are logged session ids with readable event times; the first
    event is the earliest (ties to the smallest site, a null site last). Each visit reduces
    to one row by a partial aggregate before the second grouping."""
    timed = times.with_event_seconds(
        cleansed.where(F.col("user.session_id").isNotNull()).select(
            F.col("user.session_id").alias("session_id"), "timestamp", "url_level1"
        )
    ).where(F.col("event_seconds").isNotNull())
    first = F.min(F.struct("event_seconds", F.col("url_level1").isNull().alias("no_site"), "url_level1", "timestamp"))
    visits = timed.groupBy("session_id").agg(F.count("*").alias("events"), first.alias("first"))
    return (
        visits.select(
            times.bucket_from_seconds("first.event_seconds", "first.timestamp", "month").alias("month_bucket"),
            F.col("first.url_level1").alias("url_level1"),
            (F.col("events") == 1).alias("bounced"),
        )
        .groupBy("month_bucket", "url_level1")
        .agg(F.count("*").alias("visits"), F.count_if("bounced").alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("visits"))
    )


def session_bounce_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounce rate per site and month over every logged visit."""
    return session_bounce_rate(cleanse(tables.web_events(spark, tables_dir)))


def snapshot_consistency(published: DataFrame, cleansed: DataFrame, first_ds: str = "00010101") -> DataFrame:
    """Each published snapshot row against a replay of the daily merge over the landing
    files up to its run date: status 'match', 'different', 'only_published' or
    'only_replayed', for the run dates present in the published table."""
    last_ds: Column = published.agg(F.max("ds")).scalar()
    replayed = replay_snapshots(cleansed, first_ds, last_ds)
    dates = published.select("ds").distinct()
    replayed = replayed.join(dates, "ds", "left_semi").alias("r")
    pub = published.alias("p")
    keys = (F.col("p.ds") == F.col("r.ds")) & F.col("p.month_bucket").eqNullSafe(F.col("r.month_bucket"))
    both = pub.join(replayed, keys, "full_outer")
    in_p = F.col("p.ds").isNotNull()
    in_r = F.col("r.ds").isNotNull()
    same = F.col("p.trade").eqNullSafe(F.col("r.trade")) & (F.col("p.search_frequency") == F.col("r.search_frequency"))
    status = (
        F.when(in_p & ~in_r, "only_published").when(in_r & ~in_p, "only_replayed")
        .when(same, "match").otherwise("different")
    )
    return both.select(
        F.coalesce("p.ds", "r.ds").alias("ds"),
        F.when(in_p, F.col("p.month_bucket")).otherwise(F.col("r.month_bucket")).alias("month_bucket"),
        F.col("p.trade").alias("published_trade"), F.col("p.search_frequency").alias("published_frequency"),
        F.col("r.trade").alias("replayed_trade"), F.col("r.search_frequency").alias("replayed_frequency"),
        status.alias("status"),
    )


def snapshot_consistency_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published snapshot partitions checked against a replay over the landing files."""
    return snapshot_consistency(
        tables.trade_snapshot(spark, tables_dir), cleanse(tables.web_events(spark, tables_dir))
    )


def crawler_accounts(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least `min_share` of all events, with their events, active hours
    (distinct readable event hours), events per active hour (null without one) and share: the automated
    accounts to keep out of demand reports. Per-account counting is a partial aggregate, so
    the heaviest account never lands on one task as raw rows."""
    timed = times.with_event_seconds(events.select(F.col("user.id").alias("user_id"), "timestamp"))
    per_user = (
        timed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(F.floor(F.col("event_seconds") / 3600)).alias("active_hours"),
        )
    )
    total = events.agg(F.count("*")).scalar()
    return (
        per_user.withColumn("share_of_events", F.col("events") / total)
        .where(F.col("share_of_events") >= min_share)
        .withColumn("events_per_active_hour", F.try_divide("events", "active_hours"))
        .select("user_id", "events", "active_hours", "events_per_active_hour", "share_of_events")
    )


def crawler_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with at least 1% of all landed web events."""
    return crawler_accounts(tables.web_events(spark, tables_dir))


def trade_location_share(events: DataFrame) -> DataFrame:
    """Per (month, trade): each location's searches from '/find/<trade>/<location>' pages and
    its share of that trade's location searches in the month."""
    from tradepulse.operators.trades import trade_location_demand

    demand = trade_location_demand(events)
    total = F.sum("searches").over(Window.partitionBy("month_bucket", "trade"))
    return demand.withColumn("share", F.col("searches") / total)


def trade_location_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location shares of each trade's monthly location searches."""
    return trade_location_share(tables.web_events(spark, tables_dir))
