"""Account and visit reports: heavy users, activity spans, sessions, retention, funnels.

One crawler account can hold a large share of all events, so no report here sends one
account's raw events to a single task. Per-account work first collapses rows to small
keyed aggregates (per account and day, month or half-hour), which partial aggregation builds
on every task before the shuffle; ordered logic then runs over those few rows per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.functions import times, urls
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.trades import search_events
from tradepulse.sources import tables

# Inactivity gap that ends a visit when sessions are rebuilt from event times.
SESSION_GAP_SECONDS = 1800


def _timed(events: DataFrame) -> DataFrame:
    """user_id, session_id, action, url and the parsed event time (epoch seconds, date, month)."""
    ts = F.col("timestamp")
    return events.select(
        F.col("user.id").alias("user_id"),
        F.col("user.session_id").alias("session_id"),
        "action",
        "url",
        times.epoch_seconds(ts).alias("t"),
        times.event_date(ts).alias("event_date"),
        times.month_bucket(ts).alias("month_bucket"),
    )


def heaviest_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the most events, ties by user_id.

    Counting is a partial aggregate; the top k is taken per task and merged
    (TakeOrderedAndProject), so the ranking never sorts all accounts.
    """
    counts = (
        events.select(F.col("user.id").alias("user_id")).where(F.col("user_id").isNotNull())
        .groupBy("user_id").agg(F.count("*").alias("events"))
    )
    top = counts.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("user_id").asc()))
    return top.select(rank.alias("user_rank"), "user_id", "events")


def heaviest_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten heaviest accounts over every landed web event."""
    return heaviest_users(tables.web_events(spark, tables_dir))


def user_activity_span(events: DataFrame) -> DataFrame:
    """Per account: events, first and last readable event time, distinct active days."""
    return (
        _timed(events).where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("events"),
            F.timestamp_seconds(F.min("t")).alias("first_event_time"),
            F.timestamp_seconds(F.max("t")).alias("last_event_time"),
            F.count_distinct("event_date").alias("active_days"),
        )
    )


def user_activity_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity span of every account."""
    return user_activity_span(tables.web_events(spark, tables_dir))


def session_summary(events: DataFrame, marker: str = urls.SEARCH_MARKER) -> DataFrame:
    """Per logged session id: user, events, first/last time, duration, distinct URLs and
    whether the visit searched for a trade or made a claim."""
    timed = _timed(events).where(F.col("session_id").isNotNull())
    searched = urls.cleansed_url(F.col("url")).contains(marker)
    return (
        timed.groupBy("session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count("*").alias("events"),
            F.min("t").alias("t0"),
            F.max("t").alias("t1"),
            F.count_distinct("url").alias("distinct_urls"),
            F.coalesce(F.bool_or(searched), F.lit(False)).alias("searched"),
            F.coalesce(F.bool_or(F.col("action") == "claim"), F.lit(False)).alias("claimed"),
        )
        .select(
            "session_id", "user_id", "events",
            F.timestamp_seconds("t0").alias("first_event_time"),
            F.timestamp_seconds("t1").alias("last_event_time"),
            (F.col("t1") - F.col("t0")).alias("duration_seconds"),
            "distinct_urls", "searched", "claimed",
        )
    )


def session_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of every logged visit."""
    return session_summary(tables.web_events(spark, tables_dir))


def sessionize_by_gap(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions rebuilt per account from event times with an inactivity gap.

    Exact and skew-proof: times are first collapsed per (account, gap-sized slot) into
    (min, max, rows) by a partial aggregate. Only a slot's earliest time can start a session
    (every later time in the slot is within the gap of an earlier one), and it does exactly
    when the latest time of the previous non-empty slot is more than the gap before it. The
    ordered window then runs over at most one row per slot per account, however many events
    a crawler account has.
    """
    timed = _timed(events).where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
    slots = (
        timed.select("user_id", "t", F.floor(F.col("t") / gap_seconds).alias("slot"))
        .groupBy("user_id", "slot")
        .agg(F.min("t").alias("t_min"), F.max("t").alias("t_max"), F.count("*").alias("rows"))
    )
    w = Window.partitionBy("user_id").orderBy("slot")
    prev_max = F.lag("t_max").over(w)
    starts = slots.withColumn(
        "starts", F.when(prev_max.isNull() | ((F.col("t_min") - prev_max) > gap_seconds), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "session_no", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return (
        numbered.groupBy("user_id", "session_no")
        .agg(F.min("t_min").alias("s0"), F.max("t_max").alias("s1"), F.sum("rows").alias("events"))
        .select(
            "user_id",
            F.timestamp_seconds("s0").alias("session_start"),
            F.timestamp_seconds("s1").alias("session_end"),
            F.col("events").cast("bigint").alias("events"),
        )
    )


def sessionize_by_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-based sessions of every account."""
    return sessionize_by_gap(tables.web_events(spark, tables_dir))


# Actions that count as a conversion after a trade search.
CONVERSION_ACTIONS = ["claim", "quote_request"]


def search_claim_funnel(cleansed: DataFrame) -> DataFrame:
    """Per trade: visits that searched it, visits that then converted, and the rate.

    A visit converted for a trade when its latest conversion is at or after its first search
    of that trade, so each side reduces to one time per (visit, trade) or per visit before
    they are joined.
    """
    timed = cleansed.where(F.col("user.session_id").isNotNull()).withColumn(
        "t", times.epoch_seconds(F.col("timestamp"))
    ).where(F.col("t").isNotNull())
    first_search = (
        search_events(timed)
        .where(F.col("trade").isNotNull())
        .groupBy("session_id", "trade")
        .agg(F.min(times.epoch_seconds(F.col("timestamp"))).alias("first_search"))
    )
    last_conversion = (
        timed.where(F.col("action").isin(*CONVERSION_ACTIONS))
        .groupBy(F.col("user.session_id").alias("session_id"))
        .agg(F.max("t").alias("last_conversion"))
    )
    joined = first_search.join(last_conversion, "session_id", "left")
    converted = F.coalesce(F.col("last_conversion") >= F.col("first_search"), F.lit(False))
    return (
        joined.groupBy("trade")
        .agg(F.count("*").alias("searching_sessions"), F.count_if(converted).alias("converting_sessions"))
        .withColumn("conversion_rate", F.col("converting_sessions") / F.col("searching_sessions"))
    )


def search_claim_funnel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-to-claim funnel per trade over every landed web event."""
    return search_claim_funnel(cleanse(tables.web_events(spark, tables_dir)))


def monthly_active_users(cleansed: DataFrame) -> DataFrame:
    """Distinct accounts with a readable event per (month, site)."""
    return (
        cleansed.select(
            times.month_bucket(F.col("timestamp")).alias("month_bucket"), "url_level1",
            F.col("user.id").alias("user_id"),
        )
        .where(F.col("month_bucket").isNotNull())
        .groupBy("month_bucket", "url_level1")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


def monthly_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active accounts per site."""
    return monthly_active_users(cleanse(tables.web_events(spark, tables_dir)))


def _month_index(month: Column) -> Column:
    """Months since year 0 of a yyyyMM text, for calendar-month differences."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int")


def user_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the accounts first seen in a month, how many are active k months later.

    Rows are collapsed to distinct (account, month) pairs first; the first month per account
    is a window over those few rows, so the plan has no join.
    """
    user_months = (
        _timed(events).where(F.col("user_id").isNotNull() & F.col("month_bucket").isNotNull())
        .select("user_id", "month_bucket").distinct()
    )
    first = F.min("month_bucket").over(Window.partitionBy("user_id"))
    tagged = user_months.withColumn("cohort_month", first).withColumn(
        "month_offset", (_month_index(F.col("month_bucket")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    active = tagged.groupBy("cohort_month", "month_offset").agg(F.count("*").alias("active_users"))
    size = F.sum(F.when(F.col("month_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size)


def user_retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retention cohorts of every account."""
    return user_retention_cohorts(tables.web_events(spark, tables_dir))


def new_vs_returning_users(events: DataFrame) -> DataFrame:
    """Per event date: active accounts, first-time accounts and returning accounts."""
    user_days = (
        _timed(events).where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .select("user_id", "event_date").distinct()
    )
    first_day = F.min("event_date").over(Window.partitionBy("user_id"))
    tagged = user_days.withColumn("is_new", F.col("event_date") == first_day)
    return (
        tagged.groupBy("event_date")
        .agg(F.count("*").alias("active_users"), F.count_if("is_new").alias("new_users"))
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def new_vs_returning_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily new and returning accounts."""
    return new_vs_returning_users(tables.web_events(spark, tables_dir))
