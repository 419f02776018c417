"""Data-quality reports over landed events: defects per file, duplicates, late arrivals,
client addresses, landing delays and review samples.

The placeholder id '0' and redelivered ids make some event ids very hot, so id-level work
first collapses rows per (file, id) or per id with partial aggregation and never joins raw
rows back on the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.functions import times
from tradepulse.operators.cleansing import cleanse
from tradepulse.sources import tables

# Delay after which a landed row counts as late.
LATE_LANDING_SECONDS = 24 * 3600


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _delay_micros(events: DataFrame) -> DataFrame:
    secs = times.epoch_seconds(F.col("timestamp"))
    return events.select(
        "landed_at",
        utc_date(F.col("landed_at")).alias("landing_date"),
        (F.unix_micros("landed_at") - secs * 1_000_000).alias("delay_micros"),
    )


def data_quality_summary(events: DataFrame) -> DataFrame:
    """Per landing file: rows and the count of each tolerated defect.

    repeated_id_rows needs each id's count over the whole table. Rows are first reduced to
    one row per (file, id) with all defect counts, then an id's total is a window over those
    reduced rows, so a hot id contributes at most one row per file to the id shuffle.
    """
    url = F.col("url")
    flagged = events.select(
        "source_file",
        "event_id",
        F.col("user.id").isNull().alias("null_user"),
        times.event_date(F.col("timestamp")).isNull().alias("bad_time"),
        url.isNull().alias("null_url"),
        (url.isNotNull() & ~url.contains("://")).alias("no_scheme"),
    )
    per_file_id = flagged.groupBy("source_file", "event_id").agg(
        F.count("*").alias("rows"),
        F.count_if("null_user").alias("null_user_id"),
        F.count_if("bad_time").alias("unreadable_time"),
        F.count_if("null_url").alias("null_url"),
        F.count_if("no_scheme").alias("no_scheme_url"),
    )
    id_total = F.sum("rows").over(Window.partitionBy("event_id"))
    repeated = F.when(F.col("event_id").isNotNull() & (id_total > 1), F.col("rows")).otherwise(0)
    return (
        per_file_id.withColumn("repeated", repeated)
        .groupBy("source_file")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum(F.when(F.col("event_id").isNull(), F.col("rows")).otherwise(0)).alias("null_event_id"),
            F.sum("null_user_id").alias("null_user_id"),
            F.sum("unreadable_time").alias("unreadable_time"),
            F.sum("null_url").alias("null_url"),
            F.sum("no_scheme_url").alias("no_scheme_url"),
            F.sum("repeated").alias("repeated_id_rows"),
        )
        .select(
            "source_file",
            *[F.col(c).cast("bigint").alias(c) for c in (
                "rows", "null_event_id", "null_user_id", "unreadable_time", "null_url",
                "no_scheme_url", "repeated_id_rows",
            )],
        )
    )


def data_quality_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts per landing file."""
    return data_quality_summary(tables.web_events(spark, tables_dir))


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids held by more than one row: copies, differing versions, files, landing span."""
    version = F.struct(
        F.col("user.session_id"), F.col("user.id"), F.col("user.ip"),
        F.col("action"), F.col("url"), F.col("timestamp"),
    )
    return (
        events.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("source_file").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") > 1)
    )


def duplicate_event_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate event id report."""
    return duplicate_event_report(tables.web_events(spark, tables_dir))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Per UTC landing date: rows, rows without a readable time, late rows and worst delay."""
    d = _delay_micros(events)
    return d.groupBy("landing_date").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("delay_micros").isNull()).alias("unreadable_rows"),
        F.count_if(F.col("delay_micros") > LATE_LANDING_SECONDS * 1_000_000).alias("late_rows"),
        F.floor(F.max("delay_micros") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrival report per landing day."""
    return late_arrival_report(tables.web_events(spark, tables_dir))


def approx_landing_delay_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per landing date: timed rows and approximate p50, p90 and p99 of the landing delay.

    percentile_approx keeps a fixed-size sketch per group (rank error 1/accuracy), merged
    across tasks, so no group's delays are ever sorted in one place.
    """
    d = _delay_micros(events).where(F.col("delay_micros").isNotNull())
    q = F.percentile_approx(F.col("delay_micros") / F.lit(1_000_000.0), [0.5, 0.9, 0.99], accuracy)
    return (
        d.groupBy("landing_date")
        .agg(F.count("*").alias("timed_rows"), q.alias("q"))
        .select("landing_date", "timed_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_landing_delay_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing delay quantiles per landing day."""
    return approx_landing_delay_quantiles(tables.web_events(spark, tables_dir))


# Address kinds: dotted quad with parts up to 255; hex digits and colons up to 39 characters.
_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})\z"
_IPV6 = r"^[0-9A-Fa-f:]*:[0-9A-Fa-f:]*\z"


def ip_kind(ip: Column) -> Column:
    """'ipv4', 'ipv6' or 'invalid' for a client address text."""
    parts_ok = F.lit(True)
    for i in range(1, 5):
        parts_ok = parts_ok & (F.regexp_extract(ip, _IPV4, i).cast("int") <= 255)
    return (
        F.when(ip.rlike(_IPV4) & parts_ok, F.lit("ipv4"))
        .when(ip.rlike(_IPV6) & (F.length(ip) <= 39), F.lit("ipv6"))
        .otherwise(F.lit("invalid"))
    )


def ip_activity_report(events: DataFrame) -> DataFrame:
    """Per (client address, event date): events, distinct users and the address kind."""
    return (
        events.where(F.col("user.ip").isNotNull())
        .select(
            F.col("user.ip").alias("ip"),
            times.event_date(F.col("timestamp")).alias("event_date"),
            F.col("user.id").alias("user_id"),
        )
        .groupBy("ip", "event_date")
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
        .withColumn("ip_kind", ip_kind(F.col("ip")))
    )


def ip_activity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity per client address."""
    return ip_activity_report(tables.web_events(spark, tables_dir))


def stratified_event_sample(cleansed: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Each event kept independently with probability `fraction`, flattened with its site.

    An independent (Bernoulli) draw per row samples every site at the same rate without
    knowing the sites in advance; it is map-only and needs no shuffle.
    """
    flat = cleansed.select(
        "event_id", F.col("user.id").alias("user_id"), "action", "url", "timestamp", "landed_at", "url_level1",
    )
    return flat.sample(withReplacement=False, fraction=fraction, seed=seed)


def stratified_event_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-percent sample of landed web events, within every site."""
    return stratified_event_sample(cleanse(tables.web_events(spark, tables_dir)))
