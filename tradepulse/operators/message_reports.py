"""Reports over the landed message log: offset audit and send delay per event hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions import times
from tradepulse.sources import messages

# Send delay after which a message counts as late.
LATE_MESSAGE_SECONDS = 600


def offset_audit(log: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, message count, missing offsets and send-time range."""
    return (
        log.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count("*").alias("messages"),
            F.min("timestamp").alias("first_sent_at"),
            F.max("timestamp").alias("last_sent_at"),
        )
        .withColumn("missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))
        .select("topic", "partition", "first_offset", "last_offset", "messages", "missing_offsets",
                "first_sent_at", "last_sent_at")
    )


def stream_offset_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset audit of the landed message log."""
    return offset_audit(messages.message_log(spark, tables_dir))


def late_messages(events: DataFrame) -> DataFrame:
    """Per event hour: decoded messages, late ones (sent more than 10 minutes after the
    event time) and the largest delay in whole seconds, rounded down."""
    timed = times.with_event_seconds(events.select("timestamp", "sent_at")).select(
        times.bucket_from_seconds("event_seconds", "timestamp", "hour").alias("hour_bucket"),
        (F.unix_micros("sent_at") - F.col("event_seconds") * 1_000_000).alias("delay_micros"),
    ).where(F.col("hour_bucket").isNotNull())
    return timed.groupBy("hour_bucket").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("delay_micros") > LATE_MESSAGE_SECONDS * 1_000_000).alias("late_messages"),
        F.floor(F.max("delay_micros") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )


def late_message_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send delay report of the web-event messages."""
    return late_messages(messages.decoded_events(spark, messages.message_log(spark, tables_dir)))
