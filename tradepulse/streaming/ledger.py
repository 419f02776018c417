"""One running row per account, kept current from a topic that every run reads from its start.

A message is known by its partition and offset. Those counted so far are remembered as bitmaps, one
bit for each offset, so a message that is read again counts once, also when an earlier run missed
offsets around it. Totals and bitmaps are stored by batch and merged in steps (see
`streaming.totals`), so reading the ledger opens few folders however many batches have run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.sources import messages
from tradepulse.sources.tables import LATER_TOPIC_MESSAGES, TOPIC_MESSAGES
from tradepulse.streaming.consumers import run_available
from tradepulse.streaming.totals import last_batch, read_totals, totals_sink
from tradepulse.workspace import is_complete, run_folder

SEEN_SCHEMA = "partition int, bucket long, bits binary"
TOTALS_SCHEMA = (
    "user_id string, messages long, first_sent_at timestamp, last_sent_at timestamp, "
    "last struct<sent_at: timestamp, partition: int, offset: long, action: string, url: string>"
)


def _seen(batch: DataFrame) -> DataFrame:
    place = F.col("offset") + 1
    return batch.groupBy("partition", F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )


def _merge_seen(parts: DataFrame) -> DataFrame:
    return parts.groupBy("partition", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def _unseen(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """One copy of each message of the batch that no bitmap holds."""
    place = F.col("offset") + 1
    numbered = batch.dropDuplicates(["partition", "offset"]).withColumns(
        {"bucket": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)}
    )
    byte = F.conv(F.hex(F.expr("substring(bits, CAST(bit DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    known = F.expr("shiftright(byte, CAST(bit % 8 AS INT)) & 1") == 1
    joined = numbered.join(seen, ["partition", "bucket"], "left").withColumn("byte", byte)
    return joined.where(F.col("bits").isNull() | ~known).select(*batch.columns)


def _account_totals(spark: SparkSession, new: DataFrame) -> DataFrame:
    sent = messages.decoded_events(spark, new).where(F.col("user_id").isNotNull())
    return sent.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"),
        F.max(F.struct("sent_at", "partition", "offset", "action", "url")).alias("last"),
    )


def _merge_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id").agg(
        F.sum("messages").alias("messages"), F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"), F.max("last").alias("last"),
    )


def _first_number(spark: SparkSession, folder: str, run: str) -> int:
    """The ledger's number for the first batch of a run, fixed when the run first starts."""
    path = f"{folder}/runs/{run}/first_number"
    if not is_complete(spark, path):
        number = last_batch(spark, f"{folder}/accounts") + 1
        spark.range(number, number + 1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["id"]


def update_ledger(spark: SparkSession, stream: DataFrame, folder: str, run: str) -> None:
    """Count the messages of `stream` that the ledger in `folder` hasn't counted yet.

    Each run has a name and reads the topic from its earliest offset. A run that was stopped goes on
    where it was when it is called again by its name; finish it before starting another. Where
    two runs hold different content for one offset, the first counts.
    """
    first = _first_number(spark, folder, run)
    store_seen = totals_sink(f"{folder}/seen", _seen, _merge_seen)

    def count_new(batch: DataFrame, batch_id: int) -> None:
        number = first + batch_id
        store_seen(batch, number)
        seen = read_totals(spark, f"{folder}/seen", SEEN_SCHEMA, _merge_seen, before=number)
        new = _unseen(batch, seen)
        totals_sink(f"{folder}/accounts", lambda rows: _account_totals(spark, rows), _merge_totals)(new, number)

    topic = stream.where(F.col("topic") == messages.EVENTS_TOPIC)
    run_available(topic.writeStream.foreachBatch(count_new), f"{folder}/runs/{run}/ckpt")


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account: its messages, when the first and last were sent, and the action and
    URL of the last. Of messages sent at one time, the last has the highest partition and offset."""
    totals = read_totals(spark, f"{folder}/accounts", TOTALS_SCHEMA, _merge_totals)
    return totals.select(
        "user_id", "messages", "first_sent_at", "last_sent_at", F.col("last.action").alias("last_action"), F.col("last.url").alias("last_url")
    )


def stream_account_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account ledger after two runs over the kept message log, the second on a later copy."""
    folder = run_folder(spark, "account_ledger")
    for run, table in (("first", TOPIC_MESSAGES), ("second", LATER_TOPIC_MESSAGES)):
        update_ledger(spark, messages.message_log_stream(spark, tables_dir, table=table), folder, run)
    return read_ledger(spark, folder)
