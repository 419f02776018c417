"""Exact duplicates by content sort: equal texts become neighbours and are compared in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.llm.corpus import BLANKS, documents, stored

HEAD_CHARS = 24
RUNS = 64


def exact_duplicates(docs: DataFrame, runs: int = RUNS) -> DataFrame:
    """Which documents hold the same text once all white space is deleted, and which one stays.

    Normalised texts are range-partitioned and sorted, so equal ones are neighbours; each is
    compared in full with the one before it. The sampled splitters are a text's first
    characters and its hash, which keeps them small however long the texts are. A text's
    copies are dealt into up to `runs` runs by doc_id, so one text that fills a third of the
    corpus is sorted by many tasks; only one short row for each run is then merged, by SHA-256.

    Of equal texts the row with the most code points in the original stays, then the smallest
    doc_id; a null doc_id loses every tie. Null text counts as empty, and all empty texts are
    equal. Of rows repeated with the same doc_id one stays. Other columns are ignored.

    Returns doc_id, keep_id, group_size, kept, text_sha256: one row per input row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    content = docs.select("doc_id", F.char_length(text).alias("length"), F.regexp_replace(text, BLANKS, "").alias("norm"))
    keyed = content.select(
        "*",
        F.substring("norm", 1, HEAD_CHARS).alias("head"),
        F.xxhash64("norm").alias("hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"),
    )
    ordered = Window.partitionBy("head", "hash", "run", "norm").orderBy(F.desc("length"), F.asc_nulls_last("doc_id"))
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = keyed.repartitionByRange("head", "hash", "run").select(
        "doc_id",
        "length",
        F.sha2("norm", 256).alias("text_sha256"),
        F.row_number().over(ordered).alias("place"),
        F.count(F.lit(1)).over(whole).alias("run_size"),
    )
    rows = stored(compared, "exact-dedup")
    best = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("keep_id"))
    groups = (
        rows.where("place = 1")
        .groupBy("text_sha256")
        .agg(F.min(best).alias("best"), F.sum("run_size").alias("group_size"))
    )
    stays = (F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("best.keep_id"))
    return rows.join(groups, "text_sha256").select(
        "doc_id", F.col("best.keep_id").alias("keep_id"), "group_size", stays.alias("kept"), "text_sha256"
    )


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return exact_duplicates(documents(spark, tables_dir))
