"""Corpus preparation from raw documents to a training mix, one stored table for each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.corpus import documents, stored
from tradepulse.llm.decontamination import benchmark, find_leaks
from tradepulse.llm.languages import UNKNOWN, held_out, identify_languages
from tradepulse.llm.line_dedup import drop_repeated_passages
from tradepulse.llm.mixing import mix_sources
from tradepulse.llm.near_dups import near_duplicates


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` stored with a unique number for each row, `row`: a doc_id may be null or repeated."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "corpus-pipeline")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a letter to tell a language by."""
    labelled = documents(spark, sf_dir).where(~held_out())
    return identify_languages(docs, labelled).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document holds, and documents of which nothing is left."""
    return drop_repeated_passages(docs).where((F.trim("text") != "") | (F.col("removed_chunks") == 0)).select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of each near-duplicate group, one with the smallest doc_id; null comes last."""
    rows = numbered(docs)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row").alias("doc_id")
    gone = near_duplicates(rows.select(name, "text")).where("doc_id.row != component_id.row").select("doc_id.row")
    return rows.join(gone, "row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return find_leaks(docs, benchmark(spark, sf_dir)).where(F.size("leaks") == 0).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many copies of each document the training mix takes, with the documents taken."""
    rows = numbered(docs)
    copies = mix_sources(rows, keep=("row",)).where("copies > 0").select("row", "copies", "taken", "target")
    return rows.join(copies, "row").drop("row")


STAGES = [
    ("language identification", keep_known_languages),
    ("repeated passages", drop_passages),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_weight),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the training mix."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs
