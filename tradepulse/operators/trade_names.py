"""One clean name for the spelling variants of a trade in search URLs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions.jsonvalues import utf8_text
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.trades import search_events
from tradepulse.sources import tables

# A run of percent escapes, or text without any.
_ESCAPES = "(?:%[0-9A-Fa-f]{2})++"
_PIECES = f"{_ESCAPES}|[^%]++|%"


def percent_decoded(text: Column) -> Column:
    """`text` with each unbroken run of percent escapes replaced by the UTF-8 text that its bytes
    spell. A run that isn't valid UTF-8 stays as it is; decoded text isn't decoded again."""

    def decoded(piece: Column) -> Column:
        spelt = utf8_text(F.unhex(F.replace(piece, F.lit("%"), F.lit(""))))
        return F.when(piece.rlike(f"^{_ESCAPES}"), F.coalesce(spelt, piece)).otherwise(piece)

    pieces = F.transform(F.regexp_extract_all(text, F.lit(_PIECES), F.lit(0)), decoded)
    return F.when(text.contains("%"), F.array_join(pieces, "")).otherwise(text)


def clean_trade_name(trade: Column) -> Column:
    """A trade's name without query and fragment, decoded, in lower case, without outer spaces."""
    return F.trim(F.lower(percent_decoded(F.get(F.split(trade, "[?#]", 2), 0))))


def trade_name_map(cleansed: DataFrame) -> DataFrame:
    """One row per trade text: its clean name, its searches, and those of all texts with that name.

    Searches are counted by text first, so names are cleaned once for each text, not for each event.
    """
    counts = search_events(cleansed).where(F.col("trade").isNotNull()).groupBy("trade").agg(F.count(F.lit(1)).alias("searches"))
    named = counts.select("trade", clean_trade_name(F.col("trade")).alias("clean_trade"), "searches")
    totals = named.groupBy("clean_trade").agg(F.sum("searches").alias("clean_searches"))
    return named.join(totals, "clean_trade").select("trade", "clean_trade", "searches", "clean_searches")


def trade_name_map_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean names of all trades searched for in the landed web events."""
    return trade_name_map(cleanse(tables.web_events(spark, tables_dir)))
