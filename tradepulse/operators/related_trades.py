"""Trades that the same accounts search for, as a basis for suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.functions.accounts import named_account
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.trades import search_events
from tradepulse.sources import tables
from tradepulse.workspace import checkpointed

# Trades of one account that one task pairs with all others of that account.
PIECE_TRADES = 500


def related_trades(cleansed: DataFrame, piece_trades: int = PIECE_TRADES) -> DataFrame:
    """Pairs of trades that at least one account searched for, with how strongly they go together.

    Returns trade and other_trade (the larger text), the accounts of each, those of both, and
    lift: how many times more accounts share both than if searches were independent. Repeated
    searches count once. An account with very many trades, such as a crawler, has them dealt into
    pieces, and each task pairs one piece with the whole, so no task forms all its pairs.
    """
    searched = search_events(cleansed).select(named_account("user_id").alias("account"), "trade")
    wanted = checkpointed(searched.where("account IS NOT NULL AND trade != ''").distinct())
    accounts = wanted.groupBy("account").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several = wanted.join(accounts, "account").withColumn("pieces", F.ceil(F.col("n") / piece_trades))
    one = several.select("account", "trade", F.pmod(F.xxhash64("trade"), F.col("pieces")).alias("piece"))
    whole = several.select("account", F.col("trade").alias("other_trade"), F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
    pairs = one.join(whole, ["account", "piece"]).where("trade < other_trade").groupBy("trade", "other_trade").agg(F.count(F.lit(1)).alias("both_accounts"))

    totals = wanted.groupBy("trade").agg(F.count(F.lit(1)).alias("trade_accounts"))
    others = totals.toDF("other_trade", "other_accounts")
    everyone = wanted.agg(F.count_distinct("account")).scalar()
    lift = F.col("both_accounts") * everyone / (F.col("trade_accounts") * F.col("other_accounts"))
    return pairs.join(totals, "trade").join(others, "other_trade").select(
        "trade", "other_trade", "trade_accounts", "other_accounts", "both_accounts", lift.alias("lift")
    )


def related_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Related trades over every landed web event."""
    return related_trades(cleanse(tables.web_events(spark, tables_dir)))
