"""Next-month search demand per trade from the monthly search history.

Each trade's monthly search frequency is fitted with an ordinary least-squares line over
its months from its first search month to the latest month in the data, counting months
without searches as 0, and the line is extended one month. Months without searches never
become rows: their zeros enter the fit only through closed-form sums over the month range,
so the whole fit is one grouped aggregate per trade.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.trades import search_events, trade_month_frequency
from tradepulse.sources import tables


def _month_index(month: Column) -> Column:
    return F.substring(month, 1, 4).cast("long") * 12 + F.substring(month, 5, 2).cast("long") - 1


def _index_month(index: Column) -> Column:
    year = F.floor(index / 12).cast("int")
    month = (index % 12 + 1).cast("int")
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"))


def forecast_next_month(history: DataFrame) -> DataFrame:
    """trade, forecast_month, forecast_frequency (rounded, at least 0), months_observed and
    last_frequency (the latest month's count, 0 when the trade had no searches then)."""
    h = history.where(F.col("trade").isNotNull() & F.col("month_bucket").isNotNull()).withColumn(
        "x", _month_index(F.col("month_bucket"))
    ).withColumn("y", F.col("search_frequency"))
    last_month = h.agg(F.max("x")).scalar()
    per_trade = h.groupBy("trade").agg(
        F.min("x").alias("first_x"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max(F.struct("x", "y")).alias("latest"),
    ).withColumn("last_x", last_month)
    # Every sum is an integer, so the fitted value is the exact fraction P / Q, rounded half
    # up by integer division; 38-digit decimals keep the products exact at any volume.
    exact = T.DecimalType(38, 0)
    a, b = F.col("first_x").cast(exact), F.col("last_x").cast(exact)
    sy, sxy = F.col("sy").cast(exact), F.col("sxy").cast(exact)
    n = b - a + 1
    sx = F.expr("((first_x + last_x) * (last_x - first_x + 1)) div 2").cast(exact)
    sxx = ((b * (b + 1) * (2 * b + 1) - (a - 1) * a * (2 * a - 1)) / 6).cast(exact)
    numer = n * sxy - sx * sy
    denom = n * sxx - sx * sx
    target = b + 1
    fitted = per_trade.select(
        "*",
        (sy * denom - numer * sx + numer * target * n).alias("p"),
        (n * denom).alias("q"), n.alias("n"), sy.alias("sy_exact"),
    )
    half_up = F.when(
        F.col("q") == 0, F.expr("(2 * sy_exact + n) div (2 * n)")
    ).otherwise(F.expr("(2 * p + q) div (2 * q)"))
    forecast = F.greatest(half_up, F.lit(0)).cast("bigint")
    last_frequency = F.when(F.col("latest.x") == F.col("last_x"), F.col("latest.y")).otherwise(0).cast("bigint")
    return fitted.select(
        "trade",
        _index_month(F.col("last_x") + 1).alias("forecast_month"),
        forecast.alias("forecast_frequency"),
        F.col("n").cast("bigint").alias("months_observed"),
        last_frequency.alias("last_frequency"),
    )


def trade_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's search frequency per trade from all landed web events."""
    history = trade_month_frequency(search_events(cleanse(tables.web_events(spark, tables_dir))))
    return forecast_next_month(history)
