"""Trade search reports: which trades (service categories) people search for, and when.

A search event is an event whose cleansed URL contains '/find/' (case-sensitive). Its trade
is url_level3 — always the second path segment, wherever the marker matched — and its month
the event month. A trade's search_frequency counts search events that carry a user id:
events, not distinct users.

Every ranking here first aggregates to one row per (month, trade) — a partial aggregate on
each task, then one shuffle of the partials — and only then ranks. Ranking raw events with a
window would send every search event of a popular trade to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.functions import times, urls
from tradepulse.operators.cleansing import cleanse
from tradepulse.sources import tables
from tradepulse.workspace import checkpointed

TOP_TRADE_COLUMNS = ["month_bucket", "trade", "search_frequency"]


def search_events(cleansed: DataFrame, marker: str = urls.SEARCH_MARKER, keep: tuple[str, ...] = ()) -> DataFrame:
    """Search event rows: event_id, user_id, site, month_bucket, trade and the raw timestamp,
    plus the columns named in `keep`."""
    return search_columns(cleansed.where(F.col("cleansed_url").contains(marker)), keep)


def search_columns(found: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns of `search_events` for events already known to be searches."""
    return found.select(
        *keep,
        "event_id",
        F.col("user.id").alias("user_id"),
        F.col("user.session_id").alias("session_id"),
        "url_level1",
        times.month_bucket(F.col("timestamp")).alias("month_bucket"),
        F.col("url_level3").alias("trade"),
        "timestamp",
    )


def trade_month_frequency(searches: DataFrame) -> DataFrame:
    """One row per (month_bucket, trade), nulls as values: search_frequency."""
    return searches.groupBy("month_bucket", "trade").agg(F.count("user_id").alias("search_frequency"))


def _rank_order() -> list[Column]:
    return [F.col("search_frequency").desc(), F.col("trade").asc_nulls_last()]


def _rank_window(partition: list[str]) -> Window:
    return Window.partitionBy(*partition).orderBy(*_rank_order())


def trade_month_counts(cleansed: DataFrame) -> DataFrame:
    """Every (month, trade) with its search frequency and rank within the month.

    Trades are URL text, so a month can hold more of them than one task should sort. The rows
    are dealt by range in rank order and stored; a row's rank is its place in its range plus
    the number of its month's rows in earlier ranges.
    """
    freq = trade_month_frequency(search_events(cleansed))
    dealt = freq.repartitionByRange(F.col("month_bucket"), *_rank_order())
    ranges = checkpointed(dealt.withColumn("range_no", F.spark_partition_id()))
    earlier = Window.partitionBy("month_bucket").orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("month_bucket", "range_no").agg(F.count("*").alias("size"))
    before = sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0))).alias("b")
    placed = ranges.withColumn("place", F.row_number().over(_rank_window(["month_bucket", "range_no"]))).alias("r")
    same_range = F.col("r.month_bucket").eqNullSafe(F.col("b.month_bucket")) & (F.col("r.range_no") == F.col("b.range_no"))
    return placed.join(before, same_range).select(
        "r.month_bucket", "r.trade", "r.search_frequency", (F.col("place") + F.col("before")).cast("int").alias("search_rank")
    )


def trade_month_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked trade search counts per month over every landed web event."""
    return trade_month_counts(cleanse(tables.web_events(spark, tables_dir)))


def monthly_top_trade(cleansed: DataFrame) -> DataFrame:
    """One row per month with a search event: the most-searched trade and its count.

    Ties go to the smallest trade by code point, a null trade last. The filter on the row
    number is planned as a per-month group limit before and after the shuffle. Rows come
    ordered by month, null month first; the sort only sees one row per month.
    """
    return top_trades(search_events(cleansed))


def top_trades(searches: DataFrame) -> DataFrame:
    """`monthly_top_trade` of search event rows."""
    ranked = trade_month_frequency(searches).withColumn("search_rank", F.row_number().over(_rank_window(["month_bucket"])))
    return ranked.where(F.col("search_rank") == 1).select(*TOP_TRADE_COLUMNS).orderBy("month_bucket")


def monthly_top_trade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly top trade over every landed web event."""
    return monthly_top_trade(cleanse(tables.web_events(spark, tables_dir)))


def search_events_with_frequency(cleansed: DataFrame) -> DataFrame:
    """Every search event with the search frequency of its (month, trade).

    The frequency is aggregated per (month, trade) and joined back, instead of a window
    count over raw events that would send a popular trade's events to one task. No
    broadcast is forced: adaptive execution measures the aggregate at run time and
    broadcasts it when it is small, and otherwise keeps a shuffle join whose skewed
    partitions it splits. The join matches null keys to null keys.
    """
    searches = search_events(cleansed).alias("s")
    freq = trade_month_frequency(searches).alias("f")
    keys = F.col("s.month_bucket").eqNullSafe(F.col("f.month_bucket")) & F.col("s.trade").eqNullSafe(F.col("f.trade"))
    return searches.join(freq, keys, "left").select(
        "s.event_id", "s.user_id", "s.month_bucket", "s.trade", "f.search_frequency"
    )


def search_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search events with their (month, trade) frequency over every landed web event."""
    return search_events_with_frequency(cleanse(tables.web_events(spark, tables_dir)))


def trade_search_share(cleansed: DataFrame) -> DataFrame:
    """Per (month, trade): search rows and their share of the month's search rows. The totals,
    one row per month, are joined back, so no task gathers all trades of a month."""
    counts = search_events(cleansed).groupBy("month_bucket", "trade").agg(F.count("*").alias("searches")).alias("c")
    totals = counts.groupBy("month_bucket").agg(F.sum("searches").alias("month_total")).alias("t")
    return counts.join(totals, F.col("c.month_bucket").eqNullSafe(F.col("t.month_bucket"))).select(
        "c.month_bucket", "c.trade", "c.searches", (F.col("c.searches") / F.col("t.month_total")).alias("share")
    )


def trade_search_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trade search shares over every landed web event."""
    return trade_search_share(cleanse(tables.web_events(spark, tables_dir)))


def trade_search_trend(cleansed: DataFrame) -> DataFrame:
    """Per (trade, month): search frequency, the previous calendar month's and the change.

    The previous month is found by key (month - 1), not by the preceding row, so a gap month
    gives null rather than an older value.
    """
    freq = trade_month_frequency(
        search_events(cleansed).where(F.col("trade").isNotNull() & F.col("month_bucket").isNotNull())
    )
    month_start = F.to_date(F.concat(F.col("month_bucket"), F.lit("01")), "yyyyMMdd")
    cur = freq.withColumn("prev_month", F.date_format(F.add_months(month_start, -1), "yyyyMM"))
    prev = freq.select(
        F.col("trade").alias("p_trade"), F.col("month_bucket").alias("p_month"),
        F.col("search_frequency").alias("prev_frequency"),
    )
    joined = cur.join(prev, (cur["trade"] == prev["p_trade"]) & (cur["prev_month"] == prev["p_month"]), "left")
    return joined.select(
        "trade", "month_bucket", "search_frequency", "prev_frequency",
        (F.col("search_frequency") - F.col("prev_frequency")).alias("change"),
    )


def trade_search_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month trade search trend over every landed web event."""
    return trade_search_trend(cleanse(tables.web_events(spark, tables_dir)))


def top_trades_per_site(cleansed: DataFrame, k: int = 3) -> DataFrame:
    """The k most-searched trades per (month, site), null site a value."""
    searches = search_events(cleansed).where(F.col("trade").isNotNull() & F.col("month_bucket").isNotNull())
    freq = searches.groupBy("month_bucket", "url_level1", "trade").agg(F.count("user_id").alias("search_frequency"))
    ranked = freq.withColumn("trade_rank", F.row_number().over(_rank_window(["month_bucket", "url_level1"])))
    return ranked.where(F.col("trade_rank") <= k).select(
        "month_bucket", "url_level1", "trade_rank", "trade", "search_frequency"
    )


def top_trades_per_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three trades per site and month over every landed web event."""
    return top_trades_per_site(cleanse(tables.web_events(spark, tables_dir)))


def trade_location_demand(events: DataFrame) -> DataFrame:
    """Monthly searches per (trade, location) from '/find/<trade>/<location>' pages."""
    pieces = urls.url_pieces(urls.cleansed_url(F.col("url")))
    located = events.select(
        times.month_bucket(F.col("timestamp")).alias("month_bucket"),
        F.get(pieces, 3).alias("section"),
        F.get(pieces, 4).alias("trade"),
        F.get(pieces, 5).alias("location"),
    ).where(
        (F.col("section") == "find") & (F.col("location") != "") & F.col("month_bucket").isNotNull()
    )
    return located.groupBy("month_bucket", "trade", "location").agg(F.count("*").alias("searches"))


def trade_location_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade and location search demand over every landed web event."""
    return trade_location_demand(tables.web_events(spark, tables_dir))


def approx_monthly_trade_users(cleansed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (month, trade): exact search rows and a sketch estimate of distinct users."""
    from tradepulse.operators.activity import approx_distinct

    return search_events(cleansed).groupBy("month_bucket", "trade").agg(
        F.count("*").alias("searches"),
        approx_distinct("user_id", lg_config_k).alias("approx_users"),
    )


def approx_monthly_trade_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct searchers per trade and month over every landed web event."""
    return approx_monthly_trade_users(cleanse(tables.web_events(spark, tables_dir)))


def approx_top_search_trades(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The k most-searched trades over all time, from one pass over the events.

    Counting per trade is a partial aggregate on every task followed by one small shuffle
    of (trade, count) pairs, so the counts are exact and well inside the allowed error; the
    ranking then reads only the distinct trades.
    """
    counts = (
        search_events(cleansed).where(F.col("trade").isNotNull())
        .groupBy("trade").agg(F.count("*").alias("approx_searches"))
    )
    order = [F.col("approx_searches").desc(), F.col("trade").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("trade_rank"), "trade", "approx_searches")


def approx_top_search_trades_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten searched trades over every landed web event."""
    return approx_top_search_trades(cleanse(tables.web_events(spark, tables_dir)))
