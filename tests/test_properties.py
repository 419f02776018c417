"""Laws of the reports, and JSON-based queries checked against plain-Python brute force."""

from __future__ import annotations

import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradepulse.operators import activity, cleansing, trades
from tradepulse.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_row_count_laws(spark, data_dir):
    events = tables.web_events(spark, f"{data_dir}/odd")
    n = events.count()
    cleansed = cleansing.cleanse(events)
    assert cleansed.count() == n and activity.event_detail(cleansed).count() == n
    hourly = activity.hourly_activity(cleansed)
    assert hourly.agg(F.sum("activity_count")).first()[0] == events.where("event_id IS NOT NULL").count()
    assert cleansed.where(~F.col("cleansed_url").endswith(F.col("url"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    events = tables.web_events(spark, f"{data_dir}/odd")
    one = cleansing.cleanse(events.repartition(1))
    many = cleansing.cleanse(events.repartition(7, "source_file"))
    assert _rows(activity.hourly_activity(one)) == _rows(activity.hourly_activity(many))
    assert _rows(trades.monthly_top_trade(one)) == _rows(trades.monthly_top_trade(many))


def test_grouped_frequency_equals_window_count(spark, data_dir):
    cleansed = cleansing.cleanse(tables.web_events(spark, f"{data_dir}/odd"))
    searches = trades.search_events(cleansed)
    windowed = searches.select(
        "event_id", "user_id", "month_bucket", "trade",
        F.count("user_id").over(Window.partitionBy("month_bucket", "trade")).alias("search_frequency"),
    )
    assert _rows(trades.search_events_with_frequency(cleansed)) == _rows(windowed)


def _py_json(text):
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        return False, None


def _text(obj, key):
    v = obj.get(key) if isinstance(obj, dict) else None
    return v if isinstance(v, str) else None


def _py_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"
