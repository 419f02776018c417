"""URL, event-time, JSON and ranking rules on small rows built here, odd rows included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tradepulse.functions import times, urls
from tradepulse.functions.jsonvalues import enable_last_duplicate_key_wins, json_type, with_json_value
from tradepulse.operators import activity, cleansing, trades
from tradepulse.sources.tables import EVENT_SCHEMA

URL_CASES = [
    ("https://www.example.com.au/find/roofers/north", "www.example.com.au", "example.com", "find", "roofers", True),
    ("www.example.com/articles", "www.example.com", "example.com", "articles", None, False),
    ("http://example.org/find/tilers", "example.org", None, "find", "tilers", True),
    ("example.com.au/a", "example.com.au", "com.au", "a", None, False),
    ("https://www.example.com", "www.example.com", "example.com", None, None, False),
    ("https://www.example.com/", "www.example.com", "example.com", "", None, False),
    ("www.example.com/find/", "www.example.com", "example.com", "find", "", True),
    ("www.example.com/find", "www.example.com", "example.com", "find", None, False),
    ("www.example.com/help/find/faq", "www.example.com", "example.com", "help", "find", True),
    ("www.example.com:8080/find/tilers?x=1#t", "www.example.com:8080", "example.com:8080", "find", "tilers?x=1#t", True),
    ("www.example.com/FIND/Tilers", "www.example.com", "example.com", "FIND", "Tilers", False),
    ("www.example.com/go?to=http://a.b.c/d", "", None, "a.b.c", "d", False),
    ("", "", None, None, None, False),
    (None, None, None, None, None, False),
]


def test_url_levels(spark):
    df = spark.createDataFrame([(c[0],) for c in URL_CASES], "url string")
    cols = urls.url_level_columns(F.col("url"))
    got = df.select(
        "url", cols["host"], cols["url_level1"], cols["url_level2"], cols["url_level3"],
        urls.is_search(cols["cleansed_url"]),
    ).collect()
    assert sorted(map(tuple, got), key=str) == sorted(URL_CASES, key=str)


TIME_CASES = [
    ("13/03/2024 09:05:00", 1710320700, "2024031309", "202403"),
    ("29/02/2024 23:59:59", 1709251199, "2024022923", "202402"),
    ("1/3/2024 9:05:00", None, None, None),
    ("13/03/2024 09:05:00 ", None, None, None),
    ("31/02/2024 00:00:00", None, None, None),
    ("13/03/2024 24:00:00", None, None, None),
    ("2024-03-13T09:05:00", None, None, None),
    ("1710320700000", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_time_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in TIME_CASES], "ts string")
        got = df.select(
            "ts", times.epoch_seconds("ts"), times.hour_bucket("ts"), times.month_bucket("ts")
        ).collect()
        assert sorted(map(tuple, got), key=str) == sorted(TIME_CASES, key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


# Lines made up for the test: valid, malformed, non-finite numbers, repeated keys, junk.
JSON_LINES = [
    '{"event_id":"1","user":{"id":"7"}}', "{}", '{"extra":1}', '{"timestamp":"not-a-time"}',
    '{"user":{"id":7}}', '{"url":null}', '{"user":"7"}', '{"event_id":1,"action":true}',
    "[1]", "null", '{"url":', "{} junk", "", "   ", '{"a":1}}', '{"a":1}]', '[1,0],0]', '{"a":NaN}',
    '{"a":-Infinity, "b":"NaN x"}', '{"a":-NaN}', '{"a":1,"a":"x"}', '{"event_id":"1","event_id":2}',
    '  {"url":"x"}  ', '{"s":"caf\\u00e9 \\"q\\""}', '{"a":[1,{"b":2}]}', '{"a":Infinityx}', '"text"',
    '{"a":1} {"b":2}', '{"a":01}', "{'a':1}",
]


def _py_is_json(line: str) -> bool:
    try:
        json.loads(line)
        return True
    except ValueError:
        return False


def test_strict_json_matches_python(spark):
    enable_last_duplicate_key_wins(spark)
    df = spark.createDataFrame([(x,) for x in JSON_LINES], "line string")
    got = {r["line"]: r["is_json"] for r in with_json_value(df, "line").select(
        "line", F.col("_value").isNotNull().alias("is_json")).collect()}
    assert got == {x: _py_is_json(x) for x in JSON_LINES}


def test_repeated_key_keeps_last_value(spark):
    enable_last_duplicate_key_wins(spark)
    df = spark.createDataFrame([('{"event_id":"1","event_id":2}',)], "line string")
    t = with_json_value(df, "line").select(json_type(F.try_variant_get("_value", "$.event_id", "variant")))
    assert t.first()[0] == "number"


# A contract document made up for the test, with annotations that must be ignored.
CONTRACT = json.dumps({
    "$id": "x", "type": "object", "title": "t",
    "properties": {
        "event_id": {"type": "string", "default": "0"},
        "user": {"type": "object", "properties": {"id": {"type": "string"}, "ip": {"type": "string"}}},
        "action": {"type": "string"}, "url": {"type": "string"},
    },
})


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _ev(eid, uid, url, ts, action="page_view"):
    return (eid, (None, uid, None) if uid is not None else None, action, url, ts)


def test_hourly_counts(spark):
    ts = "13/03/2024 09:05:00"
    rows = [_ev("1", "a", "www.x.example/s", ts), _ev("1", "a", "www.x.example/s", ts),
            _ev(None, None, "www.x.example/s", ts), _ev(None, "b", "www.y.example/s", ts),
            _ev(None, "c", "www.y.example/s", ts)]
    got = {(r["url_level1"], r["activity_count"], r["user_count"])
           for r in activity.hourly_activity(cleansing.cleanse(_events(spark, rows))).collect()}
    assert got == {("x.example", 2, 1), ("y.example", 0, 2)}


def test_monthly_ranking_rules(spark):
    ts = "13/03/2024 09:05:00"
    ts2 = "13/04/2024 09:05:00"
    ts3 = "13/05/2024 09:05:00"
    rows = (
        [_ev(str(i), "u1", "www.x.example/find/tilers", ts) for i in range(3)]
        + [_ev("9", "u2", "www.x.example/find/roofers", ts), _ev("8", "u3", "www.x.example/find/roofers", ts)]
        + [_ev("1", "u", "www.x.example/find/tilers", ts2)] * 2 + [_ev("1", "u", "www.x.example/find/roofers", ts2)] * 2
        + [_ev("1", None, "www.x.example/find/tilers", ts3)]
        + [_ev("1", "u", "www.x.example/find/painters", "bad")]
    )
    got = {tuple(r) for r in trades.monthly_top_trade(cleansing.cleanse(_events(spark, rows))).collect()}
    assert got == {("202403", "tilers", 3), ("202404", "roofers", 2), ("202405", "tilers", 0), (None, "painters", 1)}


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    from tradepulse.sources import published

    values = [None, "", "a,b", 'q"r', "  padded  ", "line\nbreak", "café ✓", "NULL", "x"]
    schema = "v string, n bigint"
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], schema)
    path = str(tmp_path / "out")
    published.write_csv(df, path)
    published.write_csv(df, path)
    back = published.read_csv(spark, path, df.schema)
    got = sorted(((r["n"], r["v"]) for r in back.collect()))
    want = sorted((i, None if v == "NULL" else v) for i, v in enumerate(values))
    assert got == want


def test_table_at_another_location_is_refused(spark, tmp_path):
    from tradepulse.sources import published

    df = spark.createDataFrame([("a", 1)], "v string, n bigint")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    published.write_csv(df, first)
    published.write_csv(df, second)
    published.register_table(spark, "location_check", first, df.schema, relocate=True)
    published.register_table(spark, "location_check", first, df.schema)
    with pytest.raises(published.TableLocationError):
        published.register_table(spark, "location_check", second, df.schema)
    published.register_table(spark, "location_check", second, df.schema, relocate=True)
    assert spark.table("location_check").count() == 1
