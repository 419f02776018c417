"""Inputs that the sample tables do not hold: odd line breaks, huge strings, foreign tables, late messages.
All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tradepulse.functions import times
from tradepulse.functions.jsonvalues import enable_last_duplicate_key_wins, json_type, json_value
from tradepulse.operators import snapshots
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.dedup import landing_day_batch
from tradepulse.plans import daily_batch
from tradepulse.sources import published, tables
from tradepulse.workspace import run_folder


def test_line_breaks_survive_csv(spark):
    rows = [("a\rb", 1), ("a\nb", 2), ("a\r\nb", 3), ("\r", 4), ('q"\r,', 5)]
    df = spark.createDataFrame(rows, "text string, n int")
    path = run_folder(spark, "csv-breaks")
    published.write_csv(df, path)
    assert sorted(map(tuple, published.read_csv(spark, path, df.schema).collect()), key=lambda r: r[1]) == rows


def test_event_time_with_a_trailing_break_is_invalid(spark):
    df = spark.createDataFrame([("13/03/2024 09:05:00",), ("13/03/2024 09:05:00\n",)], "t string")
    assert [r[0] for r in df.select(times.hour_bucket("t")).collect()] == ["2024031309", None]


def test_long_lines_with_non_finite_numbers(spark):
    enable_last_duplicate_key_wins(spark)
    lines = [
        '{"a":NaN,"b":"' + "x" * 1_000_000 + '"}',
        '{"a":Infinity,"b":"' + '\\"' * 200_000 + '"}',
        '{"a":NaN,' + ",".join(f'"k{i}":"v"' for i in range(5_000)) + "}",
        '{"a":NaN "b"}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r[0] for r in df.select(json_type(json_value("line"))).collect()]
    assert got == ["object", "object", "object", None]
    assert all(isinstance(json.loads(line), dict) for line in lines[:3])


def test_json_files_are_read_as_the_validator_reads_lines(spark):
    path = run_folder(spark, "json-lines")
    lines = ['{"event_id":7}', '{"event_id":"3"} junk', "not json", '{"event_id":"4","user":{"id":"u"}}']
    spark.createDataFrame([(line,) for line in lines], "line string").write.text(path)
    got = {(r.event_id, r.user.id if r.user else None) for r in tables.read_json_lines(spark, path).collect()}
    assert got == {(None, None), ("4", "u")}
    assert {r.line for r in tables.malformed_json_lines(spark, path).collect()} == set(lines[1:3])


def test_a_managed_table_is_never_replaced(spark, data_dir):
    name = "activity_details"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.createDataFrame([(1,)], "n int").write.saveAsTable(name)
    events = tables.web_events(spark, f"{data_dir}/sf0.001")
    root = run_folder(spark, "foreign-table")
    try:
        for relocate in (False, True):
            with pytest.raises(published.TableLocationError):
                daily_batch.run_daily_batch(spark, events, root, "20240401", relocate=relocate)
        assert spark.table(name).collect()[0]["n"] == 1
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_landing_day_filter_reaches_the_scan(spark, data_dir):
    batch = landing_day_batch(tables.web_events(spark, f"{data_dir}/sf0.001"), dt.date(2024, 3, 15))
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(landed_at" in plan and "LessThan(landed_at" in plan


def test_files_without_a_day_in_their_name_are_in_no_batch(spark):
    row = (("v", "u", None), "www.a.com/find/x", "01/02/2024 03:04:05")
    rows = [(*row, "events_20240201.jsonl"), (*row, "events_20241399.jsonl"), (*row, "other.jsonl")]
    events = spark.createDataFrame([("e", u, "scroll", url, t, f) for u, url, t, f in rows], "event_id string, user struct<session_id:string,id:string,ip:string>, action string, url string, timestamp string, source_file string")
    history = snapshots.replay_snapshots(cleanse(events), "20240131", "20240202")
    assert sorted((r.ds, r.search_frequency) for r in history.collect()) == [("20240201", 1), ("20240202", 1)]
