"""Queries without reference SQL, checked against plain-Python brute force or exact laws."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tradepulse.functions import times
from tradepulse.operators import cleansing, insights, trades
from tradepulse.plans import sql_step
from tradepulse.sources import tables
from tradepulse.workspace import run_folder


def _loads(text):
    try:
        return True, json.loads(text)
    except (ValueError, TypeError):
        return False, None


def _type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _declared(schema):
    return {name: (sub.get("type"), _declared(sub) if sub.get("properties") else None)
            for name, sub in (schema.get("properties") or {}).items()}


def _violations(line, members):
    ok, v = _loads(line)
    if not ok:
        return False, [("$", "malformed", None, None)]
    if not isinstance(v, dict):
        return True, [("$", "type", "object", _type(v))]
    out = []

    def walk(obj, decl, prefix):
        for name, (t, kids) in decl.items():
            if name in obj:
                found = _type(obj[name])
                if found != t:
                    out.append((f"{prefix}.{name}", "type", t, found))
                elif kids:
                    walk(obj[name], kids, f"{prefix}.{name}")

    walk(v, members, "$")
    return True, out


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _decoded_py(log_rows, topic="web-events"):
    out = []
    for r in log_rows:
        if r["topic"] != topic or r["value"] is None:
            continue
        try:
            ok, v = _loads(bytes(r["value"]).decode("utf-8"))
        except UnicodeDecodeError:
            continue
        if ok and isinstance(v, dict):
            out.append((r, v))
    return out


def test_sql_step_binds_run_dates(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    cleansed = cleansing.cleanse(tables.web_events(spark, src))
    got = sql_step.run_sql_step(spark, cleansed, "SELECT count(*) AS n FROM cleansed_events WHERE :ds > :previous_ds",
                                "20240315").first()["n"]
    assert got == cleansed.count()
    report = sql_step.run_sql_step(spark, cleansed, sql_step.RUN_DATE_TRADE_SEARCHES, "20240315")
    days = {r["event_ds"] for r in report.collect()}
    assert days <= {"20240315", "20240314"}
    want = cleansed.where(F.col("cleansed_url").contains("/find/")).where(
        times.event_date("timestamp").isin(dt.date(2024, 3, 15), dt.date(2024, 3, 14))).count()
    assert report.agg(F.sum("searches")).first()[0] == want


def test_inferred_scan_reads_object_lines(spark, tmp_path):
    # Made-up JSON Lines for the test, with a repeated key, mixed types and a broken line.
    lines = ['{"a":"x","n":1,"o":{"k":"v"}}', '{"a":"y","a":"z","n":2.5}', '{"a":3}', "{broken", "[1]"]
    path = tmp_path / "landed.jsonl"
    path.write_text("\n".join(lines) + "\n")
    df = tables.read_json_lines(spark, str(path), schema=None)
    rows = sorted((tuple(r) for r in df.collect()), key=str)
    assert set(df.columns) == {"a", "n", "o"}
    assert ("z", "2.5", None) in [(r[0], str(r[1]), r[2]) for r in rows]
    assert len(rows) == 3  # the broken line and the array give none


def test_consistency_check_of_a_replayed_table_matches(spark, data_dir):
    from tradepulse.operators import snapshots

    cleansed = cleansing.cleanse(tables.web_events(spark, f"{data_dir}/sf0.001"))
    replayed = snapshots.replay_snapshots(cleansed, "20231001", "20231130")
    status = {r["status"] for r in insights.snapshot_consistency(replayed, cleansed).collect()}
    assert status == {"match"}


def test_approximate_trade_reports_within_bounds(spark, data_dir):
    cleansed = cleansing.cleanse(tables.web_events(spark, f"{data_dir}/sf0.01"))
    searches = trades.search_events(cleansed)
    exact = {(r["month_bucket"], r["trade"]): r["n"] for r in
             searches.groupBy("month_bucket", "trade").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in trades.approx_monthly_trade_users(cleansed).collect():
        e = exact[(r["month_bucket"], r["trade"])]
        assert abs(r["approx_users"] - e) <= (1 if e < 20 else 0.05 * e)
    counts = {r["trade"]: r["c"] for r in searches.where("trade IS NOT NULL").groupBy("trade")
              .agg(F.count("*").alias("c")).collect()}
    n = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    top = trades.approx_top_search_trades(cleansed).collect()
    assert [r["trade_rank"] for r in top] == list(range(1, 11))
    listed = {r["trade"] for r in top}
    for r in top:
        assert abs(r["approx_searches"] - counts[r["trade"]]) <= 0.001 * n
        assert counts[r["trade"]] >= c10 - 0.002 * n
    assert all(t in listed for t, c in counts.items() if c > c10 + 0.002 * n)
