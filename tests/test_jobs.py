"""Snapshot sequences, brute-force replays, approximation bounds and stream restarts."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import functions as F

from tradepulse.functions import times
from tradepulse.operators import activity, cleansing, dedup, quality, snapshots, trades, users
from tradepulse.operators.snapshots import SNAPSHOT_SCHEMA
from tradepulse.sources import tables
from tradepulse.workspace import run_folder


def _rows(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def _partition(spark, root, ds):
    return sorted(tuple(r) for r in tables_read(spark, root, ds))


def tables_read(spark, root, ds):
    from tradepulse.sources import published
    return published.read_partition(spark, root, "ds", ds, SNAPSHOT_SCHEMA).collect()


def test_snapshot_sequence(spark):
    root = f"{run_folder(spark, 'test_snapshots')}/snap"
    table = "test_snapshot_table"
    steps = [
        ("20240229", [("202401", "tilers", 9), ("202402", "roofers", 5)],
         [("202401", "tilers", 9), ("202402", "roofers", 5)]),
        ("20240301", [("202402", "painters", 2)], [("202401", "tilers", 9), ("202402", "painters", 2)]),
        ("20240301", [("202403", "tilers", 1)], [("202401", "tilers", 9), ("202402", "roofers", 5), ("202403", "tilers", 1)]),
        ("20240302", [], [("202401", "tilers", 9), ("202402", "roofers", 5), ("202403", "tilers", 1)]),
        ("20240304", [("202403", "roofers", 4)], [("202403", "roofers", 4)]),
        ("20240306", [], []),
    ]
    for ds, new, want in steps:
        snapshots.publish_snapshot_partition(spark, _rows(spark, new), table, root, ds)
        assert _partition(spark, root, ds) == sorted(want), ds
    whole = spark.table(table)
    assert whole.select("ds").distinct().count() == 4
    assert snapshots.latest_snapshot(whole).select("ds").distinct().first()[0] == "20240304"


def test_backfill_equals_day_by_day_replay(spark, data_dir):
    events = cleansing.cleanse(tables.web_events(spark, f"{data_dir}/sf0.001"))
    fast = {(r["ds"], r["month_bucket"]): (r["trade"], r["search_frequency"])
            for r in snapshots.replay_snapshots(events, "20231001", "20240430").collect()}
    per_file = trades.search_events(events, keep=("source_file",))
    freq = per_file.groupBy("source_file", "month_bucket", "trade").agg(F.count("user_id").alias("n")).collect()
    batches = collections.defaultdict(lambda: collections.defaultdict(dict))
    for r in freq:
        batches[r["source_file"]][r["month_bucket"]][r["trade"]] = r["n"]
    slow, prev = {}, {}
    day = dt.date(2023, 10, 1)
    while day <= dt.date(2024, 4, 30):
        ds = day.strftime("%Y%m%d")
        cur = dict(prev)
        for month, counts in batches.get(f"events_{ds}.jsonl", {}).items():
            best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[0]
            cur[month] = best
        for month, row in cur.items():
            slow[(ds, month)] = row
        prev, day = cur, day + dt.timedelta(days=1)
    assert fast == slow


def test_sessions_match_ordered_scan(spark, data_dir):
    events = tables.web_events(spark, f"{data_dir}/odd")
    got = sorted((r["user_id"], r["session_start"], r["events"]) for r in users.sessionize_by_gap(events).collect())
    t = events.select(F.col("user.id").alias("u"), times.epoch_seconds("timestamp").alias("t")).dropna().toPandas()
    want = []
    for u, g in t.sort_values(["u", "t"]).groupby("u"):
        start, n, last = None, 0, None
        for v in g["t"]:
            if last is None or v - last > 1800:
                if start is not None:
                    want.append((u, start, n))
                start, n = v, 0
            n, last = n + 1, v
        want.append((u, start, n))
    want = sorted((u, dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None), n) for u, s, n in want)
    assert got == want


def test_approximations_within_bounds(spark, data_dir):
    cleansed = cleansing.cleanse(tables.web_events(spark, f"{data_dir}/sf0.01"))
    exact = {tuple(r[:4]): r["user_count"] for r in activity.hourly_activity(cleansed).collect()}
    for r in activity.approx_hourly_users(cleansed).collect():
        e = exact[tuple(r[:4])]
        assert abs(r["approx_user_count"] - e) <= (1 if e < 20 else 0.05 * e)
    delays = quality._delay_micros(tables.web_events(spark, f"{data_dir}/sf0.01")).dropna().toPandas()
    by_day = {d: g["delay_micros"].to_numpy() / 1e6 for d, g in delays.groupby("landing_date")}
    for r in quality.approx_landing_delay_quantiles(tables.web_events(spark, f"{data_dir}/sf0.01")).collect():
        v = by_day[r["landing_date"]]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert (v <= r[col]).sum() >= (q - 0.01) * len(v)
            assert (v >= r[col]).sum() >= (1 - q - 0.01) * len(v)


def test_sample_rate_per_site(spark, data_dir):
    cleansed = cleansing.cleanse(tables.web_events(spark, f"{data_dir}/sf0.1"))
    n = dict(cleansed.groupBy("url_level1").count().collect())
    got = dict(quality.stratified_event_sample(cleansed, seed=7).groupBy("url_level1").count().collect())
    for site, total in n.items():
        assert abs(got.get(site, 0) - 0.01 * total) <= 4 * math.sqrt(0.01 * total) + 2


def test_csv_single_file(spark, data_dir):
    from tradepulse.plans import daily_batch
    path = f"{run_folder(spark, 'test_csv')}/activity_details"
    cleansed = cleansing.cleanse(tables.web_events(spark, f"{data_dir}/sf0.001"))
    daily_batch.publish_activity(spark, cleansed, path, relocate=True)
    daily_batch.publish_activity(spark, cleansed, path, relocate=True)
    parts = [f for f in os.listdir(path.replace("file:", "")) if f.startswith("part-")]
    assert len(parts) == 1


def test_daily_batch_rerun_replaces(spark, data_dir):
    from tradepulse.plans import daily_batch
    src = f"{data_dir}/sf0.001"
    root = run_folder(spark, "test_batch")
    tables.trade_snapshot(spark, src).write.partitionBy("ds").parquet(f"{root}/s_trade_demand_df")
    events = tables.web_events(spark, src)
    first = dict(daily_batch.run_daily_batch(spark, events, root, "20240401", "20240331", relocate=True).collect())
    second = dict(daily_batch.run_daily_batch(spark, events, root, "20240401", "20240331", relocate=True).collect())
    assert first == second
    assert first["user_details"] == events.count()
    assert spark.table("user_details").count() == first["user_details"]
    other = spark.table("s_trade_demand_df").where("ds = '20240325'").count()
    assert other == tables.trade_snapshot(spark, src).where("ds = '20240325'").count()
    import pytest
    with pytest.raises(ValueError):
        daily_batch.run_daily_batch(spark, events, root, None)


def test_forecast_matches_least_squares(spark, data_dir):
    import numpy as np
    from tradepulse.operators import forecast
    cleansed = cleansing.cleanse(tables.web_events(spark, f"{data_dir}/sf0.01"))
    hist = trades.trade_month_frequency(trades.search_events(cleansed)).dropna().toPandas()
    idx = lambda m: int(m[:4]) * 12 + int(m[4:]) - 1
    hist["x"] = hist["month_bucket"].map(idx)
    last = hist["x"].max()
    got = {r["trade"]: r for r in forecast.forecast_next_month(
        trades.trade_month_frequency(trades.search_events(cleansed))).collect()}
    for trade, g in hist.groupby("trade"):
        xs = np.arange(g["x"].min(), last + 1)
        ys = np.array([g.set_index("x")["search_frequency"].get(x, 0) for x in xs], dtype=float)
        if len(xs) > 1:
            slope, intercept = np.polyfit(xs, ys, 1)
        else:
            slope, intercept = 0.0, ys[0]
        want = max(round(intercept + slope * (last + 1)), 0)
        assert abs(got[trade]["forecast_frequency"] - want) <= 1, trade
        assert got[trade]["months_observed"] == len(xs)


def test_day_by_day_backfill_resumes_and_equals_one_pass(spark, data_dir):
    from tradepulse.plans import backfill
    src = f"{data_dir}/sf0.001"
    events = tables.web_events(spark, src)
    root = f"{run_folder(spark, 'test_backfill')}/snap"
    assert backfill.backfill_snapshots(spark, events, root, "20231001", "20231004") == [
        "20231001", "20231002", "20231003", "20231004"]
    assert backfill.backfill_snapshots(spark, events, root, "20231001", "20231008") == [
        "20231005", "20231006", "20231007", "20231008"]
    stored = spark.read.schema(snapshots.SNAPSHOT_TABLE_SCHEMA).parquet(root)
    fast = snapshots.replay_snapshots(cleansing.cleanse(events), "20231001", "20231008")
    cols = ["ds", "month_bucket", "trade", "search_frequency"]
    assert sorted(map(tuple, stored.select(*cols).collect()), key=str) == sorted(
        map(tuple, fast.select(*cols).collect()), key=str)


def test_keyed_table_merge_on_read_laws(spark, data_dir):
    from tradepulse.operators import dedup
    from tradepulse.plans import keyed_table
    flat = dedup.flatten_events(tables.web_events(spark, f"{data_dir}/sf0.01"))
    root = f"{run_folder(spark, 'test_keyed')}/t"
    keyed_table.compact(spark, root, dt.date(2024, 3, 10), rows=flat)
    for day in (dt.date(2024, 3, 11), dt.date(2024, 3, 12), dt.date(2024, 3, 12)):
        keyed_table.merge_landing_day(flat, root, day)
    before = sorted(map(tuple, keyed_table.read_table(spark, root).collect()), key=str)
    cutoff = F.lit(dt.datetime(2024, 3, 13, tzinfo=dt.timezone.utc))
    want = sorted(map(tuple, dedup.latest_per_id(flat.where(F.col("landed_at") < cutoff)).collect()), key=str)
    assert before == want
    keyed_table.compact(spark, root, dt.date(2024, 3, 12))
    assert sorted(map(tuple, keyed_table.read_table(spark, root).collect()), key=str) == want
    summary = spark.read.parquet(f"{root}/runs").where("landing_date = '2024-03-12'").first()
    assert summary["rows_without_id"] == landing_nulls(flat, dt.date(2024, 3, 12))


def landing_nulls(flat, day):
    from tradepulse.operators.dedup import landing_day_batch
    return landing_day_batch(flat, day).where("event_id IS NULL").count()


def test_batch_entry_point_from_parquet_and_json(spark, data_dir, tmp_path):
    from tradepulse.plans import daily_batch
    from tradepulse.session import CLUSTER_SETTINGS

    saved = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    events_path = f"{data_dir}/sf0.001/web_events.parquet"
    json_path = str(tmp_path / "landed")
    tables.web_events(spark, f"{data_dir}/sf0.001").write.json(json_path)
    try:
        for name, args in (("parquet", [events_path]), ("json", [json_path, "--json"])):
            root = str(tmp_path / name)
            daily_batch.main([*args, root, "--ds", "20240401", "--relocate"])
            assert spark.table("user_details").count() == spark.read.parquet(events_path).count()
            assert spark.table("trade_demand").count() == spark.table("s_trade_demand_df").where(
                "ds = '20240401'").count()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_landing_day_replay_equals_one_pass(spark, data_dir):
    from tradepulse.plans import incremental
    events = tables.web_events(spark, f"{data_dir}/sf0.001")
    folder = run_folder(spark, "test_replay_days")
    first, last = dt.date(2024, 3, 10), dt.date(2024, 3, 13)
    incremental.replay_landing_days(spark, events, folder, first, dt.date(2024, 3, 11))
    got = incremental.replay_landing_days(spark, events, folder, first, last)
    cutoff = F.lit(dt.datetime(2024, 3, 14, tzinfo=dt.timezone.utc))
    want = activity.hourly_activity(cleansing.cleanse(events.where(F.col("landed_at") < cutoff)))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_landing_day_keeps_the_files_of_other_dates(spark, data_dir):
    from tradepulse.plans import incremental
    events = tables.web_events(spark, f"{data_dir}/sf0.001")
    folder, day = run_folder(spark, "test_other_dates"), dt.date(2024, 3, 10)

    def files():
        hourly = incremental.read_hourly(spark, f"{folder}/hourly").withColumn("file", F.input_file_name())
        return {tuple(r) for r in hourly.select(F.substring("time_bucket", 1, 8), "file").distinct().collect()}

    incremental.replay_landing_days(spark, events, folder, day, day - dt.timedelta(days=1))
    before = files()
    incremental.replay_landing_days(spark, events, folder, day, day)
    landed = dedup.landing_day_batch(events, day)
    touched = {r[0] for r in landed.select(F.substring(times.hour_bucket("timestamp"), 1, 8)).distinct().collect()}
    after = files()
    assert touched and {f for f in before if f[0] not in touched} == {f for f in after if f[0] not in touched}
    assert not {f for f in before if f[0] in touched} & after


def test_month_ranks_continue_across_ranges(spark):
    rows = [(str(i), ("u",), f"site.example/find/t{i % 37:02d}", f"01/{1 + i % 3:02d}/2024 00:00:00") for i in range(600)]
    events = spark.createDataFrame(rows, "event_id string, user struct<id:string>, url string, timestamp string")
    events = events.withColumn("user", F.struct(F.col("user.id").alias("id"), F.lit("s").alias("session_id")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = trades.trade_month_counts(cleansing.cleanse(events)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for month in {r["month_bucket"] for r in got}:
        ordered = sorted((r for r in got if r["month_bucket"] == month), key=lambda r: (-r["search_frequency"], r["trade"]))
        assert [r["search_rank"] for r in ordered] == list(range(1, len(ordered) + 1)) and len(ordered) == 37
