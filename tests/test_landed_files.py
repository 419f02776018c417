"""Jobs that read or rewrite landed files: the file batch, account erasure and the landing replay.

All events are made up for the tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import hashlib
import io
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tradepulse.operators.activity import hourly_activity
from tradepulse.operators.cleansing import cleanse
from tradepulse.plans import erasure, landing_replay
from tradepulse.plans.erasure import erase_accounts
from tradepulse.plans.event_files import run_event_files
from tradepulse.plans.incremental import LANDED_SCHEMA
from tradepulse.plans.landing_replay import differing_groups, replay_landing_days

CONTRACT = json.dumps({"type": "object", "properties": {"event_id": {"type": "string"}, "url": {"type": "string"}}})


def test_every_line_of_a_file_is_an_event_or_a_reject(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    event = '{"event_id": "%s", "url": "www.a.com/find/x", "action": "claim", "timestamp": "01/02/2024 03:04:05"}'
    (landing / "a.jsonl").write_bytes("\r".join([event % 1, event % 2, "", "[1]"]).encode() + b"\r\n" + (event % 3).encode() + b"\n\n{}")
    (landing / "b.jsonl").write_bytes(b'{"event_id": 4}\r\n{"broken\n')
    root = str(tmp_path / "published")
    for _ in range(2):
        counts = dict(map(tuple, run_event_files(spark, str(landing), root, "20240401", None, CONTRACT, relocate=True).collect()))
    assert counts["user_details"] == 5
    rejects = sorted((Path(r.source_file).name, r.line) for r in spark.read.parquet(f"{root}/rejected_lines").collect())
    assert rejects == [("a.jsonl", ""), ("a.jsonl", ""), ("a.jsonl", "[1]"), ("b.jsonl", '{"broken')]
    assert [(r.line, r.reasons) for r in spark.read.parquet(f"{root}/invalid_events").collect()] == [('{"event_id": 4}', ["$.event_id:type"])]
    files = {Path(r[0]).name: tuple(r)[1:] for r in spark.read.parquet(f"{root}/file_validity").collect()}
    assert files == {"a.jsonl": (7, 2, 3), "b.jsonl": (2, 1, 2)}
    assert sorted(map(tuple, spark.table("activity_details").collect()), key=str) == [
        ("2024020103", "a.com", "find", "claim", 3, 0), (None, None, None, None, 0, 0)
    ]


@pytest.fixture()
def landed(spark):
    start = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(240):
        day = i % 40
        happened = None if i % 11 == 0 else (start + dt.timedelta(days=day - i % 5, hours=i % 3)).strftime("%d/%m/%Y %H:%M:%S")
        user = [" 7 ", "8", None, "anonymous", "9"][i % 5]
        rows.append((str(i), (f"v{i % 9}" if i % 4 else None, user, None), "scroll", "www.a.com/find/x", happened, start + dt.timedelta(days=day), f"day {day}: a"))
    return spark.createDataFrame([*rows, rows[3], (None, ("v", "7", None), None, None, None, start, "only seven")], LANDED_SCHEMA)


def plan(rows) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        rows.explain("formatted")
    return out.getvalue()


def files_of(folder: str) -> dict[str, str]:
    return {str(p): hashlib.sha256(p.read_bytes()).hexdigest() for p in Path(folder).rglob("*.parquet")}


def test_erasure_touches_only_files_with_erased_rows(spark, landed, tmp_path):
    root, published = str(tmp_path / "landed"), str(tmp_path / "published")
    landed.repartition("source_file").write.partitionBy("source_file").parquet(root)
    rows = [(r.event_id, r.user.session_id, (r.user.id or "").strip(), r.source_file) for r in landed.collect()]
    named = {v: {a for _, w, a, _ in rows if w == v and a not in ("", "anonymous")} for v in {r[1] for r in rows} - {None}}
    gone = [r for r in rows if r[2] == "7" or (r[2] in ("", "anonymous") and named.get(r[1]) == {"7"})]

    before = files_of(root)
    report = {r.source_file: (r.rows_before, r.rows_erased) for r in erase_accounts(spark, root, published, ["7"], relocate=True).collect()}
    assert report == {f: (sum(r[3] == f for r in rows), sum(r[3] == f for r in gone)) for f in {r[3] for r in rows}}
    after = files_of(root)
    kept = {path for path in before if before[path] == after.get(path)}
    assert len(kept) == sum(erased == 0 for _, erased in report.values()) > 0
    assert spark.read.parquet(root).count() == spark.table("user_details").count() == len(rows) - len(gone)
    assert not spark.table("user_details").where(F.trim("user_id") == "7").count()

    again = erase_accounts(spark, root, published, ["7"], relocate=True).collect()
    assert sum(r.rows_erased for r in again) == 0 and files_of(root) == after


def test_erasure_judges_rows_in_one_scan(spark, landed, tmp_path, monkeypatch):
    root, plans, judge = str(tmp_path / "landed"), [], erasure.rows_to_erase

    def explained(*args):
        judged = judge(*args)
        plans.append(plan(judged))
        return judged

    monkeypatch.setattr(erasure, "rows_to_erase", explained)
    landed.write.partitionBy("source_file").parquet(root)
    erase_accounts(spark, root, str(tmp_path / "published"), ["7"], relocate=True)
    assert sum(line.startswith("ReadSchema") and "user:struct" in line for line in plans[0].splitlines()) == 1


def test_replay_in_steps_equals_one_pass_and_resumes(spark, landed, tmp_path):
    expected = sorted(map(str, replay_landing_days(spark, landed, str(tmp_path / "by day"), step_days=8).collect()))
    folder = str(tmp_path / "steps")
    replayed = replay_landing_days(spark, landed, folder, step_days=25)
    assert sorted(map(str, replayed.collect())) == expected
    assert replayed.count() == hourly_activity(cleanse(landed)).count() and differing_groups(replayed, landed).isEmpty()
    assert replayed.groupBy("time_bucket").agg(F.count_distinct("rewritten_on").alias("n")).where("n != 1").isEmpty()

    stored = files_of(folder)
    assert sorted(map(str, replay_landing_days(spark, landed, folder, step_days=25).collect())) == expected
    assert stored == files_of(folder)


def test_replay_steps_read_only_the_dates_they_touch(spark, landed, tmp_path, monkeypatch):
    plans = []

    def explained(rows):
        plans.append(plan(rows))
        return cleanse(rows)

    monkeypatch.setattr(landing_replay, "cleanse", explained)
    folder = str(tmp_path / "steps")
    expected = sorted(map(str, replay_landing_days(spark, landed, folder, step_days=8).collect()))
    folders = [line for text in plans for line in text.splitlines() if line.startswith("PartitionFilters") and "event_date" in line]
    dates = [set(re.findall(r"\d{4}-\d\d-\d\d", line)) for line in folders]
    touched = [set() for _ in range(5)]
    for row in landed.collect():
        if row.timestamp:
            day = dt.datetime.strptime(row.timestamp[:10], "%d/%m/%Y").date().isoformat()
            touched[(row.landed_at.date() - dt.date(2024, 1, 1)).days // 8].add(day)
    assert dates == touched
    assert sorted(map(str, replay_landing_days(spark, landed, folder, step_days=25).collect())) == expected
    assert replay_landing_days(spark, landed.limit(0), str(tmp_path / "none")).isEmpty()


def test_differing_groups_name_the_side_that_has_them(spark, landed):
    once = hourly_activity(cleanse(landed)).withColumn("rewritten_on", F.current_date())
    more = landed.where("event_id = '0'")
    hour = hourly_activity(cleanse(more)).first()["time_bucket"]
    found = [(r.time_bucket, r.found_in) for r in differing_groups(once, landed.union(more)).collect()]
    assert sorted(found, key=str) == sorted([(hour, "replay"), (hour, "one pass")], key=str)
    twice = differing_groups(once.union(once).union(once), landed)
    assert twice.where("found_in = 'replay'").count() == twice.count() == 2 * once.count()
