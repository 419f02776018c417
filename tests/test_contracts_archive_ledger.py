"""Contract changes, clean trade names, the event archive and the account ledger against plain Python.

All lines, names, events and messages built here are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import re
from urllib.parse import unquote_to_bytes

import pytest
from pyspark.sql import functions as F

from tradepulse.operators import contract_changes, trade_names
from tradepulse.operators.cleansing import cleanse
from tradepulse.operators.trades import search_events
from tradepulse.plans import event_archive
from tradepulse.plans.incremental import LANDED_SCHEMA
from tradepulse.sources import tables
from tradepulse.streaming import ledger

TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}
MISSING = object()


def is_type(value, name):
    if name in ("number", "integer"):
        return isinstance(value, (int, float)) and not isinstance(value, bool) and (name == "number" or value == int(value))
    return isinstance(value, TYPES[name])


def same(a, b):
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def broken(schema, value, path="$"):
    types = schema.get("type", [])
    bad = bool(types) and not any(is_type(value, t) for t in ([types] if isinstance(types, str) else types))
    bad |= "enum" in schema and not any(same(value, x) for x in schema["enum"])
    bad |= isinstance(value, dict) and any(name not in value for name in schema.get("required", []))
    inside = value if isinstance(value, dict) else {}
    below = [p for name, sub in schema.get("properties", {}).items() if name in inside for p in broken(sub, inside[name], f"{path}.{name}")]
    return [path] * bad + below


def expected_counts(lines, old, new):
    counts = collections.Counter()
    for line in lines:
        try:
            value = json.loads(line)
        except ValueError:
            continue
        was, now = broken(old, value), broken(new, value)
        if bool(was) != bool(now):
            counts.update((path, "newly_valid" if was else "newly_invalid") for path in was + now)
    return counts


def report(spark, lines, old, new, folder):
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source_file string, line_no long, line string")
    contracts = spark.createDataFrame([("old", json.dumps(old)), ("new", json.dumps(new))], "contract_id string, schema_json string")
    return {r[0]: tuple(r)[1:] for r in contract_changes.contract_change_report(spark, rows, contracts, folder, "old", "new").collect()}


OLD = {"type": "object", "properties": {
    "a": {"type": ["integer", "string"], "title": "was"}, "b": {"properties": {"x": {"type": "string"}}}, "gone": {"type": "null"}, "s": {"type": ["null", "string"]},
}}
NEW = {"type": "object", "required": ["a"], "properties": {
    "a": {"type": "number", "title": "is"}, "b": {"required": ["x"], "properties": {"x": {"enum": ["u", 1, None, True, {"k": [1]}]}}},
    "s": {"type": ["string", "null"]}, "new": {"type": "boolean"},
}}
LINES = [
    "{}", '{"a": 1}', '{"a": 1.5}', '{"a": 2.0}', '{"a": "t"}', '{"a": null}', '{"a": 1, "b": {}}', '{"a": 1, "b": []}', '{"a": 1, "b": {"x": "u"}}',
    '{"a": 1, "b": {"x": "v"}}', '{"a": 1, "b": {"x": 1.0}}', '{"a": 1, "b": {"x": null}}', '{"a": 1, "b": {"x": true}}', '{"a": 1, "b": {"x": false}}',
    '{"a": 1, "b": {"x": {"k": [1]}}}', '{"a": 1, "gone": 2}', '{"a": 1, "new": 1}', '{"a": "t", "new": 1, "b": {}}', '{"a": 1, "s": 1}', "[]", "null", "", "{",
]


def test_landed_contract_changes_match_python(spark, data_dir):
    odd = f"{data_dir}/odd"
    docs = {r["contract_id"]: json.loads(r["schema_json"]) for r in tables.event_contracts(spark, odd).where("contract_id LIKE 'web_event/_-0-0'").collect()}
    want = expected_counts([r["line"] for r in tables.event_lines(spark, odd).collect()], docs["web_event/1-0-0"], docs["web_event/2-0-0"])
    for path, _, invalid, valid in contract_changes.contract_change_report_job(spark, odd).collect():
        assert (invalid, valid) == (want[path, "newly_invalid"], want[path, "newly_valid"])


def clean(trade):
    def spelt(run):
        try:
            return unquote_to_bytes(run[0]).decode()
        except UnicodeDecodeError:
            return run[0]

    return re.sub("(?:%[0-9A-Fa-f]{2})+", spelt, re.split("[?#]", trade)[0]).lower().strip(" ")


def test_trade_names_match_python(spark, data_dir):
    names = [
        "Plumbers", "plumbers?page=2", "caf%C3%A9-fitouts", "CAF%c3%89-fitouts", "%", "%%41", "%4", "%2541", "%C3", "a%FFb", "%C3%28", "%ED%A0%80", "%20x%20", "",
        "#top", "É ", "x\ty\n", "%3Fq", "a%2Fb?%41", "%41" * 20_000, "z%" * 20_000,
    ]
    got = spark.createDataFrame([(n,) for n in names], "t string").select("t", trade_names.clean_trade_name(F.col("t"))).collect()
    assert dict(map(tuple, got)) == {n: clean(n) for n in names}
    for folder in ("odd", "sf0.001"):
        searches = search_events(cleanse(tables.web_events(spark, f"{data_dir}/{folder}")))
        counts = collections.Counter(r["trade"] for r in searches.collect() if r["trade"] is not None)
        by_name = collections.Counter()
        for trade, n in counts.items():
            by_name[clean(trade)] += n
        rows = trade_names.trade_name_map_job(spark, f"{data_dir}/{folder}").collect()
        assert sorted(map(tuple, rows)) == sorted((t, clean(t), n, by_name[clean(t)]) for t, n in counts.items())


def landed(spark, rows):
    at = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(e, None, None, None, time, at, file) for e, time, file in rows], LANDED_SCHEMA)


def archived(spark, root):
    rows = event_archive.read_archive(spark, root, LANDED_SCHEMA).select("event_id", "timestamp", "source_file", "event_date").collect()
    assert all((r["event_date"] is None) == (r["timestamp"] == "?") for r in rows)
    contents = collections.Counter((r["source_file"], r["event_date"]) for r in rows)
    assert {(r[0], r[2]): r[1] for r in event_archive.read_contents(spark, root).collect()} == contents
    return sorted((r[0] or "", r[1], r[2]) for r in rows)


def test_archive_replaces_files_and_survives_a_stop(spark, tmp_path, monkeypatch):
    root, one, two = str(tmp_path / "archive"), "01/01/2024 10:00:00", "02/01/2024 10:00:00"
    first = [("a", one, "f1"), ("a", one, "f1"), ("b", two, "f2"), ("c", one, "f2"), ("", "?", "f3"), ("d", "03/01/2024 10:00:00", "f3")]
    event_archive.archive_new_files(spark, landed(spark, first), root, files_per_step=1)
    assert archived(spark, root) == sorted(first)
    untouched = sorted((tmp_path / "archive/events/event_date=2024-01-03").glob("*.parquet"))

    changed = [("b2", one, "f2")]  # f2 arrives again, now without an event on the second day
    monkeypatch.setattr(event_archive, "_put_in_place", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        event_archive.archive_files(spark, landed(spark, changed), root, ["f2"])
    monkeypatch.undo()
    want = sorted([r for r in first if r[2] != "f2"] + changed)
    event_archive.archive_new_files(spark, landed(spark, first), root)  # nothing new: only finishes the step
    assert archived(spark, root) == want
    event_archive.archive_files(spark, landed(spark, changed), root, ["f2"])
    assert archived(spark, root) == want
    assert sorted((tmp_path / "archive/events/event_date=2024-01-03").glob("*.parquet")) == untouched
    event_archive.archive_new_files(spark, landed(spark, []), str(tmp_path / "none"))
    assert archived(spark, str(tmp_path / "none")) == []


def test_archive_reads_new_events_once_a_step(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(file):
        reads.add(1)
        return file

    rows = [(str(i), f"0{1 + i % 4}/01/2024 10:00:00", f"f{i % 3}") for i in range(12)] + [(None, None, "f0"), (None, None, "f0")]
    events = landed(spark, rows).withColumn("source_file", F.udf(counted, "string").asNondeterministic()("source_file"))
    event_archive.archive_new_files(spark, events, str(tmp_path / "archive"), files_per_step=1)
    assert reads.value == len(rows) * (1 + 3)  # once for the files and their dates, then once for each file
    contents = collections.Counter((file, time and dt.date(2024, 1, int(time[:2]))) for _, time, file in rows)
    assert {(r[0], r[2]): r[1] for r in event_archive.read_contents(spark, str(tmp_path / "archive")).collect()} == contents


def ledger_of(rows):
    """One pass over messages: (partition, offset) -> content, the first one given counts."""
    known, accounts = {}, collections.defaultdict(list)
    for r in rows:
        known.setdefault((r["partition"], r["offset"]), r)
    for r in known.values():
        if r["user_id"] is not None:
            accounts[r["user_id"]].append((r["sent_at"], r["partition"], r["offset"], r["action"], r["url"]))
    out = []
    for user, sent in accounts.items():
        last = max(sent, key=lambda m: m[:3])
        out.append((user, len(sent), min(sent)[0] if len(sent) == 1 else min(m[0] for m in sent), last[0], last[3], last[4]))
    return sorted(out)
