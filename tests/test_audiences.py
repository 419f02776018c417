"""Audience overlap from stored summaries against exact sets of accounts."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tradepulse.functions import times
from tradepulse.operators import audiences
from tradepulse.sources import tables


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return tables.web_events(spark, f"{data_dir}/sf0.01")


def exact(events, first: dt.date, last: dt.date) -> dict[tuple, tuple]:
    seen = defaultdict(set)
    for r in events.select("url", "user.id", times.event_date("timestamp").alias("day")).collect():
        url = r.url or ""
        host = (url if "://" in url else f"https://{url}").split("/")[2:3] or [""]
        site = host[0].split(":")[0].split("?")[0].split("#")[0].strip(" ").lower()
        if site and r.id is not None and r.day and first <= r.day <= last:
            seen[site].add(r.id)
    return {(a, b): (len(seen[a]), len(seen[b]), len(seen[a] & seen[b]), len(seen[a] | seen[b])) for a, b in itertools.combinations(sorted(seen), 2)}


def test_overlap_of_any_dates_after_two_landings(spark, events, tmp_path):
    root = str(tmp_path / "audiences")
    cut = dt.datetime(2024, 2, 10, tzinfo=dt.timezone.utc)
    audiences.update_audiences(spark, root, events.where(F.col("landed_at") < F.lit(cut)))
    before = {p: p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}
    late = events.where(F.col("landed_at") >= F.lit(cut))
    for _ in range(2):
        audiences.update_audiences(spark, root, late)
    touched = {str(r[0]) for r in late.select(times.event_date("timestamp")).distinct().collect()}
    assert all(p.exists() and p.stat().st_mtime_ns == t for p, t in before.items() if p.parent.name.split("=")[1] not in touched)

    first, last = dt.date(2024, 1, 20), dt.date(2024, 2, 20)
    days = audiences.read_audiences(spark, root).where(F.col("event_date").between(first, last))
    got = {(r.site, r.other_site): tuple(r)[3:] for r in audiences.audience_overlap(days, F.lit(1)).collect()}
    assert got == exact(events, first, last)  # sketches of audiences below 65,536 accounts are exact
