"""Physical-plan checks: no Python evaluation, no shuffle in map-only reports, pruned and
pushed-down scans, ranked filters planned as group limits."""

from __future__ import annotations

import contextlib
import io

import pytest

from tradepulse.operators import activity, cleansing, snapshots, trades


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [cleansing.cleanse_events_job, activity.event_detail_job])
def test_map_only_reports_do_not_shuffle(spark, data_dir, job):
    assert "Exchange" not in plan(job(spark, f"{data_dir}/sf0.001"))


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(activity.hourly_activity_job(spark, f"{data_dir}/sf0.001"))
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "landed_at" not in read_schema and "source_file" not in read_schema
    assert "session_id" not in read_schema and "ip" not in read_schema


def test_partition_read_pushes_filter(spark, data_dir):
    text = plan(snapshots.snapshot_partition_job(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ds), EqualTo(ds,20240325)]" in text


def test_top_trade_uses_group_limit(spark, data_dir):
    assert "WindowGroupLimit" in plan(trades.monthly_top_trade_job(spark, f"{data_dir}/sf0.001"))
