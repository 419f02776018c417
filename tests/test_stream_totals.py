"""Merging of per-batch totals: exact, unchanged by a replay, and few folders to read."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tradepulse.streaming import totals


def add(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


def test_every_batch_is_covered_once():
    for last in [*range(130), 999, 1000, 1001, 123_456]:
        covered = []
        for folder in totals.covering_folders("p", last):
            _, level, start = folder.split("/")
            covered.append((int(start), int(start) + totals.FAN ** int(level)))
        assert covered[0][0] == 0 and covered[-1][1] == last + 1
        assert all(a[1] == b[0] for a, b in zip(covered, covered[1:]))
        assert len(covered) <= totals.FAN * len(str(last))
    assert totals.covering_folders("p", -1) == []


@pytest.mark.parametrize("stopped", [False, True])
def test_totals_are_exact_after_a_replay(spark, tmp_path, monkeypatch, stopped):
    monkeypatch.setattr(totals, "FAN", 2)
    path = str(tmp_path / "totals")
    batches = [spark.createDataFrame([(i % 3, i), (9, 1)], "k int, n long") for i in range(9)]
    assert totals.read_totals(spark, path, batches[0].schema, add).isEmpty()
    write = totals.totals_sink(path, add, add)
    for i, batch in enumerate(batches):
        write(batch, i)
    if stopped:  # the last batch had merged what was before it, but was not stored in full
        (Path(path) / "0" / f"{8:012d}" / "_SUCCESS").unlink()
        assert dict(map(tuple, totals.read_totals(spark, path, batches[0].schema, add).collect()))[9] == 8
        shutil.rmtree(Path(path) / "3")
    write(batches[8], 8)
    assert (Path(path) / "3" / f"{0:012d}").exists()
    got = dict(map(tuple, totals.read_totals(spark, path, batches[0].schema, add).collect()))
    assert got == {0: 9, 1: 12, 2: 15, 9: 9}
