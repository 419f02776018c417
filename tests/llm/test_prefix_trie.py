"""The prefix trie against a plain-Python one. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tradepulse.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, node string, place int, head int"
BRANCHES = "conv_id long, base_id long, head long, chars int"


def expected(turns: list[tuple], branches: list[tuple]) -> list[tuple]:
    said: dict[int, list] = {}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        said.setdefault(conv_id, []).append((role or "", text or ""))
    paths = {c: tuple(said.get(base, [])[:head] + said.get(c, [])[head:]) for c, base, head in branches}
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(c for c in convs if paths[c] == node))
        rows.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in members if n),
            sum(n not in parents for n in below), sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def found(spark, turns: list[tuple], branches: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*t, 1, "x", 2, 3) for t in turns], TURNS)
    return sorted((tuple(r) for r in prefix_trie(table, spark.createDataFrame([(*b, 1) for b in branches], BRANCHES)).collect()), key=str)


def test_equals_a_plain_trie(spark):
    rng = random.Random(3)
    turns = [(c, t, "user" if t % 2 else "system", rng.choice(["", "a", "b", "é" * 9])) for c in range(60) for t in range(rng.randint(1, 7))]
    turns += [(61, i, "user", f"turn {i % 50}") for i in range(300)] + [(62, i, "user", f"turn {i % 50}") for i in range(200)]
    turns += [(63, None, None, None), (63, None, "user", "b"), (63, 0, "user", "x" * 100_000), (63, 0, "user", "x" * 100_000), turns[0], turns[0]]
    branches = [(c, c - c % 10, rng.randint(0, 6)) for c in range(64)] + [(70, 999, 2), (71, 61, 250), (72, 61, 400), (-3, None, 3)]
    assert found(spark, turns, branches) == expected(turns, branches)


@pytest.mark.parametrize("branches", [[], [(1, 0, 3)]])
def test_no_turns(spark, branches):
    assert found(spark, [], branches) == expected([], branches)
    assert found(spark, [(None, 0, "user", "left out")], branches) == expected([], branches)
