"""The Merkle manifest against a plain-Python tree. All documents are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from tradepulse.llm import merkle

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, node int, tree int, place int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a list of leaves, and what stands left and right of each leaf's way up."""
    siblings: list[list[tuple[str, str]]] = [[] for _ in leaves]
    nodes, below = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        higher, covered = [], []
        for a in range(0, len(nodes), 8):
            run = nodes[a:a + 8]
            for k, group in enumerate(below[a:a + 8]):
                for i in group:
                    siblings[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            higher.append(digest("".join(run)))
            covered.append([i for group in below[a:a + 8] for i in group])
        nodes, below = higher, covered
    return nodes[0], siblings


def expected(rows: list[tuple]) -> Counter:
    trees = {}
    for lang in {r[2] for r in rows}:
        leaves = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[2] == lang)
        trees[lang] = (leaves, *tree([x[2] for x in leaves]))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    root, top = tree([trees[x][1] for x in langs])
    return Counter(
        ((doc_id if known else None), node, subroot, root, tuple(below + above))
        for lang, above in zip(langs, top)
        for leaves, subroot, siblings in [trees[lang]]
        for (known, doc_id, node), below in zip(leaves, siblings)
    )


def found(spark, rows: list[tuple]) -> Counter:
    docs = spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA)
    got = merkle.manifest(docs).collect()
    return Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.siblings)) for r in got)


def test_equals_a_plain_tree(spark):
    rows = [(i * 7 % 1300, f"s{i % 3}", "en", i, "Text é " * (i % 4)) for i in range(1300)]
    rows += [(2000 + i, None, "de", None, None) for i in range(9)] + [(3000, "", "", 0, ""), (3001, "s", None, 1, "é" * 50_000)]
    rows += [rows[0], rows[0], (None, "s", "de", 1, "a"), (None, "s", "de", 1, "b")]
    assert found(spark, rows) == expected(rows)


def test_single_row_and_empty_table(spark):
    only = [(1, "s", "en", 1, "a")]
    assert found(spark, only) == expected(only)
    assert not found(spark, [])


def test_proof_fails_once_a_value_changes(spark):
    docs = spark.createDataFrame([(i, "s", "en", 3, f"T{i}") for i in range(70)], "doc_id long, source string, lang string, n_chars long, text string")
    changed = merkle.leaf_digest(*(F.col(c) for c in COLUMNS[:-1]), F.lower("text"))
    proofs = merkle.manifest(docs.withColumn("changed", changed), keep=("changed",))
    ways = proofs.select("root", *(merkle.fold(F.col(c), F.col("siblings")).alias(c) for c in ("leaf", "changed"))).collect()
    assert all(r.leaf == r.root != r.changed for r in ways)
