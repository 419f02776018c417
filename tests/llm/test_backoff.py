"""The backoff model against a plain-Python one. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradepulse.llm import backoff

SCHEMA = "doc_id long, text string, learn boolean, score string, block int, step int, learnt int"


def words(text: str | None) -> list[str | None]:
    """Words of a text and its end mark, which is None."""
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def discount(counts: Counter) -> dict[int, float]:
    n = Counter(counts.values())
    try:
        common = 6 * n[6] / n[1]
        found = {r: ((r + 1) * n[r + 1] / n[r] / r - common) / (1 - common) for r in range(1, 6)}
        if all(0 < x < 1 for x in found.values()):
            return found
    except ZeroDivisionError:
        pass
    return {r: (r - 0.5) / r for r in range(1, 6)}


class Plain:
    """Katz backoff with dictionaries."""

    def __init__(self, texts: list[list], order: int):
        self.grams, self.order = [], order
        for k in range(order):
            self.grams.append(Counter(self.gram(text, i, k) for text in texts for i in range(len(text))))
        self.discounts = [discount(g) for g in self.grams]
        self.known = {g[-1] for g in self.grams[0]}
        self.after: dict = {}
        for k, grams in enumerate(self.grams):
            for gram in grams:
                self.after.setdefault((k, gram[:-1]), []).append(gram)

    @staticmethod
    def gram(text: list, i: int, before: int) -> tuple:
        context = text[max(i - before, 0):i]
        return (*(["start"] if len(context) < before else []), *context, text[i])

    def shares(self, k: int, context: tuple) -> tuple[dict, float]:
        seen = {g[-1]: self.grams[k][g] for g in self.after.get((k, context), [])}
        total = sum(seen.values())
        kept = sum(self.discounts[k].get(c, 1) * c for c in seen.values())
        total += kept == total
        return {w: self.discounts[k].get(c, 1) * c / total for w, c in seen.items()}, 1 - kept / total if seen else 1.0

    def probability(self, text: list, i: int, k: int) -> float:
        """After k words; an unknown word is any that was never learnt."""
        if k < 0:
            return 1.0
        gram = self.gram(text, i, k)
        shares, left = self.shares(k, gram[:-1])
        if text[i] in shares:
            return shares[text[i]]
        if k == 0:
            return left
        return left / (1 - sum(self.probability([*text[:i], w], i, k - 1) for w in shares)) * self.probability(text, i, k - 1)


def made_up_texts() -> list[str | None]:
    rng = random.Random(4)
    usual = [" ".join(rng.choices("abcdefghijklmnop", weights=range(16, 0, -1), k=rng.randint(1, 30))) for _ in range(150)]
    return [*usual, None, "", " \n", "A b\x0bC  d", "never seen words", usual[0], usual[0], "x " * 3000]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_equals_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 500)
    monkeypatch.setattr(backoff, "PARTITION_TOKENS", 700)
    rows = [(i, t, i % 5 != 1, "x", 1, 2, 3) for i, t in enumerate(made_up_texts())] + [(None, "a b", None, "x", 1, 2, 3)]
    learnt = [words(t) for _, t, learn, *_ in rows if learn]
    plain = Plain(learnt, order)
    size = sum(map(len, learnt))
    got = {r.doc_id: r for r in backoff.backoff_scores(spark.createDataFrame(rows, SCHEMA), F.col("learn"), order).collect()}
    assert len(got) == len(rows)
    for doc_id, text, learn, *_ in rows:
        row, tokens = got[doc_id], words(text)
        counts = [plain.grams[0][(w,)] for w in tokens]
        assert (row.learnt, row.n_tokens, row.n_known, row.train_tokens) == (bool(learn), len(tokens), sum(c > 0 for c in counts), size)
        assert row.base_score == pytest.approx(sum(math.log10((c + 0.5) / (size + 0.5 * (len(plain.known) + 1))) for c in counts))
        assert row.score == pytest.approx(sum(math.log10(plain.probability(tokens, i, order - 1)) for i in range(len(tokens))))


def test_probabilities_sum_to_one():
    texts = [words(t) for t in made_up_texts()]
    plain = Plain(texts, 3)
    for context in (["a", "b"], ["p", "p"], ["never", "a"], []):
        total = sum(plain.probability([*context, w], len(context), 2) for w in [*plain.known, "unknown"])
        assert total == pytest.approx(1)


def test_empty_tables_and_nothing_learnt(spark):
    docs = spark.createDataFrame([(1, "a b", False, "", 1, 2, 3)], SCHEMA)
    row = backoff.backoff_scores(docs, F.col("learn")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
    assert not backoff.backoff_scores(docs.where("false"), F.col("learn")).collect()


def test_rows_between_tasks_are_small():
    """Spark keeps whole rows in memory, so an n-gram and its count must take less than the 16 bytes of two plain numbers."""
    rng = np.random.default_rng(1)
    keys = rng.integers(-2**63, 2**63, 200_000)[rng.zipf(1.3, 500_000) % 200_000]
    asked = backoff._asked(7, keys, [np.ones(len(keys), bool)], 10)
    assert asked.num_rows == 10
    assert asked.nbytes < 8 * len(np.unique(keys))


@pytest.mark.parametrize("values", [[], [5], [0, 1, 2**63 - 1, -2**63, -1]])
def test_packed_numbers_come_back(values):
    for kind in (np.int64, np.float64):
        numbers = np.array(values, kind)
        assert np.array_equal(backoff._unpacked(backoff._packed(numbers), kind), numbers)
