"""The article text of web pages, by a recurrent network that labels every block of a page."""

from __future__ import annotations

import functools
import random
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.html_blocks import Block, blocks
from tradepulse.llm.page_layouts import example_page
from tradepulse.sources.tables import read_table

BUCKETS = 4096
HASHED = 12
FACTS = 6
HIDDEN = 16
TRAINING_PAGES = 2500
_WORD = re.compile(r"\w+|©")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw web pages: page_id, url, html."""
    return read_table(spark, tables_dir, "pages")


@functools.lru_cache(1_000_000)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % BUCKETS


def _hashes(block: Block) -> tuple[list[int], list[int]]:
    return [_bucket(name) for name in block.path], [_bucket(f"w{word}") for word in _WORD.findall(block.text.lower())]


def _facts(block: Block) -> list[float]:
    size = len(block.text)
    marks = sum(block.text.count(c) for c in ".,;:!?")
    return [np.log1p(size) / 5, block.linked, min(20 * marks / size, 2.0), float(size < 30), float(size > 200), 1.0]


class Labeller:
    """A bidirectional LSTM over the blocks of a page, with one logistic output for each block."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        inputs = 2 * HASHED + FACTS
        self.weights = {"path": rng.normal(0, 0.1, (BUCKETS, HASHED)), "word": rng.normal(0, 0.1, (BUCKETS, HASHED)),
                        "out": rng.normal(0, 0.3, (2 * HIDDEN + 1,))}
        for side in ("ahead", "back"):
            self.weights[side] = rng.normal(0, 0.25, (inputs + HIDDEN + 1, 4 * HIDDEN))
            self.weights[side][-1, HIDDEN:2 * HIDDEN] = 1.0

    def _inputs(self, batch: list[list[Block]]) -> tuple[np.ndarray, np.ndarray, list, list]:
        steps = max(len(page) for page in batch)
        values, mask = np.zeros((steps, len(batch), 2 * HASHED + FACTS)), np.zeros((steps, len(batch)))
        ids: tuple[list, list] = ([], [])
        where: tuple[list, list] = ([], [])
        for b, page in enumerate(batch):
            mask[:len(page), b] = 1
            for t, block in enumerate(page):
                values[t, b, 2 * HASHED:] = _facts(block)
                for k, hashed in enumerate(_hashes(block)):
                    ids[k].extend(hashed)
                    where[k].extend([(t * len(batch) + b, 1 / (len(hashed) if k else 4))] * len(hashed))
        flat = values.reshape(-1, values.shape[2])
        for k, name in enumerate(("path", "word")):
            if ids[k]:
                at = np.array(where[k])
                rows = self.weights[name][ids[k]] * at[:, 1:]
                for c in range(HASHED):
                    flat[:, k * HASHED + c] = np.bincount(at[:, 0].astype(int), rows[:, c], len(flat))
        return values, mask, list(ids), list(where)

    def _run(self, side: str, values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """One direction; a masked step keeps the state, so padding changes nothing."""
        steps, count, _ = values.shape
        hidden, cell = np.zeros((count, HIDDEN)), np.zeros((count, HIDDEN))
        out, kept = np.zeros((steps, count, HIDDEN)), []
        for t in range(steps) if side == "ahead" else range(steps - 1, -1, -1):
            joined = np.concatenate([values[t], hidden, np.ones((count, 1))], axis=1)
            gates = joined @ self.weights[side]
            gates[:, :3 * HIDDEN] = 1 / (1 + np.exp(-gates[:, :3 * HIDDEN]))
            gates[:, 3 * HIDDEN:] = np.tanh(gates[:, 3 * HIDDEN:])
            write, keep, show, new = np.split(gates, 4, axis=1)
            m = mask[t][:, None]
            before, cell = cell, m * (keep * cell + write * new) + (1 - m) * cell
            hidden = m * show * np.tanh(cell) + (1 - m) * hidden
            out[t] = hidden
            kept.append((t, joined, gates, before, cell))
        return out, kept

    def _back_run(self, side: str, kept: list, mask: np.ndarray, slope: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Adds the slope of the inputs and returns that of the weights."""
        total = np.zeros_like(self.weights[side])
        later, later_cell = np.zeros_like(slope[0]), np.zeros_like(slope[0])
        for t, joined, gates, before, cell in reversed(kept):
            m = mask[t][:, None]
            write, keep, show, new = np.split(gates, 4, axis=1)
            here, curve = later + slope[t], np.tanh(cell)
            d_cell = m * here * show * (1 - curve**2) + later_cell
            d_gates = m * np.concatenate([
                d_cell * new * write * (1 - write), d_cell * before * keep * (1 - keep), here * curve * show * (1 - show),
                d_cell * write * (1 - new**2),
            ], axis=1)
            total += joined.T @ d_gates
            d_joined = d_gates @ self.weights[side].T
            inputs[t] += d_joined[:, :inputs.shape[2]]
            later = d_joined[:, inputs.shape[2]:-1] + (1 - m) * here
            later_cell = m * d_cell * keep + (1 - m) * d_cell
        return total

    def probabilities(self, batch: list[list[Block]]) -> list[np.ndarray]:
        """For each page, how likely each of its blocks is part of the article."""
        values, mask, _, _ = self._inputs(batch)
        both = np.concatenate([self._run("ahead", values, mask)[0], self._run("back", values, mask)[0]], axis=2)
        score = 1 / (1 + np.exp(-(both @ self.weights["out"][:-1] + self.weights["out"][-1])))
        return [score[:len(page), b] for b, page in enumerate(batch)]

    def learn(self, batch: list[list[Block]], truth: list[list[bool]], past: dict[str, np.ndarray], rate: float) -> None:
        """One AdaGrad step on the logistic loss, by backpropagation through all blocks."""
        values, mask, ids, where = self._inputs(batch)
        ahead, kept_ahead = self._run("ahead", values, mask)
        back, kept_back = self._run("back", values, mask)
        both = np.concatenate([ahead, back, np.ones((*mask.shape, 1))], axis=2)
        wanted = np.zeros_like(mask)
        for b, labels in enumerate(truth):
            wanted[:len(labels), b] = labels
        error = (1 / (1 + np.exp(-(both @ self.weights["out"]))) - wanted) * mask / mask.sum()
        slopes = {"out": np.einsum("tb,tbh->h", error, both)}
        inner, inputs = error[:, :, None] * self.weights["out"][:-1], np.zeros_like(values)
        slopes["ahead"] = self._back_run("ahead", kept_ahead, mask, inner[:, :, :HIDDEN], inputs)
        slopes["back"] = self._back_run("back", kept_back, mask, inner[:, :, HIDDEN:], inputs)
        flat = inputs.reshape(-1, inputs.shape[2])
        for k, name in enumerate(("path", "word")):
            slopes[name] = np.zeros_like(self.weights[name])
            if ids[k]:
                at = np.array(where[k])
                np.add.at(slopes[name], ids[k], flat[at[:, 0].astype(int), k * HASHED:(k + 1) * HASHED] * at[:, 1:])
        for name, slope in slopes.items():
            past[name] = past.get(name, 1e-8) + slope**2
            self.weights[name] -= rate * slope / np.sqrt(past[name])


@functools.cache
def trained_labeller(count: int = TRAINING_PAGES, rounds: int = 3, seed: int = 5) -> Labeller:
    """A labeller trained on `count` made-up example pages; the same for the same arguments."""
    rng = random.Random(seed)
    examples = [(blocks(page), labels) for page, labels in (example_page(rng) for _ in range(count))]
    examples = sorted(((b, labels) for b, labels in examples if b and len(b) == len(labels)), key=lambda x: len(x[0]))
    batches = [examples[k:k + 32] for k in range(0, len(examples), 32)]
    model, past = Labeller(seed), {}
    for _ in range(rounds):
        rng.shuffle(batches)
        for batch in batches:
            model.learn([b for b, _ in batch], [labels for _, labels in batch], past, 0.08)
    return model


def _texts(model: Labeller, raw: list[str | None], batch_blocks: int = 20_000) -> list[str]:
    parsed = [blocks(page) if isinstance(page, str) else [] for page in raw]
    order = sorted((i for i, page in enumerate(parsed) if page), key=lambda i: len(parsed[i]))
    out, start = [""] * len(raw), 0
    while start < len(order):
        # Pages of like length run together; the padded batch has a bounded number of blocks.
        end = start + 1
        while end < len(order) and len(parsed[order[end]]) * (end + 1 - start) <= batch_blocks:
            end += 1
        chosen = order[start:end]
        for i, scores in zip(chosen, model.probabilities([parsed[i] for i in chosen])):
            out[i] = "\n".join(b.text for b, s in zip(parsed[i], scores) if s >= 0.5)
        start = end
    return out


def extract_main_text(raw: DataFrame, training_pages: int = TRAINING_PAGES) -> DataFrame:
    """`raw` pages with `main_text`: the article without what surrounds it.

    A page is cut into blocks, and a network that reads the whole sequence in both directions,
    by tag paths with class names, hashed words, length, links and punctuation, says for each
    block whether it belongs to the article. Blocks keep all their text and stand one to a line.

    The network is trained on example pages made up from common layouts, so it needs no labels
    and depends on no input. Null and empty pages give an empty text. Rows are independent;
    `main_text` replaces a column of that name, and all other columns are passed through.
    """
    model = raw.sparkSession.sparkContext.broadcast(trained_labeller(training_pages))

    def extract(texts: pd.Series) -> pd.Series:
        return pd.Series(_texts(model.value, texts.tolist()), dtype=object)

    return raw.withColumn("main_text", F.pandas_udf(extract, "string")(F.col("html")))


def extract_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    found = extract_main_text(pages(spark, tables_dir).select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
