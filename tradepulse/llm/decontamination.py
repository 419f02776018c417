"""Documents that hold a benchmark item, in full and up to a few edits."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.corpus import documents
from tradepulse.sources.tables import read_table

EDIT_SHARE = 0.05
# Shorter items must occur unchanged and as whole words, as they would otherwise be found by chance.
SHORT_CHARS = 40
BLOCK_CHARS = 4_000_000

LEAKS = "array<struct<item_id:long,distance:int,start:int>>"


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items: item_id, text."""
    return read_table(spark, tables_dir, "benchmark")


def normalised(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """`item` cut into edits + 1 pieces with their places: `edits` edits leave one untouched."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def symbol_masks(item: str) -> dict[str, int]:
    """For each character, the places of `item` that hold it, as bits."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Fewest edits between an item and any part of `text`, and where that part ends.

    Bit-parallel: one column of the edit table is held as two integers of vertical steps.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, score = full, 0, length
    best, end = length, 0
    for i, c in enumerate(text):
        equal = masks.get(c, 0)
        vertical = equal | down
        level = (((equal & up) + up) ^ up) | equal
        plus, minus = down | (full & ~(level | up)), up & level
        if plus & top:
            score += 1
        elif minus & top:
            score -= 1
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | (full & ~(vertical | plus)), plus & vertical
        if score < best:
            best, end = score, i + 1
    return best, end


def _finder(items: list[tuple[int, str]], edit_share: float) -> Callable[[str | None], list[dict]]:
    """Finds the items in a text."""
    index: dict[str, list[tuple[int, int]]] = {}
    known = []
    for item_id, item in items:
        edits = int(len(item) * edit_share) if len(item) >= SHORT_CHARS else 0
        for at, piece in pieces(item, edits):
            index.setdefault(piece, []).append((len(known), at))
        known.append((item_id, item, edits, symbol_masks(item)))

    def cut_off(plain: str, start: int, item: str) -> bool:
        """Whether a short item stands inside longer words."""
        around = plain[max(start - 1, 0):start + 1], plain[start + len(item) - 1:start + len(item) + 1]
        return len(item) < SHORT_CHARS and any(len(pair) == 2 and pair.isalnum() for pair in around)

    automaton = ahocorasick.Automaton()
    for piece, places in index.items():
        automaton.add_word(piece, (len(piece), places))
    automaton.make_automaton()

    def find(text: str | None) -> list[dict]:
        plain = normalised(text)
        starts: dict[int, set[int]] = {}
        for end, (size, places) in automaton.iter(plain):
            for k, at in places:
                starts.setdefault(k, set()).add(end + 1 - size - at)
        found = []
        for k, places in starts.items():
            item_id, item, edits, masks = known[k]
            best = (edits + 1, 0)
            for start in sorted(places):
                if cut_off(plain, start, item):
                    continue
                if plain.startswith(item, max(start, 0)):
                    best = min(best, (0, start))
                elif best[0] > 0:
                    low = max(start - edits, 0)
                    distance, end = best_match(masks, len(item), plain[low:start + len(item) + edits])
                    best = min(best, (distance, max(low + end - len(item), 0)))
            if best[0] <= edits:
                found.append({"item_id": item_id, "distance": best[0], "start": best[1]})
        return found

    return find


def _leaks(items: list[tuple[int, str]], edit_share: float) -> Callable[[Column], Column]:
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _finder(items, edit_share) if items else lambda _: []
        for texts in batches:
            yield texts.map(find, na_action=None)

    return F.pandas_udf(search, LEAKS)


def find_leaks(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """`docs` with `leaks`: the benchmark items that each text holds.

    An item counts as held when some part of the text differs from it by at most `edit_share`
    of its length in single-character edits, letter case and the width of white space aside.
    Each item is cut into one piece more than it may have edits, so that at least one piece
    occurs unchanged; exact hits of pieces are then verified by edit distance.

    Items of fewer than 40 characters are found only unchanged and as whole words, and empty ones
    never, since they would occur by chance. Items are sent to the tasks in blocks of about `block_chars` characters, so any number of them can be
    searched for, and documents are read once and not shuffled. Null and empty texts hold
    nothing; repeated rows get equal results; `leaks` replaces a column of that name.
    """
    plain = F.trim(F.regexp_replace(F.lower("text"), r"\s+", " "))
    filled = items.select("item_id", "text").where(plain != "")
    total = filled.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    found = []
    for k in range(blocks):
        block = filled.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        texts = [(r["item_id"], normalised(r["text"])) for r in block.collect()]
        found.append(_leaks([(i, t) for i, t in texts if t], edit_share)(F.col("text")))
    return docs.withColumn("leaks", F.concat(*found) if len(found) > 1 else found[0])


def find_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and benchmark item it holds: doc_id, item_id, distance, start."""
    leaks = find_leaks(documents(spark, tables_dir).select("doc_id", "text"), benchmark(spark, tables_dir))
    return leaks.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
