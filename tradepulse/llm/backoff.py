"""Language-model scores of documents under a Katz backoff model learnt from the same corpus.

Documents are read in blocks of up to some million words. Tables of n-grams and of contexts are
partitioned by hash. A block sends each of its distinct n-grams once, with what it adds to the
count, to the partition that holds it, and gets the total back; so no n-gram is too frequent for
one partition, and the tables may grow with the corpus. Arrays travel as packed bytes: Spark sorts
and buffers whole rows, so their size decides how much memory a task takes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepulse.llm.corpus import documents, stored
from tradepulse.llm.shingles import mix, text_bytes, word_hashes

ORDER = 2
BLOCK_BYTES = 8_000_000
PARTITION_TOKENS = 2_000_000
TRUSTED = 6  # counts from here on are not discounted

# Hashes that stand for the end of a text, and for what comes before its first word.
_END, _START = np.uint64(1), np.uint64(2)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_ASKED = "part long, block long, keys binary, shares array<binary>"
_ANSWER = "block long, part long, totals array<binary>, profile array<double>"


def _runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Where runs of one value start and end; values are 0 or more."""
    cuts = np.flatnonzero(np.diff(values, prepend=-1, append=-1))
    return list(zip(cuts[:-1], cuts[1:]))


def _packed(numbers: np.ndarray) -> bytes:
    """The size in bytes, then the lowest byte of each number, the next ones and so on, compressed."""
    data = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type[np.number]) -> np.ndarray:
    values = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(values, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: texts as places in the block's list of distinct word hashes, most frequent first."""
    for batch in batches:
        sizes = [len(data) for data in text_bytes(batch.column("text"))]
        for start, end in _runs(np.cumsum(sizes) // BLOCK_BYTES):
            part = batch.slice(start, end - start)
            texts = [np.append(word_hashes(data), _END) for data in text_bytes(part.column("text"))]
            words, tokens, often = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
            order = np.argsort(-often, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            lengths = np.array([len(text) for text in texts], np.int32)
            columns = {c: pa.ListArray.from_arrays([0, len(part)], part.column(c)) for c in ("doc_id", "learnt")}
            columns |= {"n_tokens": pa.array([len(tokens)]), "lengths": pa.array([_packed(lengths)])}
            columns |= {"words": pa.array([_packed(words[order])]), "tokens": pa.array([_packed(rank.astype(np.uint32)[tokens])])}
            yield pa.RecordBatch.from_pydict(columns)


class _Block:
    """The n-grams of one block of documents."""

    def __init__(self, row: pa.Table):
        self.lengths = _unpacked(row.column("lengths")[0].as_py(), np.int32)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.words = _unpacked(row.column("words")[0].as_py(), np.uint64)[_unpacked(row.column("tokens")[0].as_py(), np.uint32)]
        self.learnt = np.repeat(row.column("learnt").combine_chunks().values.to_numpy(zero_copy_only=False), self.lengths)

    def keys(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the n-gram that ends at each word, and of the words before that one in it."""
        context = np.zeros(len(self.words), np.uint64)
        for _ in range(order - 1):
            context = np.roll(mix(context * _FACTOR + self.words), 1)
            context[self.starts] = _START
        return mix(context * _FACTOR + self.words).view(np.int64), context.view(np.int64)


def _asked(block: int, keys: np.ndarray, shares: list[np.ndarray], parts: int) -> pa.Table:
    """What a block sends to each partition: steps between its distinct keys in order, and their summed shares."""
    distinct, place = np.unique(keys, return_inverse=True)
    sums = [np.bincount(place, share, len(distinct)) for share in shares]
    part = ((distinct >> 32) + 2**31) * parts >> 32
    spans = _runs(part)
    return pa.table({
        "part": pa.array(part[[a for a, _ in spans]]), "block": pa.array([block] * len(spans), pa.int64()),
        "keys": pa.array([_packed(np.diff(distinct[a:b], prepend=0)) for a, b in spans], pa.binary()),
        "shares": pa.array([[_packed(s[a:b]) for s in sums] for a, b in spans], pa.list_(pa.binary())),
    })


def _counted(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of n-grams; and how many there are, how many occur 1, 2, ... times, and all occurrences."""
    often = np.bincount(np.minimum(sums[0], TRUSTED + 1).astype(int), minlength=TRUSTED + 2)
    return sums, np.array([often[1:].sum(), *often[1:TRUSTED + 1], sums.sum()], float)


def _weighed(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of contexts, and the factor on shorter n-grams that makes probabilities sum to 1.

    A context whose counts are all trusted counts one occurrence more, to leave room for new words.
    """
    total, kept, below = sums
    total = total + (kept == total)
    return np.stack([total, np.where(sums[0] > 0, (1 - kept / total) / (1 - below), 1.0)]), np.zeros(0)


def _answers(asked: DataFrame, judge: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each block and partition, what `judge` makes of the sums over all blocks of its keys."""

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        keys = [np.cumsum(_unpacked(steps.as_py(), np.int64)) for steps in rows.column("keys")]
        cuts = np.cumsum([0, *map(len, keys)])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        shares = zip(*rows.column("shares").to_pylist())
        sums = [np.bincount(place, np.concatenate([_unpacked(s, np.float64) for s in share]), len(distinct)) for share in shares]
        totals, profile = judge(np.stack(sums))
        return pa.table({
            "block": rows.column("block"), "part": rows.column("part"),
            "totals": pa.array([[_packed(t[place[a:b]]) for t in totals] for a, b in zip(cuts[:-1], cuts[1:])], pa.list_(pa.binary())),
            "profile": pa.array([profile] + [profile[:0]] * (len(rows) - 1), pa.list_(pa.float64())),
        })

    return stored(asked.groupBy("part").applyInArrow(answer, _ANSWER), "backoff")


def good_turing(often: np.ndarray) -> np.ndarray:
    """Discount factors for counts from 0 to 6 or more, from how many n-grams occur 1 to 6 times.

    Where too few n-grams make a factor leave (0, 1), half an occurrence is taken off instead.
    """
    r = np.arange(1, TRUSTED)
    with np.errstate(divide="ignore", invalid="ignore"):
        common = TRUSTED * often[-1] / often[0]
        factors = ((r + 1) * often[1:] / often[:-1] / r - common) / (1 - common)
    if not np.all((factors > 0) & (factors < 1)):
        factors = (r - 0.5) / r
    return np.concatenate(([0.0], factors, [1.0]))


class _Model:
    """Discounts of each order and totals of single words. All else is in the answers a block got:
    arrays by order, of the counts of its n-grams, and of totals and weights of its contexts."""

    def __init__(self, profiles: list[np.ndarray]):
        self.discounts = [good_turing(profile[1:-1]) for profile in profiles]
        self.distinct, self.tokens = profiles[0][0], profiles[0][-1]
        often, factors = profiles[0][1:TRUSTED], self.discounts[0][1:TRUSTED]
        kept = self.tokens - np.sum((1 - factors) * np.arange(1, TRUSTED) * often)
        self.total = self.tokens + (kept == self.tokens)
        self.unknown = 1 - kept / self.total if self.tokens else 1.0

    def count(self, block: _Block, answers: dict[str, np.ndarray], order: int) -> tuple[np.ndarray, np.ndarray]:
        """How often the n-gram at each word was learnt, and its discount."""
        count = answers[f"grams {order}"][0][np.unique(block.keys(order)[0], return_inverse=True)[1]]
        return count, self.discounts[order - 1][np.minimum(count, TRUSTED).astype(int)]

    def probability(self, block: _Block, answers: dict[str, np.ndarray], order: int) -> np.ndarray:
        """Probability of each word after the order - 1 words before it."""
        if order == 0:
            return np.full(len(block.words), self.unknown)
        count, discount = self.count(block, answers, order)
        total, weight = self.total, 1.0
        if order > 1:
            place = np.unique(block.keys(order)[1], return_inverse=True)[1]
            total, weight = answers[f"contexts {order}"][:, place]
        shorter = self.probability(block, answers, order - 1)
        return np.where(count > 0, discount * count / np.maximum(total, 1), weight * shorter)


def _with_answers(blocks: DataFrame, answers: list[DataFrame], use: Callable[[pa.Table, dict[str, np.ndarray]], pa.Table], schema: str) -> DataFrame:
    """`use` of each block and the answers it got so far."""
    steps = answers[0]
    for step in answers[1:]:
        steps = steps.union(step)

    def together(block: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("step", "ascending"), ("part", "ascending")])
        parts: dict[str, list[np.ndarray]] = {}
        for step, totals in zip(rows.column("step").to_pylist(), rows.column("totals")):
            parts.setdefault(step, []).append(np.stack([_unpacked(t, np.float64) for t in totals.as_py()]))
        return use(block, {step: np.concatenate(arrays, axis=1) for step, arrays in parts.items()})

    return blocks.groupBy("block").cogroup(steps.select("step", "block", "part", "totals").groupBy("block")).applyInArrow(together, schema)


def backoff_scores(docs: DataFrame, learnt: Column, order: int = ORDER) -> DataFrame:
    """The log10 probability of each text under a model of the texts for which `learnt` holds.

    Words are what stands between white space, with A-Z in lower case; one end mark follows the
    last word and counts as a word. An n-gram that was learnt has its discounted share of its
    context's occurrences; any other takes what the discounts left over, in proportion to the
    probability after one word less. All words never learnt are one unknown word.

    Null text counts as empty and has an end mark only. A null `learnt` is false. Repeated rows
    count each time. With nothing to learn from, every score is 0. Words and n-grams are told
    apart by 64-bit hashes. Other columns are ignored.

    Returns doc_id, learnt, n_tokens, n_known (words that were learnt), train_tokens (all words
    learnt), base_score (of single words, with half an occurrence added to each) and score.
    """
    rows = docs.select("doc_id", F.coalesce(learnt, F.lit(False)).alias("learnt"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id array<{id_type}>, learnt array<boolean>, n_tokens long, lengths binary, words binary, tokens binary"
    blocks = stored(rows.mapInArrow(_read_blocks, schema).withColumn("block", F.monotonically_increasing_id()), "backoff")
    tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
    parts = int(tokens // PARTITION_TOKENS) + 1

    answers, profiles = [], []
    for k in range(1, order + 1):

        def send_grams(batches: Iterator[pa.RecordBatch], k: int = k) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    row = pa.table(batch.slice(i, 1))
                    block = _Block(row)
                    yield from _asked(row.column("block")[0].as_py(), block.keys(k)[0], [block.learnt], parts).to_batches()

        counts = _answers(blocks.mapInArrow(send_grams, _ASKED), _counted)
        sums = counts.select(F.posexplode("profile")).groupBy("pos").agg(F.sum("col").alias("n")).orderBy("pos").collect()
        profiles.append(np.array([r["n"] for r in sums] or [0.0] * (TRUSTED + 2)))
        answers.append(counts.withColumn("step", F.lit(f"grams {k}")))
    model = _Model(profiles)

    for k in range(2, order + 1):

        def send_contexts(row: pa.Table, known: dict[str, np.ndarray], k: int = k) -> pa.Table:
            block = _Block(row)
            count, discount = model.count(block, known, k)
            below = model.probability(block, known, k - 1) / np.maximum(count, 1)
            shares = [block.learnt, block.learnt * discount, block.learnt * below]
            return _asked(row.column("block")[0].as_py(), block.keys(k)[1], shares, parts)

        asked = _with_answers(blocks, answers, send_contexts, _ASKED)
        answers.append(_answers(asked, _weighed).withColumn("step", F.lit(f"contexts {k}")))

    def score(row: pa.Table, known: dict[str, np.ndarray]) -> pa.Table:
        block = _Block(row)
        count = model.count(block, known, 1)[0]
        single = (count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
        found = {
            "doc_id": row.column("doc_id").combine_chunks().values, "learnt": row.column("learnt").combine_chunks().values,
            "n_tokens": block.lengths.astype(np.int64), "n_known": np.add.reduceat((count > 0).astype(int), block.starts),
            "train_tokens": np.full(len(block.lengths), int(model.tokens)),
            "base_score": np.add.reduceat(np.log10(single), block.starts),
            "score": np.add.reduceat(np.log10(model.probability(block, known, order)), block.starts),
        }
        return pa.table(found)

    result = f"doc_id {id_type}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_answers(blocks, answers, score, result)


def backoff_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model learnt from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = backoff_scores(documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
