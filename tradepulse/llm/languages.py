"""Language of texts, word by word, by a linear-chain conditional random field trained here."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepulse.llm.corpus import BLANKS, documents

ROWS_PER_LANGUAGE = 400
SPAN_WORDS = 32
SPANS_PER_ROW = 3
CHAIN_WORDS = 64
BLOCK_CHARS = 4_000_000
BUCKETS = 1 << 18
WIDTH = 20
UNKNOWN = "und"


def word_features(words: np.ndarray) -> np.ndarray:
    """Feature numbers of lower-case words: one row each, 0 where a word has no such feature.

    Features are the word itself, its first and last one to three letters, and all runs of two
    and three letters. Of words over `WIDTH` characters the first ones count.
    """
    codes = np.ascontiguousarray(words.astype(f"U{WIDTH}")).view(np.uint32).reshape(len(words), WIDTH).astype(np.uint64)
    length = np.count_nonzero(codes, axis=1)
    columns = []

    def add(kind: int, parts: list[np.ndarray], present: np.ndarray) -> None:
        value = np.full(len(words), kind, np.uint64)
        for part in parts:
            value = (value ^ part) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        columns.append(np.where(present, value % np.uint64(BUCKETS - 1) + np.uint64(1), np.uint64(0)))

    add(1, list(codes.T), length > 0)
    rows = np.arange(len(words))
    for size in (1, 2, 3):
        add(10 + size, [codes[:, k] for k in range(size)], length >= size)
        add(20 + size, [codes[rows, np.maximum(length - 1 - k, 0)] for k in range(size)], length >= size)
    for size in (2, 3):
        for start in range(WIDTH - size + 1):
            add(30 + size, [codes[:, start + k] for k in range(size)], length >= start + size)
    return np.stack(columns, axis=1).astype(np.int32)


def posteriors(scores: np.ndarray, moves: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: each word's label probabilities, and expected moves.

    `scores` has (chain, word, label) and `moves` the scores of one label after another.
    `filled` is false for the padding after a chain's last word, which has no influence.
    """
    chains, steps, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        now = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        now = (backward[:, t + 1] * local[:, t + 1]) @ step.T
        backward[:, t] = np.where(filled[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
    each = forward * backward
    each /= each.sum(axis=2, keepdims=True)
    pairs = forward[:, :-1, :, None] * step * (local[:, 1:] * backward[:, 1:])[:, :, None, :]
    pairs /= np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
    return each, pairs[filled[:, 1:]].sum(axis=0)


def train(spans: list[tuple[str, list[str]]], rounds: int = 4, seed: int = 7) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels, feature weights and transition scores learnt from spans of (language, words), of
    up to `SPAN_WORDS` words each.

    Half of the training chains are code-switched: they join parts of two spans, mostly of
    different languages, so that transitions are learnt too. Gradients are the difference
    between observed and expected features, taken with AdaGrad steps.
    """
    rng = np.random.default_rng(seed)
    labels = sorted({lang for lang, words in spans if words})
    spans = [(labels.index(lang), words) for lang, words in spans if words]
    weights, moves = np.zeros((BUCKETS, len(labels)), np.float32), np.zeros((len(labels), len(labels)))
    if len(labels) < 2 or not spans:
        return labels, weights, moves
    known = {w: i for i, w in enumerate({w for _, words in spans for w in words})}
    # Shorter spans are padded with a word without features.
    features = np.pad(word_features(np.array(list(known))), ((0, 1), (0, 0)))
    data = np.array([[known[w] for w in words] + [len(known)] * (SPAN_WORDS - len(words)) for _, words in spans])
    length = np.array([len(words) for _, words in spans])
    langs = np.array([lang for lang, _ in spans])
    past, past_moves = np.full_like(weights, 1e-2), np.full_like(moves, 1.0)
    for _ in range(rounds):
        order, other = rng.permutation(len(data)), rng.permutation(len(data))
        for start in range(0, len(data), 64):
            a, b = order[start:start + 64], other[start:start + 64]
            cut = np.where(rng.random(len(a)) < 0.5, np.minimum(rng.integers(4, SPAN_WORDS - 4, len(a)), length[a]), SPAN_WORDS)
            first = np.arange(SPAN_WORDS) < cut[:, None]
            words, truth = np.where(first, data[a], data[b]), np.where(first, langs[a][:, None], langs[b][:, None])
            used = features[words]
            filled = words < len(known)
            each, pairs = posteriors(weights[used].sum(axis=2, dtype=np.float64), moves, filled)
            wrong = (np.eye(len(labels))[truth] - each) * filled[..., None]
            flat = used.reshape(-1)
            rows, where = np.unique(flat, return_inverse=True)
            spread = np.repeat(wrong.reshape(-1, len(labels)), used.shape[2], axis=0)
            step = np.stack([np.bincount(where, spread[:, k], len(rows)) for k in range(len(labels))], axis=1)
            step[rows == 0] = 0
            past[rows] += step**2
            weights[rows] += 0.2 * step / np.sqrt(past[rows])
            seen = np.zeros_like(moves)
            np.add.at(seen, (truth[:, :-1][filled[:, 1:]], truth[:, 1:][filled[:, 1:]]), 1)
            past_moves += (seen - pairs) ** 2
            moves += 0.2 * (seen - pairs) / np.sqrt(past_moves)
    return labels, weights, moves


def training_spans(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> list[tuple[str, list[str]]]:
    """Word spans of up to `rows_per_language` labelled rows of each language, chosen by a hash
    of their text; each row gives up to three spans of 32 words from across its text, or all of
    a shorter one. Runs of over `WIDTH` letters are cut into consecutive words."""
    chosen = Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    rows = (
        labelled.where("lang is not null and text is not null").select("lang", "text")
        .withColumn("place", F.row_number().over(chosen)).where(F.col("place") <= rows_per_language)
    )
    letters = F.regexp_replace(F.lower("text"), r"[^\p{L}\x20\x09-\x0D]+", "")
    short = F.regexp_replace(letters, rf"(\p{{L}}{{{WIDTH}}})(?=\p{{L}})", "$1 ")
    words = rows.select("lang", F.filter(F.split(short, BLANKS), lambda w: w != "").alias("words"))
    starts = [F.floor(F.greatest(F.size("words") - SPAN_WORDS, F.lit(0)) * k / SPANS_PER_ROW).cast("int") + 1 for k in range(SPANS_PER_ROW)]
    spans = words.select("lang", F.explode(F.array_distinct(F.array(*starts))).alias("start"), "words")
    cut = spans.select("lang", F.slice("words", F.col("start"), SPAN_WORDS).alias("words"))
    return sorted((r["lang"], r["words"]) for r in cut.collect())


class _Tagger:
    def __init__(self, model: tuple[list[str], np.ndarray, np.ndarray]):
        self.labels, self.weights, self.moves = model

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Mean label probabilities over the words with letters of each text; zeros if none."""
        lists = pc.utf8_split_whitespace(pc.fill_null(pc.utf8_lower(texts.cast(pa.large_string())), ""))
        owner, coded = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists).dictionary_encode()
        totals = np.zeros((len(texts), len(self.labels) + 1))
        if not len(coded):
            return totals[:, 1:]
        letters = pc.replace_substring_regex(coded.dictionary, r"[^\p{L}]+", "")
        # Runs of over `WIDTH` letters become consecutive words.
        parts = pc.split_pattern(pc.replace_substring_regex(letters, rf"(\p{{L}}{{{WIDTH}}})", r"\1 "), " ")
        bare = pc.list_flatten(parts).to_numpy(zero_copy_only=False).astype(f"U{WIDTH}")
        scores = np.concatenate([
            self.weights[word_features(bare[k:k + 20_000])].sum(axis=1, dtype=np.float32) for k in range(0, len(bare), 20_000)
        ])
        runs, sizes = coded.indices.to_numpy(), pc.list_value_length(parts).to_numpy()
        many = sizes[runs]
        words = np.repeat((np.cumsum(sizes) - sizes)[runs] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        owner = np.repeat(owner, many)
        lettered = (np.char.str_len(bare) > 0)[words]
        words, owner = words[lettered], owner[lettered]
        # Chains of up to 64 words; the last one of a text is padded with words of score 0.
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        opens = place % CHAIN_WORDS == 0
        chain = np.cumsum(opens) - 1
        first = np.flatnonzero(opens)
        for k in range(0, len(first), 5_000):
            low, high = first[k], first[k + 5_000] if k + 5_000 < len(first) else len(words)
            grid = np.zeros((chain[high - 1] - k + 1, CHAIN_WORDS, len(self.labels)))
            at = (chain[low:high] - k, place[low:high] % CHAIN_WORDS)
            grid[at] = scores[words[low:high]]
            filled = np.zeros(grid.shape[:2], bool)
            filled[at] = True
            each, _ = posteriors(grid, self.moves, filled)
            for label in range(len(self.labels)):
                totals[:, label + 1] += np.bincount(owner[low:high], each[..., label][at], len(texts))
            totals[:, 0] += np.bincount(owner[low:high], minlength=len(texts))
        return totals[:, 1:] / np.maximum(totals[:, :1], 1)


def identify_languages(docs: DataFrame, labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """`docs` with lang_pred and score, predicted from the whole text alone.

    A conditional random field gives every word the probability of each language, from the
    word, its affixes, its letter runs and its neighbours, so that code-switched text is seen
    as such. A text's language is the one with the largest mean probability, which is its
    score. The field is trained on the driver, on up to `rows_per_language` rows of `labelled`
    (text, lang) for each language; prediction runs where the rows are, without a shuffle.

    Null text and text without a letter give `und` and score 0, as does a model without
    labelled rows. Columns of these two names are replaced; all others are passed through.
    """
    model = train(training_spans(labelled, rows_per_language))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger = _Tagger(shared.value)
        for texts in batches:
            yield _predictions(tagger, texts)

    guess = F.arrow_udf(predict, "struct<lang:string,score:double>")(F.col("text"))
    return docs.withColumn("_guess", guess).withColumns(
        {"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}
    ).drop("_guess")


def _predictions(tagger: _Tagger, texts: pa.Array) -> pa.Array:
    langs, scores = [], []
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    blocks = np.searchsorted(sizes, np.arange(0, (sizes[-1] if len(sizes) else 0) + BLOCK_CHARS, BLOCK_CHARS))
    cuts = sorted({0, *blocks.tolist(), len(texts)})
    for low, high in zip(cuts, cuts[1:]):
        shares = tagger.shares(texts.slice(low, high - low)) if tagger.labels else np.zeros((high - low, 1))
        best = shares.argmax(axis=1)
        top = shares[np.arange(len(shares)), best]
        langs += [tagger.labels[b] if s > 0 else UNKNOWN for b, s in zip(best, top)]
        scores.append(np.minimum(top, 1.0))
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["lang", "score"])


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose label is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = documents(spark, tables_dir)
    return identify_languages(docs.select("doc_id", "text"), docs.where(~held_out())).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
