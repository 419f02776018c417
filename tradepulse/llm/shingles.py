"""Word-shingle sets of whole texts, hashed in numpy straight from Arrow string buffers.

A word is a maximal run of bytes outside space and the control characters 0x09-0x0D; A-Z
count as a-z. A text's set holds the 64-bit hashes of its distinct runs of `width` words,
or of its whole word sequence when it has fewer words. Two different runs share a hash with
a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64
_BLOCK_BYTES = 500_000


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_BYTE_VALUES = _byte_values()
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """At least `count` powers of `base`; the table is kept and grows when a word is huge."""
    if len(_POWERS.get(base, ())) < count:
        table = np.full(max(2 * _BLOCK_BYTES, count), base, np.uint64)
        table[0] = 1
        _POWERS[base] = np.multiply.accumulate(table)
    return _POWERS[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of each word of one text's UTF-8 bytes, in order."""
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    out = []
    # Long texts are hashed in blocks of whole words, so the working arrays stay small.
    cuts = np.searchsorted(starts, np.arange(0, len(data) + _BLOCK_BYTES, _BLOCK_BYTES))
    for first, last in zip(cuts[:-1], cuts[1:]):
        if first == last:
            continue
        low, high = starts[first], ends[last - 1]
        terms = _BYTE_VALUES[data[low:high]] * _powers(_BASE, int(high - low))[:high - low]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        at = starts[first:last] - low
        inverse = _powers(pow(_BASE, -1, 2**64), int(high - low))
        out.append((sums[ends[first:last] - low] - sums[at]) * inverse[at])
    return mix(np.concatenate(out)) if out else np.zeros(0, np.uint64)


def shingle_set(data: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of one text; empty when it has no word."""
    words = word_hashes(data)
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
    return np.unique(mix(runs))


def text_bytes(texts: pa.Array) -> Iterator[np.ndarray]:
    """UTF-8 bytes of each text of an Arrow string column, without copying; null is empty."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    valid = texts.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(texts)):
        yield data[offsets[i]:offsets[i + 1]] if valid[i] else data[:0]
