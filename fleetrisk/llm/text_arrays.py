"""Whole columns of text as NumPy arrays: words and word shingles without a Python loop over words.

A word is a run of characters other than the space and U+0009 to U+000D. All of
these are single bytes in UTF-8, so words are found in the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_WORD = np.ones(256, dtype=bool)
_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_VALUE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices holding about ``most`` bytes of ``column``; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each text begins (one more entry for the end). Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and where each text's words begin in that list."""
    inside = _WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words begin. ``lower`` folds A-Z."""
    starts, ends, words = word_spans(data, bounds)
    values = _BYTE_VALUE[_LOWER[data] if lower else data] * _powers(_BASE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(values)])
    return mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts]), words


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words of one text; the whole text if it has fewer."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total + hashes[k : k + count])
    return total


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted set of shingle hashes of every text, with A-Z folded."""
    hashes, words = word_hashes(*utf8(texts), lower=True)
    return [np.unique(shingle_hashes(hashes[a:b], size)) for a, b in zip(words[:-1], words[1:], strict=True)]
