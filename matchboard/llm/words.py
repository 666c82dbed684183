"""Words, word hashes and word shingles of whole text columns, computed with numpy.

A word is a run of characters other than the ASCII white space ``[\\x20\\x09-\\x0D]``,
with A-Z lower-cased. Texts are read straight from Arrow buffers, a few megabytes at a
time, so memory does not grow with a batch. Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C13
_MODULUS = 1 << 64

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base % _MODULUS, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string array as (first row, bytes, offsets into them).

    A chunk holds about ``size`` bytes, or one longer text. Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every word: a polynomial over its bytes, from one running sum."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LETTER[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    inverse = _powers(pow(_BASE, -1, _MODULUS), len(data))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_sets(texts: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For every row, in order: its number and the sorted distinct hashes of its k-word shingles.

    A text of fewer than k words has one shingle, its whole sequence; a text without
    words has none.
    """
    factors = mix(np.arange(1, k + 1, dtype=np.uint64)) | np.uint64(1)
    for first, data, offsets in text_chunks(texts):
        starts, ends, before = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        windows = np.zeros(max(0, len(words) - k + 1), dtype=np.uint64)
        for i, factor in enumerate(factors):
            windows += words[i : i + len(windows)] * factor
        windows = mix(windows)
        for i in range(len(offsets) - 1):
            a, b = before[i], before[i + 1]
            if b - a >= k:
                yield first + i, np.unique(windows[a : b - k + 1])
            elif b > a:
                short = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield first + i, mix(short[None])
            else:
                yield first + i, windows[:0]
