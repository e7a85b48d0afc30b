"""Word and word-sequence hashes of whole Arrow text columns, without a Python loop over words.

Hashes are prefix sums of byte values times powers of an odd constant, modulo 2**64. The hash of
any stretch is a difference of two sums, scaled back to its start, so every word and every
sequence of k words costs the same few array operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: ASCII characters other than digits and letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


@dataclass
class WordChunk:
    """Consecutive rows of a column: `hashes` of their words and, per row, where its words start."""

    first_row: int
    hashes: np.ndarray
    offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _scales(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps)
    return _powers[:n], _inverses[:n]


def _stretches(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _scales(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_chunks(texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = SPACES) -> Iterator[WordChunk]:
    """Hashes of the words (runs of bytes that are not `gaps`: space and \\t\\n\\v\\f\\r), about CHUNK_BYTES at a time.

    A null text has no words. A text longer than a chunk makes a chunk of its own.
    """
    texts = texts.fill_null("")
    if not len(texts):
        return
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield _chunk(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], row, fold_case, gaps)
        row = last


def _chunk(data: np.ndarray, bounds: np.ndarray, first_row: int, fold_case: bool, gaps: np.ndarray) -> WordChunk:
    inside = ~gaps[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[bounds] = True
    starts_here, ends_here = inside.copy(), inside.copy()
    starts_here[1:] &= ~inside[:-1] | edges[1:-1]
    ends_here[:-1] &= ~inside[1:] | edges[1:-1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    hashes = _stretches((_FOLDED if fold_case else _BYTES)[data], starts, ends)
    return WordChunk(first_row, hashes, np.searchsorted(starts, bounds))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` consecutive words, by the run's first word."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _stretches(words, starts, starts + length)
