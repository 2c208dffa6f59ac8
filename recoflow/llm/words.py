"""Vectorised word and shingle hashing over Arrow text columns.

Texts are taken as UTF-8 bytes: A-Z count as a-z unless case is kept, and a
word is a longest run of bytes other than space and the control characters 9
to 13. Every word gets
a 64-bit hash without creating a Python string: the bytes are mapped to random
64-bit values, summed with weights that are powers of an odd number, and the
sum of one word is cut out of the running total. All arithmetic is modulo
2**64, where an odd number has an inverse, so a word hashes alike wherever it
stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20250101).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


def _bytes(*values: int) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


# What may stand between words: white space, or any ASCII sign that is no letter or digit.
SPACE = _bytes(32, 9, 10, 11, 12, 13)
SIGNS = _bytes(*(b for b in range(128) if not chr(b).isalnum()))
MARKS = SIGNS & ~SPACE
_PLAIN = ~SIGNS & (np.arange(256) < 128)
# What stands between lines.
LINE_BREAK = _bytes(10)


class Words(NamedTuple):
    """The words of some texts, in order.

    hashes: one 64-bit hash per word. starts, ends: byte positions in ``data``.
    first: for text i, its words are first[i] up to first[i + 1].
    """

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base), dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = _powers(_BASE, n), _powers(_INVERSE, n)
    return _UP, _DOWN


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a text column; null counts as empty."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``max_bytes`` of text; a longer text is a range by itself."""
    _, offsets = text_buffers(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def split_words(column: pa.Array, keep_case: bool = False, gaps: np.ndarray = SPACE, marks_apart: bool = False) -> Words:
    """Find and hash all words of all texts of a column; ``gaps`` tells which bytes separate words.

    With ``marks_apart``, a word also ends where an ASCII mark follows an ASCII letter or digit.
    """
    data, offsets = text_buffers(column)
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(gaps[data], out=inside[:n])
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1] if n else begins[1:]
    edges = offsets[1:-1]
    edges = edges[edges < n]
    begins[edges] = inside[edges]
    stops = inside[:n] & ~inside[1:]
    if marks_apart:
        before = np.flatnonzero(_PLAIN[data[:-1]] & MARKS[data[1:]])
        stops[before] = begins[before + 1] = True
    starts = np.flatnonzero(begins)
    last = offsets[1:-1] - 1
    last = last[last >= 0]
    stops[last] = inside[last]
    ends = np.flatnonzero(stops) + 1
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    values = _BYTE_VALUES if keep_case else _FOLDED_VALUES
    np.cumsum(values[data] * up[:n], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): one hash per run of ``size`` words of each text.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    w, first = words.hashes, words.first
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(counts)), made)
    at = np.arange(out_first[-1]) - out_first[text] + first[text]
    length = np.minimum(counts, size)[text]
    total = np.zeros(len(at), dtype=np.uint64)
    padded = np.concatenate([w, np.zeros(size, np.uint64)])
    short = length < size
    for k in range(size):
        word = padded[at + k]
        if short.any():
            word = np.where(k < length, word, np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total + length.astype(np.uint64)), out_first


def distinct_per_text(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) with each text's values sorted and each value once."""
    hashes = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the set of word shingles of each text; see ``shingle_hashes``."""
    return distinct_per_text(*shingle_hashes(split_words(column), size))
