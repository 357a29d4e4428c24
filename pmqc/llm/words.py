"""Vectorised words, word hashes and shingles over Arrow text columns.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
All functions work on the UTF-8 buffers of a whole batch with numpy, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB],
                 dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the n + 1 offsets of the rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(bounds):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_chunks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


@dataclass
class Words:
    hashes: np.ndarray  # 64-bit hash of each word
    rows: np.ndarray  # row of each word
    firsts: np.ndarray  # first word of each row, and the total at the end


def hash_words(data: np.ndarray, offsets: np.ndarray, characters: int | None = None, bare: bool = False) -> Words:
    """Hash every word: a polynomial over its bytes, read off one running sum.

    With ``characters``, only the first so many characters of a word count. With
    ``bare``, punctuation at the edges of words is left out, typographic quotes and
    dashes included, and a word of nothing else is none.
    """
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    space = SPACE[data]
    begins = np.zeros(n + 1, dtype=bool)
    begins[offsets] = True
    before = np.empty(n, dtype=bool)
    before[0] = True
    before[1:] = space[:-1]
    starts = np.flatnonzero(~space & (before | begins[:n]))
    after = np.empty(n, dtype=bool)
    after[-1] = True
    after[:-1] = space[1:]
    ends = np.flatnonzero(~space & (after | begins[1:])) + 1
    if bare:
        outer = space | PUNCTUATION[data]
        marks = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        outer[(marks[:, None] + np.arange(3)).ravel()] = True
        inner = np.flatnonzero(~outer)
        low, high = np.searchsorted(inner, starts), np.searchsorted(inner, ends)
        low, high = low[low < high], high[low < high]
        starts, ends = inner[low], inner[high - 1] + 1
    if characters is not None:
        heads = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(characters, n))
        ends = np.minimum(ends, heads[np.searchsorted(heads, starts) + characters])
    powers = np.full(n, _BASE, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[LOWER[data]] * powers, out=sums[1:])
    powers[:] = _BASE_INVERSE
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = mix((sums[ends] - sums[starts]) * powers[starts])
    firsts = np.searchsorted(starts, offsets)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    return Words(hashes, rows, firsts)


def shingle_runs(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, and their rows.

    A row with fewer than ``width`` words has its whole sequence as its one
    shingle; a row without words has none.
    """
    n, counts = len(words.hashes), np.diff(words.firsts)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(n) - words.firsts[words.rows]
    size = np.minimum(counts[words.rows], width)
    total = size.astype(np.uint64)
    for k in range(width):
        factor = _STEP[k % len(_STEP)] + np.uint64(2 * (k // len(_STEP)))
        term = np.zeros(n, dtype=np.uint64)
        term[: max(n - k, 0)] = words.hashes[k:] * factor
        total += np.where(k < size, term, np.uint64(0))
    full = place + size <= counts[words.rows]
    return mix(total[full]), words.rows[full]


def shingles(words: Words, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their rows, ordered by row and hash."""
    total, rows = shingle_runs(words, width)
    order = np.lexsort((total, rows))
    total, rows = total[order], rows[order]
    new = np.ones(len(total), dtype=bool)
    new[1:] = (total[1:] != total[:-1]) | (rows[1:] != rows[:-1])
    return total[new], rows[new]
