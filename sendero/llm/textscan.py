"""Vectorised text scanning for Arrow tasks: words, windows and lines as 64-bit hashes.

Everything here works on the UTF-8 bytes of an Arrow string column with numpy,
without one Python object per word. A word is a maximal run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_RNG = np.random.default_rng(20260301)
_SALT = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256)
_FOLD[65:91] += 32

WORD_SALT = np.where(SPACE, np.uint64(0), _SALT)
FOLDED_WORD_SALT = WORD_SALT[_FOLD]
LINE_SALT = np.where(np.arange(256) == 10, np.uint64(0), _SALT)


class Texts(NamedTuple):
    """Some consecutive rows of a column: the first row, their byte offsets and bytes."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Word positions in the bytes of some texts, each word's row and hash."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def powers(n: int, step: np.uint64 = _STEP) -> np.ndarray:
    """The first ``n`` powers of an odd constant, modulo 2**64."""
    out = np.full(max(n, 1), step, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into runs of rows of about ``chunk_bytes``; a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1)
        last = min(last, n)
        own = offsets[first:last + 1]
        yield Texts(first, own - own[0], data[own[0]:own[-1]])
        first = last


def hash_spans(salted: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next; bytes with salt 0 behind a span's end do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    salted = salted[starts[0]:]
    starts = starts - starts[0]
    lengths = np.diff(starts, append=len(salted))
    place = np.arange(len(salted)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(salted * powers(int(lengths.max()))[place], starts))


def words_of(texts: Texts, fold_case: bool = False) -> Words:
    """Every word of the texts; with ``fold_case``, A-Z hash like a-z."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    space = SPACE[data]
    before = np.concatenate([[True], space[:-1]])
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.concatenate([space[1:], [True]])
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    salted = (FOLDED_WORD_SALT if fold_case else WORD_SALT)[data]
    return Words(starts, ends, row, hash_spans(salted, starts))


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(size + 1, np.uint64(0xD1342543DE82EF95))[1:]):
        total += words.hashes[k:k + n] * factor
    inside = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return mix(total[inside]), inside


def keyed(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes that differ between rows, so that equal spans of two texts stay apart."""
    return mix(hashes + mix(row.astype(np.uint64) * _STEP + np.uint64(1)))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def per_row(row: np.ndarray, rows: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Counts, or sums of ``weights``, by row."""
    return np.bincount(row, weights=weights, minlength=rows).astype(np.int64)
