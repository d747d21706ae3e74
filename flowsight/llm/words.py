"""Words and word-window hashes of Arrow text columns, computed on whole NumPy blocks.

A word is a maximal run of bytes other than space and the control characters tab to
carriage return.  UTF-8 never uses those bytes inside a character, so words can be found on
the raw buffer of a column without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

_RANDOM = np.random.default_rng(20260302)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[SPACES] = 0
_BYTE_NO_CASE = _BYTE.copy()
_BYTE_NO_CASE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a block's text has at most ``limit`` bytes, or one row.

    Nulls in the text column become empty strings.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        text = batch.column(at).cast(pa.large_string()).fill_null("")
        batch = batch.set_column(at, column, text)
        ends = offsets(text)
        row = 0
        while row < len(text):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def offsets(text: pa.LargeStringArray) -> np.ndarray:
    """Start of every row in the byte buffer, and the end of the last."""
    return np.frombuffer(text.buffers()[1], np.int64, len(text) + 1, text.offset * 8)


def text_bytes(text: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, end to end, and the offsets of the rows in them."""
    at = offsets(text)
    if at[-1] == at[0]:
        return np.empty(0, np.uint8), at - at[0]
    return np.frombuffer(text.buffers()[2], np.uint8, int(at[-1] - at[0]), int(at[0])), at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_starts(data: np.ndarray, at: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Byte position of each word, and the index of each row's first word (one more at the end)."""
    solid = ~separators[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    first = at[:-1][at[:-1] < at[1:]]
    begins[first] = solid[first]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, at)


def word_hashes(
    text: pa.LargeStringArray, ignore_case: bool = False, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of all rows, and the index of each row's first word.

    ``ignore_case`` treats A-Z as a-z; ``separators`` tells for each byte whether it parts words.
    """
    data, at = text_bytes(text)
    starts, first = word_starts(data, at, separators)
    if not len(starts):
        return np.empty(0, np.uint64), first
    powers, inverse = _powers(len(data))
    value = np.where(separators, 0, _BYTE_NO_CASE if ignore_case else _BYTE).astype(np.uint64)
    terms = value[data] * powers[: len(data)]
    return mix(np.add.reduceat(terms, starts) * inverse[starts]), first


_POWERS: list[tuple[np.ndarray, np.ndarray]] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, kept for the next block."""
    if not _POWERS or len(_POWERS[0][0]) < n:
        _POWERS[:] = [tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (_BASE, _BASE_INVERSE))]
    return _POWERS[0]


def window_hashes(words: np.ndarray, width: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of ``width`` consecutive words from each position; windows may span rows."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total *= np.uint64(factor)
        total += words[j : j + n]
    return mix(total)


def within_rows(first: np.ndarray, width: int) -> np.ndarray:
    """True for each window position whose ``width`` words lie in one row."""
    n = int(first[-1])
    inside = np.ones(max(0, n - width + 1), bool)
    for end in np.unique(first[1:-1]):
        inside[max(0, end - width + 1) : end] = False
    return inside


def row_of_word(first: np.ndarray) -> np.ndarray:
    """Row number of each word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
