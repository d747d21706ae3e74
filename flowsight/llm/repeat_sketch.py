"""A count-min sketch that tells which 64-bit keys of a large table may occur more than once.

Each task counts its own keys, sends the occupied cells slice by slice, and the slices are
added up in parallel.  Only one bit a cell remains: whether at least two keys fell into it.
A key that truly repeats always finds its bits set; a single key finds them set by chance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.llm.words import text_blocks

SLICE_BITS = 16
_FACTORS = (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F)
_FLUSH = 4_000_000
COMMON = 32


class RepeatSketch:
    """``depth`` rows of 2^``bits`` one-bit cells; set where two or more keys were counted.

    ``common`` has one bit for eight cells of the first row, set where one of them is far fuller.
    """

    def __init__(self, bits: int, depth: int, cells: np.ndarray, common: np.ndarray):
        self.bits, self.depth, self.cells, self.common = bits, depth, cells, common

    def maybe_common(self, keys: np.ndarray) -> np.ndarray:
        """True for all keys that occurred ``COMMON`` times or more, and a few others."""
        return _bit(self.common, _cells(keys, 0, self.bits) >> np.uint64(3))

    def maybe_repeated(self, keys: np.ndarray) -> np.ndarray:
        """False only for keys that occurred at most once."""
        found = np.ones(len(keys), bool)
        for row in range(self.depth):
            found &= _bit(self.cells, _cells(keys, row, self.bits))
        return found


def _bit(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    own = (keys * np.uint64(_FACTORS[row])) >> np.uint64(64 - bits)
    return own + np.uint64(row << bits)


def sketch_bits(df: DataFrame, keys_per_byte: float, most: int) -> int:
    """Cells a row, as a power of two: about eight for each expected key, at most 2^``most``."""
    size = df.agg(F.sum(F.octet_length("text").cast("double"))).first()[0] or 0
    return min(most, max(SLICE_BITS, math.ceil(math.log2(8 * size * keys_per_byte + 1))))


def build_sketch(df: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], bits: int, depth: int = 2, most: int = 2, flush: int = _FLUSH) -> RepeatSketch:
    """Count the keys that ``keys_of`` finds in each block of ``df`` (text, any others).

    ``depth`` is 1 or 2.  The result has depth * 2^(bits - 3) bytes whatever the size of the table, so it can be sent to
    every worker.  A table with more keys than cells only lets more single keys pass.
    ``most`` is how often a task tells of a key in the same cell: 2 to find repeated keys, ``COMMON``
    to tell common ones as well.  A task holds about ``flush`` keys at a time.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, n = [], 0
        for block in text_blocks(batches):
            kept.append(keys_of(block))
            n += len(kept[-1])
            if n >= flush:
                yield _occupied(np.concatenate(kept), bits, depth, most)
                kept, n = [], 0
        if n:
            yield _occupied(np.concatenate(kept), bits, depth, most)

    def merge(slices: pd.DataFrame) -> pd.DataFrame:
        counts = np.bincount(np.frombuffer(b"".join(slices["cells"]), np.uint16), minlength=1 << SLICE_BITS)
        full = counts.reshape(-1, 8).max(axis=1) >= COMMON
        bits = [[np.packbits(x, bitorder="little").tobytes()] for x in (counts > 1, full)]
        return pd.DataFrame({"slice": slices["slice"][:1], "cells": bits[0], "common": bits[1]})

    schema = "slice int, cells binary"
    merged = df.mapInArrow(partial, schema).groupBy("slice").applyInPandas(merge, f"{schema}, common binary")
    cells, common = np.zeros((depth << bits) >> 3, np.uint8), np.zeros((depth << bits) >> 6, np.uint8)
    width = (1 << SLICE_BITS) >> 3
    for batch in merged.toArrow().to_batches():  # at most one row of 9 KB for each slice
        for whole, size, name in ((cells, width, "cells"), (common, width >> 3, "common")):
            for part, packed in zip(batch.column("slice").to_pylist(), batch.column(name)):
                whole[part * size : (part + 1) * size] = np.frombuffer(packed.as_buffer(), np.uint8)
    return RepeatSketch(bits, depth, cells, common[: 1 << (bits - 6)])


def _occupied(keys: np.ndarray, bits: int, depth: int, most: int) -> pa.RecordBatch:
    """The cells that the keys fall into, each named up to ``most`` times, as one row a slice."""
    cell = np.sort(np.concatenate([_cells(keys, row, bits) for row in range(depth)]))
    keep = np.ones(len(cell), bool)
    keep[most:] = cell[most:] != cell[:-most]
    cell = cell[keep]
    part = cell >> np.uint64(SLICE_BITS)
    begins = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    ends = np.r_[begins, len(cell)].astype(np.int32) * 2
    data = (cell & np.uint64((1 << SLICE_BITS) - 1)).astype(np.uint16)
    binary = pa.BinaryArray.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    return pa.record_batch([pa.array(part[begins].astype(np.int32)), binary], ["slice", "cells"])
