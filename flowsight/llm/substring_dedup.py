"""Removal of passages that an earlier document already holds.

Documents are compared by windows of 13 consecutive words.  A count-min sketch first tells
which windows can occur more than once at all; a second pass over the texts groups exactly
those windows and finds the first document of each.  Words covered by a window that starts
in a document with a smaller id are removed.

To fill the sketch sparingly, a window is counted by its anchor, the smallest hash among its
seven-word grams.  Neighbouring windows mostly share one, and equal windows always do, so
the estimate of an anchor is never below the count of any window that has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsight.llm.repeat_sketch import RepeatSketch, build_sketch, sketch_bits
from flowsight.llm.words import mix, offsets, text_blocks, window_hashes, within_rows, word_hashes
from flowsight.session import saved

WINDOW = 13
_GRAM = 7
_KEYS_PER_BYTE = 0.045
_SECOND_FACTOR = 0xA0761D6478BD642F
_ALL = -1  # in place of window positions: every window of the text


def remove_repeated_passages(docs: DataFrame, most_sketch_bits: int = 28) -> DataFrame:
    """``docs`` (doc_id bigint, text, any others) with n_words, n_removed and kept_text for text.

    ``kept_text`` has the words that stay, joined by one space.  The sketch takes at most
    2^(``most_sketch_bits`` - 2) bytes, on the driver and in each worker; that suffices for
    about 2^``most_sketch_bits`` words times three.  With more words the result is the same,
    but more windows are grouped exactly.

    A null text has no words and gives an empty ``kept_text``.  Rows with a null doc_id
    neither lose words nor take any from others.  Rows that share a doc_id do not take words
    from each other.  Clashing extra columns n_words, n_removed and kept_text are replaced.
    """
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    texts = keyed.filter("text is not null and doc_id is not null").select("doc_id", "_key", "text")
    sketch = build_sketch(texts, _sketch_keys, sketch_bits(texts, _KEYS_PER_BYTE, most_sketch_bits))
    shared = docs.sparkSession.sparkContext.broadcast(sketch)

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.maybe_repeated(_text_keys(batch))))

    def windows_of(distinct: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches):
                if not distinct:
                    block = block.filter(pa.array(~shared.value.maybe_repeated(_text_keys(block))))
                yield _suspicious_windows(block, shared.value)

        return run

    # A text that may have copies is compared once, for the copy with the smallest id.
    copied = saved(texts.mapInArrow(copies, texts.schema), "copied-texts")
    distinct = saved(copied.groupBy("text", "_key").agg(F.min("doc_id").alias("doc_id")), "distinct-texts")
    firsts = distinct.select(F.md5("text").alias("digest"), F.col("doc_id").alias("first"))
    later_copies = copied.withColumn("digest", F.md5("text")).join(firsts, "digest").filter("doc_id > first")

    schema = "doc_id bigint, _key bigint, at int, hash bigint, check int"
    windows = texts.mapInArrow(windows_of(False), schema).union(
        distinct.select("doc_id", "_key", "text").mapInArrow(windows_of(True), schema)
    )
    first = windows.groupBy("hash", "check").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    later = windows.join(first.filter("first < last").drop("last"), ["hash", "check"]).filter("doc_id > first")
    covered = later.groupBy("doc_id", "_key").agg(F.collect_list("at").alias("_starts"))
    covered = covered.union(later_copies.select("doc_id", "_key", F.array(F.lit(_ALL))).distinct())
    added = StructType.fromDDL("n_words bigint, n_removed bigint, kept_text string")
    others = [c for c in docs.columns if c not in ("text", *added.names)]
    schema = StructType(docs.select(*others).schema.fields + added.fields)
    keyed = keyed.select(*others, "_key", "text")

    def with_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield block.filter(pa.array(_has_repeats(block, shared.value)))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            block = block.filter(pa.array(~_has_repeats(block, shared.value))).drop_columns(["_key"])
            yield from _without_windows([block.append_column("_starts", pa.nulls(block.num_rows, pa.list_(pa.int32())))])

    # Only texts that may lose words are shuffled to meet their windows.
    touched = keyed.mapInArrow(with_repeats, keyed.schema).join(covered, ["doc_id", "_key"], "left")
    cut = touched.select(*others, "text", "_starts").mapInArrow(_without_windows, schema)
    return cut.union(keyed.mapInArrow(whole, schema))


def _anchors(words: np.ndarray) -> np.ndarray:
    """For each window position the smallest gram hash in the window."""
    grams = window_hashes(words, _GRAM)
    n = max(0, len(words) - WINDOW + 1)
    low = grams[:n].copy()
    for j in range(1, WINDOW - _GRAM + 1):
        np.minimum(low, grams[j : j + n], out=low)
    return low


def _text_keys(block: pa.RecordBatch) -> np.ndarray:
    return mix(block.column("_key").to_numpy().view(np.uint64))


def _sketch_keys(block: pa.RecordBatch) -> np.ndarray:
    """A key for each whole text, and the anchors, once for each run of windows that share one."""
    words, first = word_hashes(block.column("text"))
    at = np.flatnonzero(within_rows(first, WINDOW))
    low = _anchors(words)[at]
    new = np.ones(len(at), bool)
    new[1:] = (low[1:] != low[:-1]) | (np.diff(at) > 1)
    return np.concatenate([_text_keys(block), low[new]])


def _has_repeats(block: pa.RecordBatch, sketch: RepeatSketch) -> np.ndarray:
    """True for each row whose text, or a window of it, may occur more than once."""
    words, first = word_hashes(block.column("text"))
    at = np.flatnonzero(within_rows(first, WINDOW))
    at = at[sketch.maybe_repeated(_anchors(words)[at])]
    found = sketch.maybe_repeated(_text_keys(block))
    found[np.searchsorted(first, at, "right") - 1] = True
    return found


def _suspicious_windows(block: pa.RecordBatch, sketch: RepeatSketch) -> pa.RecordBatch:
    """The windows of a block that may occur more than once, with two independent hashes."""
    words, first = word_hashes(block.column("text"))
    at = np.flatnonzero(within_rows(first, WINDOW))
    at = at[sketch.maybe_repeated(_anchors(words)[at])]
    row = np.searchsorted(first, at, "right") - 1
    columns = [
        block.column("doc_id").to_numpy()[row],
        block.column("_key").to_numpy()[row],
        (at - first[row]).astype(np.int32),
        window_hashes(words, WINDOW)[at].view(np.int64),
        (window_hashes(words, WINDOW, _SECOND_FACTOR)[at] >> np.uint64(33)).astype(np.int32),
    ]
    return pa.record_batch([pa.array(x) for x in columns], ["doc_id", "_key", "at", "hash", "check"])


def _without_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        text = block.column("text")
        at = offsets(text)
        data = text.buffers()[2]
        starts = block.column("_starts")
        n_words, n_removed, kept = [], [], []
        for i in range(len(text)):
            words = data[int(at[i]) : int(at[i + 1])].to_pybytes().split() if at[i] < at[i + 1] else []
            n_words.append(len(words))
            if starts[i].is_valid:
                steps = np.zeros(len(words) + 1, np.int64)
                begin = np.unique(starts[i].values.to_numpy())
                if begin[:1] == _ALL:
                    begin = np.arange(max(0, len(words) - WINDOW + 1))
                steps[begin] += 1
                steps[np.minimum(begin + WINDOW, len(words))] -= 1
                words = list(compress(words, np.cumsum(steps[:-1]) == 0))
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        out = block.drop_columns(["text", "_starts"])
        yield pa.record_batch(
            [*out.columns, pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            [*out.schema.names, "n_words", "n_removed", "kept_text"],
        )
