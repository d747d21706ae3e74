"""Collocations: phrases of several words that occur together far more often than by chance.

All phrase lengths are counted at once.  Each word opens one window, the longest that can still
be part of a frequent phrase, padded behind it; only these windows are counted.  A ROLLUP over
their columns then sums the counts of ever shorter beginnings, which gives every shorter phrase,
every word and the number of all words.

A phrase can only be frequent if its words and its pairs of neighbours are.  Windows end where
that fails, so most words add to very few rows.  Frequent words and pairs are told apart by
bitmaps of bounded size; where these err, a window is longer than needed, and counts stay exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.llm.words import SPACES, mix, row_of_word, text_blocks, text_bytes, word_hashes, word_starts
from flowsight.session import saved

UNKNOWN = "und"
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True
_SEPARATORS = SPACES | _PIECE_ENDS
_MOST_BITS = 28
_BLOCK, _FLUSH = 2 << 20, 1_500_000


def mine_phrases(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, absorb: int = 100) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``docs`` has lang and text; a null text is empty, a null lang ``und``.  A-Z count as a-z.
    Phrases of 2 to ``longest`` words (2 at least) lie between punctuation marks or line ends
    and occur ``a`` >= ``least`` times among the ``n`` words of their language.  Each is cut in
    two where floor(1000 * a * n / (l * r)) is lowest, l and r being the counts of the parts;
    ties go to the shorter beginning.  Phrases inside a longer one that has at least ``absorb``
    percent of their count are left out.  Equal scores are ordered by count, then phrase.
    Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").withColumn("lang_key", F.xxhash64("lang"))
    keyed = texts.select("lang_key", "text")
    words = keyed.mapInArrow(_distinct_words, "lang_key bigint, id bigint, word string, n bigint")
    words = words.groupBy("lang_key", "id", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    words = saved(words.select("lang_key", "id", "word", _word_key("lang_key", "id").alias("key")), "words")
    is_word = _key_filter(words)
    pairs = keyed.mapInArrow(_pair_counter(is_word), "key bigint, n bigint")
    pairs = saved(pairs.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("key"), "pairs")

    places = [f"w{i}" for i in range(longest)]
    schema = ", ".join(f"{c} bigint" for c in ["lang_key", *places, "n"])
    windows = keyed.mapInArrow(_window_counter(is_word, _key_filter(pairs), longest), schema)
    counts = windows.rollup("lang_key", *places).agg(F.sum("n").alias("f"))
    # Zero pads a window; null stands for a column that the ROLLUP has summed over.
    phrase = F.array_compact(F.array(*places))
    counts = counts.select("lang_key", phrase.alias("ids"), "f").filter(F.col("lang_key").isNotNull() & ~F.array_contains("ids", F.lit(0)))
    counts = saved(counts.filter((F.col("f") >= least) | (F.size("ids") == 0)), "phrases")

    scored = _best_cuts(counts)
    kept = _without_parts(scored, longest, absorb)
    names = texts.select("lang_key", "lang").distinct()
    spelled = kept.select("lang_key", "ids", F.posexplode("ids").alias("at", "id")).join(words, ["lang_key", "id"])
    spelled = spelled.groupBy("lang_key", "ids").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    spelled = spelled.select("lang_key", "ids", F.array_join("parts.word", " ").alias("phrase"))
    best = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    named = kept.join(spelled, ["lang_key", "ids"]).join(names, "lang_key")
    ranked = named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _best_cuts(counts: DataFrame) -> DataFrame:
    """(lang_key, ids, a, l, r, n, score) of each phrase at its lowest-scoring cut."""
    total = counts.filter(F.size("ids") == 0).select("lang_key", F.col("f").alias("n"))
    cuts = counts.filter(F.size("ids") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
    cuts = cuts.select("lang_key", "ids", F.col("f").alias("a"), "k", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.expr("slice(ids, k + 1, size(ids))").alias("tail"))
    part = lambda ids, name: counts.select("lang_key", F.col("ids").alias(ids), F.col("f").alias(name))
    cuts = cuts.join(part("head", "l"), ["lang_key", "head"]).join(part("tail", "r"), ["lang_key", "tail"]).join(total, "lang_key")
    wide = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000 * ({wide('a')} * {wide('n')})) div ({wide('l')} * {wide('r')})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang_key", "ids", "a", "n").agg(lowest).select("lang_key", "ids", "a", "cut.l", "cut.r", "n", "cut.score")


def _without_parts(phrases: DataFrame, longest: int, absorb: int) -> DataFrame:
    """Phrases that lie in no longer one with ``absorb`` percent of their count."""
    def inside(size: int) -> F.Column:
        starts = F.sequence(F.lit(1), F.size("ids") - size + 1)
        return F.when(F.size("ids") > size, F.transform(starts, lambda at: F.slice("ids", at, F.lit(size))))

    inner = [inside(size) for size in range(2, longest)]
    if not inner:
        return phrases
    parts = F.explode(F.flatten(F.array_compact(F.array(*inner))))
    covered = phrases.select("lang_key", parts.alias("ids"), F.col("a").alias("outer")).groupBy("lang_key", "ids").agg(F.max("outer").alias("outer"))
    share = F.col("outer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * absorb
    return phrases.join(covered, ["lang_key", "ids"], "left").filter(F.col("outer").isNull() | ~share).drop("outer")


def _word_key(lang: str, word: str) -> F.Column:
    """One number for a word of a language; tasks get the same by ``_Tokens.keys``."""
    return F.col(lang).bitwiseXOR(F.col(word))


def _key_filter(rows: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test that every ``key`` of ``rows`` (a hash) passes, and a sixteenth of other keys at most.

    It takes up to 32 MB.  Beyond 16 million keys more others pass.
    """
    bits = min(_MOST_BITS, max(16, math.ceil(math.log2(16 * rows.count() + 1))))
    cell = F.shiftrightunsigned("key", 64 - bits) + 1
    parts = rows.groupBy(F.bitmap_bucket_number(cell).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bitmap"))
    width = 1 << 12
    bitmap = np.zeros(max(width, 1 << (bits - 3)), np.uint8)
    for row in parts.toLocalIterator():  # at most 2^13 rows of 4 KB
        bitmap[(row["part"] - 1) * width : row["part"] * width] = np.frombuffer(row["bitmap"], np.uint8)

    def passes(keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - bits)
        return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return passes


class _Tokens:
    """Words of many texts: language, hash, and whether the next word belongs to the same piece."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.lang, self.word, self.joined = (np.concatenate(x) for x in zip(*parts))

    @property
    def keys(self) -> np.ndarray:
        return self.lang ^ self.word

    def pairs(self, is_word: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places where two frequent words follow each other, and the key of each pair."""
        known = is_word(self.keys)
        at = np.flatnonzero(self.joined[:-1] & known[:-1] & known[1:])
        return at, mix(self.keys[at] * np.uint64(3) + mix(self.word[at + 1]))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tokens]:
    parts, n = [], 0
    for block in text_blocks(batches, limit=_BLOCK):
        word, first = word_hashes(block.column("text"), True, _SEPARATORS)
        if not len(word):
            continue
        data, at = text_bytes(block.column("text"))
        starts, _ = word_starts(data, at, _SEPARATORS)
        joined = np.add.reduceat(_PIECE_ENDS[data], starts, dtype=np.int64) == 0
        joined[first[1:][first[1:] > 0] - 1] = False
        lang = block.column("lang_key").to_numpy().view(np.uint64)[row_of_word(first)]
        parts.append((lang, word, joined))
        n += len(word)
        if n >= _FLUSH:
            yield _Tokens(parts)
            parts, n = [], 0
    if parts:
        yield _Tokens(parts)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of each language in a block of texts, with its hash, spelling and count."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    for block in text_blocks(batches, limit=2 * _BLOCK):
        word, first = word_hashes(block.column("text"), True, _SEPARATORS)
        data, at = text_bytes(block.column("text"))
        starts, _ = word_starts(data, at, _SEPARATORS)
        lang = block.column("lang_key").to_numpy().view(np.uint64)[row_of_word(first)]
        _, some, n = np.unique(word ^ lang, return_index=True, return_counts=True)
        ends = np.flatnonzero(_SEPARATORS[data])
        ends = np.r_[ends, len(data)][np.searchsorted(ends, starts[some])]
        ends = np.minimum(ends, at[1:][row_of_word(first)[some]])
        text = lower[data].tobytes()
        spelled = pa.array([text[a:b] for a, b in zip(starts[some].tolist(), ends.tolist())], pa.binary()).cast(pa.string())
        columns = [_long(lang[some]), _long(word[some]), spelled, pa.array(n, pa.int64())]
        yield pa.record_batch(columns, ["lang_key", "id", "word", "n"])


def _pair_counter(is_word: Callable[[np.ndarray], np.ndarray]) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            keys, n = np.unique(tokens.pairs(is_word)[1], return_counts=True)
            yield pa.record_batch([_long(keys), pa.array(n, pa.int64())], ["key", "n"])

    return count


def _window_counter(is_word: Callable, is_pair: Callable, longest: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _tokens(batches):
            at, keys = tokens.pairs(is_word)
            follows = np.zeros(len(tokens.word) + longest, bool)
            follows[at] = is_pair(keys)
            inside = is_word(tokens.keys)
            word, places = np.r_[tokens.word, np.zeros(longest, np.uint64)], []
            for i in range(longest):
                places.append(np.where(inside, word[i : i + len(inside)], np.uint64(0)))
                inside &= follows[i : i + len(inside)]
            identity = tokens.lang.copy()
            for word in places:
                identity = mix(identity * np.uint64(3) + word)
            _, some, n = np.unique(identity, return_index=True, return_counts=True)
            columns = [_long(x[some]) for x in (tokens.lang, *places)]
            yield pa.record_batch([*columns, pa.array(n, pa.int64())], ["lang_key", *(f"w{i}" for i in range(longest)), "n"])

    return count


def _long(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))
