"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes.  A byte is predicted from the
longest context; one not seen there costs an escape and is predicted from the next shorter
one.  The statistics are frozen after training, so the code length of every byte after every
context seen can be worked out once, and a text is scored by adding up table entries.  The
language with the shortest code wins.

All 256 byte values count, so that any script can be learned.  Tables hold only what some
language has seen; the rest is put together from escapes and shorter contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsight.llm.words import text_blocks, text_bytes

ORDER = 3
TRAINING_DOCUMENTS = 4000
TRAINING_CHARACTERS = 20_000
UNKNOWN = "und"


@dataclass(frozen=True)
class ContextTable:
    """Bits by language for each of ``grams``, a context with its next byte, and to escape from each context."""

    grams: np.ndarray
    cost: np.ndarray
    contexts: np.ndarray
    escape: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """``tables`` has one table for each length of context, from none to ``ORDER`` bytes."""

    languages: list[str]
    tables: list[ContextTable]


def fit_language_model(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count the contexts of each language in ``docs`` (doc_id, text, lang).

    At most ``documents`` documents with a language serve, those with the smallest hash of
    doc_id, without texts of over 20,000 characters.  Rows with a null lang or text are
    passed over; without any usable row there are no languages.
    """
    usable = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (F.length("text") <= TRAINING_CHARACTERS))
    ids = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = usable.select("doc_id", "text", "lang").join(ids, "doc_id").orderBy("doc_id", "text", "lang").limit(documents).toPandas()
    languages = sorted(sample["lang"].unique())
    texts = {x: np.frombuffer("\n".join(["\n" * ORDER, *sample["text"][sample["lang"] == x]]).encode(), np.uint8) for x in languages}
    tables: list[ContextTable] = []
    for _ in range(ORDER + 1 if languages else 0):
        tables.append(_next_table(list(texts.values()), tables))
    return LanguageModel(languages, tables)


def _next_table(texts: list[np.ndarray], shorter: list[ContextTable]) -> ContextTable:
    """Bits of each byte after contexts one byte longer than the last of ``shorter``, by escape method C."""
    order = len(shorter)
    counts = [np.unique(_grams(text, order), return_counts=True) for text in texts]
    grams = np.unique(np.concatenate([found for found, _ in counts]))
    seen = np.zeros((len(grams), len(texts)))
    for language, (found, times) in enumerate(counts):
        seen[np.searchsorted(grams, found), language] = times
    contexts, first, of = np.unique(grams >> np.uint32(8), return_index=True, return_inverse=True)
    total, kinds = np.add.reduceat(seen, first), np.add.reduceat((seen > 0).astype(float), first)
    escape = -np.log2(np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0))
    known = -np.log2(np.maximum(seen, 1) / np.maximum(total + kinds, 1)[of])
    cost = np.where(seen > 0, known, escape[of] + _bits(shorter, grams, len(texts)))
    return ContextTable(grams, cost.astype(np.float32), contexts, escape.astype(np.float32))


def _grams(data: np.ndarray, order: int) -> np.ndarray:
    """Each run of ``order`` + 1 bytes as one number."""
    n = max(0, len(data) - order)
    grams = np.zeros(n, np.uint32)
    for j in range(order + 1):
        grams <<= np.uint32(8)
        grams |= data[j : j + n]
    return grams


def _bits(tables: list[ContextTable], grams: np.ndarray, languages: int) -> np.ndarray:
    """Bits by language of the last byte of each of ``grams`` after the longest context in ``tables``."""
    if not tables:
        return np.full((len(grams), languages), 8, np.float32)
    table = tables[-1]
    grams = grams & np.uint32((1 << 8 * len(tables)) - 1)
    at, found = _find(table.grams, grams)
    bits = table.cost[at]
    new = np.flatnonzero(~found)
    if len(new):
        at, found = _find(table.contexts, grams[new] >> np.uint32(8))
        bits[new] = _bits(tables[:-1], grams[new], languages) + np.where(found[:, None], table.escape[at], 0)
    return bits


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place in the sorted ``keys`` for each of ``wanted``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (text, any others) with lang_pred and score (0 to 1) in place of text.

    ``score`` is the winner's share when the mean code lengths of a text's bytes are turned
    into odds, at the weight of up to 50 bytes.  A text without a letter, null included, is
    ``und`` with score 0.  Columns of ``docs`` named like the added ones are replaced.
    """
    added = StructType.fromDDL("lang_pred string, score double")
    docs = docs.drop(*added.names)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text = block.column("text")
            bits, length = text_costs(shared.value, text)
            letter = pc.match_substring_regex(text, r"\p{L}").to_numpy(zero_copy_only=False)
            names = np.array([*shared.value.languages, UNKNOWN], object)
            if len(names) > 1:
                best = np.where(letter, bits.argmin(1), len(names) - 1)
                mean = (bits - bits.min(1, keepdims=True)) / np.maximum(length, 1)[:, None]
                score = np.where(letter, 1 / np.exp2(-mean * np.minimum(length, 50)[:, None]).sum(1), 0.0)
            else:
                best, score = np.zeros(len(text), int), np.zeros(len(text))
            rest = block.drop_columns(["text"])
            yield pa.record_batch([*rest.columns, pa.array(names[best], pa.string()), pa.array(score)], [*rest.schema.names, *added.names])

    schema = StructType(docs.drop("text").schema.fields + added.fields)
    return docs.mapInArrow(identify, schema)


def text_costs(model: LanguageModel, text: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Bits that each row's text takes in each language, and the bytes of the row.

    A text is coded as if line feeds stood before it.
    """
    data, at = text_bytes(text)
    n, k = len(at) - 1, len(model.languages)
    # ORDER line feeds before each row keep contexts from reaching into the row before.
    length = np.diff(at)
    padded = np.full(len(data) + ORDER * n, 10, np.uint8)
    places = np.arange(len(data)) + np.repeat(np.arange(n) * ORDER, length)
    padded[places + ORDER] = data
    bits = np.zeros((n, k))
    full = np.flatnonzero(length)
    if len(full) and k:
        costs = _bits(model.tables, _grams(padded, ORDER)[places], k)
        bits[full] = np.add.reduceat(costs, at[:-1][full], axis=0, dtype=np.float64)
    return bits, length
