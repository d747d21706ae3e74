"""Quality rules for documents, with their lines labelled as content or boilerplate.

Simple counts reject documents that are very short or mostly repetition.  For the others a
linear-chain conditional random field labels the lines: each line votes by its features,
neighbouring lines tend to agree, and the Viterbi path gives the most likely labelling.  The
share of words in content lines decides whether the document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsight.llm.words import SPACES, mix, text_blocks, text_bytes, window_hashes, within_rows, word_hashes, word_starts

MIN_WORDS = 20
REPEAT_WINDOW = 8
MOST_REPEATED = 30
CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2000
TRAINING_CHARACTERS = 20_000

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = ~(_LETTER | _DIGIT | SPACES)
_POINT = (_BYTES & 0xC0) != 0x80
_LINE_BYTE = np.random.default_rng(8).integers(1, 2**63, 256, dtype=np.uint64)
N_FEATURES = 9


@dataclass(frozen=True)
class LineModel:
    """Weights of the random field; a positive line score speaks for content.

    ``scale`` holds mean and deviation of each feature, ``weights`` their votes, ``bias`` the
    vote of any line, and ``agree`` what two neighbours with the same label add.
    """

    scale: np.ndarray
    weights: np.ndarray
    bias: float
    agree: float

    def votes(self, features: np.ndarray) -> np.ndarray:
        return (features - self.scale[0]) / self.scale[1] @ self.weights + self.bias


@dataclass
class _Counts:
    """Counts for each row of a block, and for each of its lines that has a word."""

    words: np.ndarray
    chars: np.ndarray
    symbols: np.ndarray
    repeated: np.ndarray
    same_lines: np.ndarray
    line_row: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def judge_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` (text, any others) with n_words, counts, base_failed and kept added.

    Added are n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (bigint),
    base_failed, content_share (of words, null without words) and kept.  A null or blank
    text has no words and is rejected.  Columns of ``docs`` with these names are replaced.
    """
    added = StructType.fromDDL(
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
        " base_failed boolean, content_share double, kept boolean"
    )
    docs = docs.drop(*added.names)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "_text"):
            c = _count(block.column("_text"))
            failed = (c.words < MIN_WORDS) | (100 * c.repeated > MOST_REPEATED * c.words)
            content = viterbi(model, c.features, c.line_row)
            good = np.bincount(c.line_row, c.line_words * content, len(c.words))
            share = good / np.maximum(c.words, 1)
            columns = [c.words, c.chars, c.symbols, c.same_lines, c.repeated]
            yield pa.record_batch(
                [
                    *block.drop_columns(["_text"]).columns,
                    *(pa.array(x.astype(np.int64)) for x in columns),
                    pa.array(failed),
                    pa.array(share, mask=c.words == 0),
                    pa.array(~failed & (share >= CONTENT_SHARE)),
                ],
                [*(n for n in block.schema.names if n != "_text"), *added.names],
            )

    # The text is passed twice where it is to be returned, because blocks turn nulls into ''.
    schema = StructType(docs.schema.fields + added.fields)
    return docs.withColumn("_text", F.col("text")).mapInArrow(judge, schema)


def viterbi(model: LineModel, features: np.ndarray, row: np.ndarray) -> np.ndarray:
    """1 for content lines and 0 for boilerplate on the best path of each row's lines.

    Only the lead of content over boilerplate is kept from line to line: a label changes
    where the lead exceeds what agreement with the neighbour is worth.
    """
    agree = model.agree
    label = np.zeros(len(row), np.int8)
    lead, leads, before = 0.0, [], -1
    for vote, own in zip(model.votes(features).tolist(), row.tolist()):
        lead = vote + (max(-agree, min(agree, lead)) if own == before else 0.0)
        leads.append(lead)
        before = own
    after, following = 0, -1
    for i in range(len(leads) - 1, -1, -1):
        own = row[i]
        pull = (agree if after else -agree) if own == following else 0.0
        after = int(leads[i] + pull >= 0)
        label[i] = after
        following = own
    return label


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, rounds: int = 150) -> LineModel:
    """Fit the random field on documents whose quality (1 good, 0 bad) ``labels`` tells.

    All lines of a document take its label.  At most ``documents`` labelled documents serve,
    those with the smallest hash of doc_id, without texts of over 20,000 characters.
    """
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").filter(F.length("text") <= TRAINING_CHARACTERS)
    sample = texts.join(known, "doc_id").orderBy("doc_id", "text").limit(documents).toPandas()
    if sample["quality"].nunique() < 2:
        return LineModel(np.array([[0.0] * N_FEATURES, [1.0] * N_FEATURES]), np.zeros(N_FEATURES), 1.0, 0.0)
    c = _count(pa.array(sample["text"], pa.large_string()))
    scale = np.array([c.features.mean(0), c.features.std(0) + 1e-6])
    return _fit(((c.features - scale[0]) / scale[1]), c.line_row, sample["quality"].to_numpy() > 0, scale, rounds)


def _fit(x: np.ndarray, row: np.ndarray, good: np.ndarray, scale: np.ndarray, rounds: int) -> LineModel:
    """Gradient ascent on the likelihood, by forward and backward passes over all rows at once."""
    first = np.searchsorted(row, np.arange(len(good)))
    length = np.bincount(row, minlength=len(good))
    rows = np.flatnonzero(length)
    rows = rows[np.argsort(-length[rows], kind="stable")]
    steps = [first[rows[: int((length[rows] > t).sum())]] + t for t in range(length.max())]
    theta, agree, bias = np.zeros(x.shape[1]), 0.1, 0.0
    truth = good[row].astype(float)
    momentum = np.zeros(x.shape[1] + 2)
    for _ in range(rounds):
        vote = x @ theta + bias
        ahead, back = np.zeros(len(x)), np.zeros(len(x))
        carry = lambda lead: np.logaddexp(lead + agree, 0) - np.logaddexp(lead, agree)
        for t, at in enumerate(steps):
            ahead[at] = vote[at] + (carry(ahead[at - 1]) if t else 0)
        for t in range(len(steps) - 1, 0, -1):
            at = steps[t]
            back[at - 1] = carry(vote[at] + back[at])
        likely = 1 / (1 + np.exp(-(ahead + back)))
        linked = np.flatnonzero(row[1:] == row[:-1])
        a, b = ahead[linked], vote[linked + 1] + back[linked + 1]
        same = np.logaddexp(a + b, 0) + agree
        alike = np.exp(same - np.logaddexp(same, np.logaddexp(a, b)))
        miss = truth - likely
        slope = np.r_[x.T @ miss, miss.sum(), (1 - alike).sum()] / len(x) - np.r_[0.01 * theta, 0, 0.01 * agree]
        momentum = 0.9 * momentum + slope
        theta, bias, agree = theta + 0.3 * momentum[:-2], bias + 0.3 * momentum[-2], max(0.0, agree + 0.3 * momentum[-1])
    return LineModel(scale, theta, float(bias), float(agree))


def _count(text: pa.LargeStringArray) -> _Counts:
    data, at = text_bytes(text)
    n = len(at) - 1
    starts, first = word_starts(data, at)
    words = np.diff(first)
    lines = np.union1d(at[:-1], np.flatnonzero(data == 10) + 1)
    lines = lines[lines < len(data)]
    ends = np.r_[lines[1:], len(data)]

    def sums(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, lines, dtype=np.int64) if len(lines) else np.zeros(0, np.int64)

    row = np.searchsorted(at, lines, "right") - 1
    line_words = np.diff(np.searchsorted(starts, np.r_[lines, len(data)]))
    full = line_words > 0
    symbols, chars = sums(_SYMBOL[data]), sums((_POINT & ~SPACES)[data])
    letters, uppers, digits, marks = (sums(x[data]) for x in (_LETTER, _UPPER, _DIGIT, _MARK))

    hashes, _ = word_hashes(text)
    windows = window_hashes(hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(within_rows(first, REPEAT_WINDOW))
    own = mix(windows[inside] + np.repeat(np.arange(n), words)[inside].astype(np.uint64))
    ordered = np.sort(own)
    twice = inside[np.isin(own, ordered[1:][ordered[1:] == ordered[:-1]])]
    covered = np.zeros(len(starts) + 1, np.int64)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + REPEAT_WINDOW, -1)
    covered = np.r_[0, np.cumsum(np.cumsum(covered[:-1]) > 0)]

    line_hash = _line_hashes(data, lines, ends)
    _, earliest = np.unique(mix(line_hash[full] + row[full].astype(np.uint64)), return_index=True)
    same = np.ones(int(full.sum()), bool)
    same[earliest] = False

    size = np.maximum(chars[full], 1)
    words_at = np.searchsorted(starts, np.r_[lines, len(data)])
    echoes = np.r_[0, 0, np.cumsum(hashes[1:] == hashes[:-1])][: len(hashes) + 1]
    features = np.column_stack([
        np.log1p(line_words[full]),
        np.minimum(chars[full] / line_words[full], 20),
        np.sqrt(symbols[full] / size),
        uppers[full] / np.maximum(letters[full], 1),
        digits[full] / size,
        np.sqrt(marks[full] / size),
        same,
        np.diff(covered[words_at])[full] / line_words[full],
        np.diff(echoes[words_at])[full] / line_words[full],
    ])
    per_row = lambda x: np.bincount(row, x, n).astype(np.int64)
    return _Counts(
        words, per_row(chars), per_row(symbols), covered[first[1:]] - covered[first[:-1]],
        np.bincount(row[full], same, n).astype(np.int64), row[full], line_words[full], features,
    )


def _line_hashes(data: np.ndarray, lines: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each line's bytes, without its line feed."""
    if not len(lines):
        return np.zeros(0, np.uint64)
    base = 0xC6A4A7935BD1E995
    powers = np.cumprod(np.full(len(data), base, np.uint64))
    inverse = np.cumprod(np.full(len(data), pow(base, -1, 2**64), np.uint64))
    table = _LINE_BYTE.copy()
    table[10] = 0
    return mix(np.add.reduceat(table[data] * powers, lines) * inverse[lines])
