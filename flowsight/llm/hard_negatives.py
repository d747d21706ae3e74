"""Hard negatives by exact inner products, computed in float32 in a residue number system.

Scores of integer vectors must be exact, because they are held against exact shares of each
other.  Every component is reduced modulo a few primes, so small that single-precision matrix
products of the remainders stay exact; the Chinese remainder theorem puts the signed scores
together again.

Rows are dealt into lanes of bounded size, and each pair of an anchor lane and a vector lane is
one group of a Spark job.  Each anchor is compared twice at most: with vectors of its own label
to find its positives, then with those of other labels to find negatives in the window of scores
that each positive sets.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.session import saved

# Components in a lane: 32 MB of anchors, 8 MB of vectors.
_ANCHOR_LANE, _VECTOR_LANE = 1 << 22, 1 << 20
_MOST_TASKS = 20_000
_SLICE = 1024
_NONE = np.iinfo(np.int64).min


def labelled_vectors(df: DataFrame, scale: int = 256) -> DataFrame:
    """(id, label, v) with each component x of ``embedding`` as floor(``scale`` * x).

    Rows take no part if vec_id, label or embedding is null, or a component is null or not
    finite.  Of rows that share a vec_id the one with the smallest vector, then label, stands.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floored = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    rows = df.filter(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    one = rows.groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct(floored.alias("v"), "label")).alias("row"))
    return one.select("id", F.col("row.label").alias("label"), F.col("row.v").alias("v"))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` and ``anchors``, some of the same rows, have id, label and v (array of bigint).
    The ``positives`` of an anchor are the best other vectors of its label.  For each of them the
    ``negatives`` best vectors of other labels are returned whose score lies within ``window``,
    in percent of the positive's score, limits included.  Ties go to the smaller id; with fewer
    rows all are returned.  A negative positive score leaves no window, and vectors of another
    length than the anchor's are not compared with it.  Scores must fit 64 bits.
    """
    vectors, anchors = (x.select("id", "label", "v", F.size("v").alias("dim")) for x in (vectors, anchors))
    any_score = F.array(F.struct(F.lit(0).cast("bigint").alias("mark"), F.lit(_NONE + 1).alias("low"), F.lit(-_NONE - 1).alias("high")))
    found = _best(anchors.withColumn("windows", any_score), vectors, ["dim", "label"], "id", positives)
    found = saved(found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    low, high = (F.col("positive_score").cast("decimal(20,0)") * share / 100 for share in window)
    windows = found.select("anchor_id", F.struct(F.col("positive_id").alias("mark"), F.ceil(low).cast("bigint").alias("low"), F.floor(high).cast("bigint").alias("high")).alias("w"))
    windows = windows.filter("w.low <= w.high").groupBy("anchor_id").agg(F.collect_list("w").alias("windows"))
    asked = anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    mined = _best(asked, vectors, ["dim"], "label", negatives)
    mined = mined.select("anchor_id", F.col("mark").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    return mined.join(found, ["anchor_id", "positive_id"]).select(*columns)


def _best(anchors: DataFrame, vectors: DataFrame, keys: list[str], differ: str, k: int) -> DataFrame:
    """(anchor_id, mark, rank, id, score): the ``k`` best vectors in each window of each anchor.

    Vectors that agree in ``keys`` and differ in the column ``differ`` are compared.
    """
    rows = F.count(F.lit(1)) * F.first("dim")
    lanes = lambda df, most, name: df.groupBy(*keys).agg(F.greatest(F.lit(1), F.ceil(rows / most)).cast("int").alias(name))
    dealt = lanes(anchors, _ANCHOR_LANE, "a_lanes").join(lanes(vectors, _VECTOR_LANE, "v_lanes"), keys)
    dealt = saved(dealt, "lanes")
    anchors = anchors.toDF(*anchors.columns)  # columns of their own, where anchors are a part of the vectors
    tasks = min(_MOST_TASKS, 2 * (dealt.agg(F.sum(F.col("a_lanes").cast("bigint") * F.col("v_lanes"))).first()[0] or 1))
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    cell = [*keys, "a_lane", "v_lane"]
    left = anchors.join(dealt, keys).withColumn("a_lane", own("a_lanes")).withColumn("v_lane", every("v_lanes"))
    right = vectors.join(dealt, keys).withColumn("v_lane", own("v_lanes")).withColumn("a_lane", every("a_lanes"))
    left = left.select(*cell, "id", F.col(differ).alias("differ"), "v", "windows").repartition(tasks, *cell)
    right = right.select(*cell, "id", F.col(differ).alias("differ"), "v").repartition(tasks, *cell)

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        return _best_of_cell(a, b, k)

    schema = "anchor_id bigint, mark bigint, id bigint, score bigint"
    listed = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compare, schema)
    best_first = Window.partitionBy("anchor_id", "mark").orderBy(F.col("score").desc(), "id")
    return listed.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)


def _best_of_cell(anchors: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one lane for each window of the anchors of one lane."""
    vectors = vectors.sort_by("id")  # so that later columns lose ties
    found = []
    if anchors.num_rows and vectors.num_rows:
        a_id, a_differ, b_id, b_differ = (t.column(c).to_numpy() for t in (anchors, vectors) for c in ("id", "differ"))
        score = exact_products(_matrix(anchors), _matrix(vectors))
        windows = anchors.column("windows").combine_chunks()
        owner = np.repeat(np.arange(len(a_id)), np.diff(windows.offsets.to_numpy()))
        mark, low, high = (windows.flatten().field(name).to_numpy() for name in ("mark", "low", "high"))
        for start in range(0, len(a_id), 128):
            mine = slice(*np.searchsorted(owner, [start, start + 128]))
            row, least, most = owner[mine] - start, low[mine].copy(), high[mine]
            best = np.empty((3, 0), np.int64)  # window, score, column
            column, width = 0, 256
            while column < len(b_id):
                part = slice(column, column + width)
                scores = score(slice(start, start + 128), part)
                scores[a_differ[start : start + 128, None] == b_differ[None, part]] = _NONE
                scores = scores[row]
                w, c = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
                best = np.concatenate([best, [w, scores[w, c], c + column]], axis=1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                best = best[:, place < k]
                full = best[:, place[place < k] == k - 1]
                least[full[0]] = np.minimum(full[1], -_NONE - 2) + 1
                column, width = column + width, min(2 * width, 8192)
            found.append([a_id[row[best[0]] + start], mark[mine][best[0]], b_id[best[2]], best[1]])
    columns = [np.concatenate(x) for x in zip(*found)] or [np.empty(0, np.int64)] * 4
    return pa.table([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "mark", "id", "score"])


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows.column("v").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def exact_products(a: np.ndarray, b: np.ndarray) -> Callable[[slice, slice], np.ndarray]:
    """A function that gives any block of ``a @ b.T`` exactly, for matrices of 64-bit integers.

    Products are exact as long as they fit 64 bits.  Between two reductions at most 1,024
    remainders are added up, and half a prime squared times their number stays below 2^23, so
    single precision holds every sum.
    """
    longest = [np.sqrt((x.astype(float) ** 2).sum(axis=1)).max(initial=0) for x in (a, b)]
    primes = _primes(isqrt(2**23 // max(1, min(_SLICE, a.shape[1]))), 4 * int(1.001 * longest[0] * longest[1]) + 4)
    parts = [(_remainders(a, p), _remainders(b, p).T) for p in primes]

    def block(rows: slice, columns: slice) -> np.ndarray:
        digits: list[np.ndarray] = []
        for p, (x, y) in zip(primes, parts):
            digit = np.float32(0)
            for s in range(0, max(1, a.shape[1]), _SLICE):
                digit = _centred(digit + _centred(x[rows, s : s + _SLICE] @ y[s : s + _SLICE, columns], p), p)
            for q, known in zip(primes, digits):
                inverse = pow(q, -1, p)
                digit = _centred((digit - known) * np.float32(inverse - p * (inverse > p // 2)), p)
            digits.append(digit)
        total = digits[-1].astype(np.int64)
        for p, digit in zip(primes[-2::-1], digits[-2::-1]):
            total = total * p + digit.astype(np.int64)
        return total

    return block


def _primes(half: int, above: int) -> list[int]:
    """Odd primes below twice ``half``, largest first, until their product exceeds ``above``."""
    primes, product, n = [], 1, 2 * half + 1
    while product <= above:
        if all(n % d for d in range(3, isqrt(n) + 1, 2)):
            primes.append(n)
            product *= n
        n -= 2
    return primes


def _remainders(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo ``p`` nearest to zero."""
    r = x % p
    return (r - p * (r > p // 2)).astype(np.float32)


def _centred(x: np.ndarray, p: int) -> np.ndarray:
    """Values congruent to ``x`` modulo ``p``, at most one farther from zero than the nearest."""
    return x - p * np.rint(x * np.float32(1 / p))
