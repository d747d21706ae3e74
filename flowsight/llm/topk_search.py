"""Exact top-k search by inner product in three phases with one threshold a query.

A score is a sum of partial scores, one for each slice of the dimensions.  First every block
of vectors lists its best partial scores; the full scores of these entries give a cutoff that
k vectors are known to reach.  An entry that reaches the cutoff must have at least one partial
score of its share, so the second phase collects all such entries, and the third resolves
their scores exactly and ranks them.

Queries and vectors are packed into blocks, and each pair of blocks is one matrix product.
The blocks of either side are dealt into lanes, and each pair of lanes is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.session import saved

SLICES = 2
_QUERY_BLOCK, _VECTOR_BLOCK = 512, 4096
_LANE_ROWS = 8192


def integer_vectors(df: DataFrame, scale: int = 64) -> DataFrame:
    """(id, v) with each component x of ``embedding`` as floor(``scale`` * x).

    Vectors that are null or hold null or non-finite components are left out.  Of rows that
    share a vec_id the smallest vector stands.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floored = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    return df.filter(usable & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").alias("id")).agg(F.min(floored).alias("v"))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of each query.

    Both inputs have id (bigint) and v (array of bigint).  Ties go to the smaller id; with
    fewer than ``k`` others all are returned.  Vectors of another length than the query's
    are no candidates.  Scores are exact as long as they fit 64 bits.
    """
    pairs = _pairs(queries, vectors)
    schema = "query_id bigint, vec_id bigint, score bigint"

    def best_partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q_ids, c_ids, parts, total in _products(batches):
            listed = np.zeros(total.shape, bool)
            for part in parts:
                top = np.argpartition(-part, min(k, part.shape[1] - 1), axis=1)[:, : k + 1]
                np.put_along_axis(listed, top, True, axis=1)
            yield _best(q_ids, c_ids, total, listed, k)

    gathered = pairs.mapInArrow(best_partial, schema)
    cutoffs = _ranked(gathered, k).filter(F.col("rank") == k).select("query_id", F.col("score").alias("cutoff"))
    cutoffs = saved(cutoffs, "cutoffs")
    pairs = _pairs(queries.join(cutoffs, F.col("id") == F.col("query_id"), "left").drop("query_id"), vectors)

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for q_ids, c_ids, parts, total, cutoff in _products(batches, True):
            share = cutoff[:, None] / len(parts)
            enough = np.logical_or.reduce([part >= share for part in parts])
            yield _best(q_ids, c_ids, total, enough & (total >= cutoff[:, None]), k)

    return _ranked(pairs.mapInArrow(sufficient, schema), k).select("query_id", "rank", "vec_id", "score")


def _pairs(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Every block of queries beside every block of vectors of the same length."""
    q_lanes, c_lanes = (1 + rows.count() // _LANE_ROWS for rows in (queries, vectors))
    own = lambda ids, lanes: F.pmod(F.xxhash64(ids), F.lit(lanes)).cast("int")
    every = lambda lanes: F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    keys = ["dim", "q_lane", "c_lane"]
    q = _blocks(queries, _QUERY_BLOCK, "q").withColumn("q_lane", own("q_ids", q_lanes)).withColumn("c_lane", every(c_lanes))
    c = _blocks(vectors, _VECTOR_BLOCK, "c").withColumn("c_lane", own("c_ids", c_lanes)).withColumn("q_lane", every(q_lanes))
    # A fixed number of partitions keeps small but laborious blocks from being put together.
    tasks = q_lanes * c_lanes
    return q.repartition(tasks, *keys).join(c.repartition(tasks, *keys), keys).drop(*keys)


def _blocks(rows: DataFrame, size: int, prefix: str) -> DataFrame:
    """Rows packed as dim, ids, v and any cutoff, with at most ``size`` vectors of one length each."""
    has_cutoff = "cutoff" in rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                own = batch.filter(pa.array(dims == dim))
                for start in range(0, own.num_rows, size):
                    part = own.slice(start, size)
                    values = [part.column("id").to_numpy().tobytes(), part.column("v").flatten().to_numpy().tobytes()]
                    values += [part.column("cutoff").fill_null(-(2**63)).to_numpy().tobytes()] if has_cutoff else []
                    yield pa.record_batch([pa.array([dim], pa.int32()), *(pa.array([x], pa.binary()) for x in values)], names)

    names = ["dim", *(f"{prefix}_{x}" for x in ("ids", "v", "cutoff")[: 2 + has_cutoff])]
    schema = ", ".join(f"{n} {'int' if n == 'dim' else 'binary'}" for n in names)
    return rows.withColumn("dim", F.size("v")).mapInArrow(pack, schema)


def _products(batches: Iterator[pa.RecordBatch], with_cutoff: bool = False) -> Iterator[tuple]:
    """Ids of both blocks, partial scores of each slice and their sum, for each pair of blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            q_ids, c_ids, q, c = (np.frombuffer(batch.column(n)[i].as_py(), np.int64) for n in ("q_ids", "c_ids", "q_v", "c_v"))
            q, c = q.reshape(len(q_ids), -1), c.reshape(len(c_ids), -1)
            largest = float(max(1, np.abs(q).max(initial=0))) * float(max(1, np.abs(c).max(initial=0))) * max(1, q.shape[1])
            if largest < 2**53:  # floating-point products are exact and much faster
                q, c = q.astype(float), c.astype(float)
            cuts = np.linspace(0, q.shape[1], SLICES + 1).astype(int)
            parts = [q[:, a:b] @ c[:, a:b].T for a, b in zip(cuts[:-1], cuts[1:])]
            extra = (np.frombuffer(batch.column("q_cutoff")[i].as_py(), np.int64),) if with_cutoff else ()
            yield q_ids, c_ids, parts, sum(parts), *extra


def _best(q_ids: np.ndarray, c_ids: np.ndarray, total: np.ndarray, listed: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best listed entries of each query, without the query's own."""
    q, c = np.nonzero(listed & (q_ids[:, None] != c_ids[None, :]))
    score = total[q, c].astype(np.int64)
    order = np.lexsort((c_ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    first = np.searchsorted(q, q)
    keep = np.arange(len(q)) - first < k
    columns = [q_ids[q[keep]], c_ids[c[keep]], score[keep]]
    return pa.record_batch([pa.array(x) for x in columns], ["query_id", "vec_id", "score"])


def _ranked(entries: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return entries.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
