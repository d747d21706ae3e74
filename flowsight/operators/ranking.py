"""Exact global order statistics without single-partition windows.

A window ``OVER (ORDER BY x)`` with no partition runs in one task.  These operators keep
the work parallel: rows are range-partitioned on the order key, each partition numbers or
accumulates its own rows, and a table of per-partition totals (one row per partition,
broadcast) turns local positions into global ones.  The ranged rows are written once before
both steps read them: a range shuffle that ran twice could draw other boundaries.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsight.session import saved

_PID = "_pid"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the lower 33 bits


def _order_cols(order: list, descending: bool = False) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def _partition_offsets(counts: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Per (keys, partition): sum of ``sums`` over all earlier partitions of the same keys."""
    w = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        *keys, _PID, *[F.coalesce(F.sum(s).over(w), F.lit(0)).alias(f"_off_{s}") for s in sums]
    )


def global_row_number(df: DataFrame, order: list, out: str = "rn") -> DataFrame:
    """Add ``out`` = 1-based position of each row in the total order ``order``.

    ``order`` must be a total order (end with a unique key) for the numbering to be
    reproducible.  Cost: one range shuffle and one write of the rows, and a tiny aggregate.
    """
    cols = _order_cols(order)
    ranged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn(_PID, F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    ranged = saved(ranged, "ranged")
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _partition_offsets(counts, [], ["_n"])
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(out, F.col("_off__n") + F.col("_local") + 1)
        .drop(_PID, "_local", "_off__n")
    )


def ntile_bins(df: DataFrame, order: list, k: int, out: str = "tile") -> DataFrame:
    """SQL NTILE(k) over a total order: sizes differ by at most one, larger tiles first."""
    numbered = global_row_number(df, order, "_rn")
    n = numbered.agg(F.count(F.lit(1)).alias("_total"))
    q = F.floor(F.col("_total") / k)
    r = F.col("_total") - q * k
    big = r * (q + 1)
    tile = F.when(F.col("_rn") <= big, F.floor((F.col("_rn") - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((F.col("_rn") - big - 1) / F.greatest(q, F.lit(1))) + 1
    )
    return numbered.crossJoin(F.broadcast(n)).withColumn(out, tile.cast("int")).drop("_rn", "_total")


def cumulative_by_value(
    df: DataFrame,
    value: str,
    weights: list[str],
    keys: list[str] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Per distinct (keys, value): the summed ``weights`` and their running totals.

    For every weight ``w`` the result holds ``w`` (sum at this value), ``w_before`` (sum over
    all values strictly earlier in the order within the same keys) and ``w_upto``
    (``w_before + w``).  The input is first reduced to distinct values, which also
    dissolves hot values, then range-partitioned on (keys, value); running sums are taken
    per partition and corrected with broadcast per-partition offsets.
    """
    keys = list(keys or [])
    agg = df.groupBy(*keys, value).agg(*[F.sum(w).alias(w) for w in weights])
    order = [F.col(k).asc() for k in keys] + (
        [F.col(value).desc()] if descending else [F.col(value).asc()]
    )
    ranged = saved(agg.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()), "ranged")
    local_w = (
        Window.partitionBy(_PID, *keys)
        .orderBy(*order[len(keys):])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.select(
        "*", *[F.coalesce(F.sum(w).over(local_w), F.lit(0)).alias(f"_loc_{w}") for w in weights]
    )
    counts = ranged.groupBy(*keys, _PID).agg(*[F.sum(w).alias(w) for w in weights])
    # Only a key that began in an earlier partition needs an offset: one a partition at most.
    offsets = _partition_offsets(counts, keys, weights).where(reduce(or_, [F.col(f"_off_{w}") != 0 for w in weights]))
    same = F.lit(True)
    for k in [*keys, _PID]:
        same &= F.col(f"l.{k}").eqNullSafe(F.col(f"o.{k}"))
    offset = [F.coalesce(f"o._off_{w}", F.lit(0)).alias(f"_off_{w}") for w in weights]
    joined = local.alias("l").join(F.broadcast(offsets.alias("o")), same, "left").select("l.*", *offset)
    return joined.select(
        *keys,
        value,
        *weights,
        *[(F.col(f"_off_{w}") + F.col(f"_loc_{w}")).alias(f"{w}_before") for w in weights],
        *[(F.col(f"_off_{w}") + F.col(f"_loc_{w}") + F.col(w)).alias(f"{w}_upto") for w in weights],
    )


def average_ranks(
    df: DataFrame, value: str, weight: str = "_one", keys: list[str] | None = None
) -> DataFrame:
    """Per distinct (keys, value): count ``t`` and the average rank before + (t + 1) / 2."""
    src = df if weight in df.columns else df.withColumn(weight, F.lit(1).cast("bigint"))
    cum = cumulative_by_value(src, value, [weight], keys)
    return cum.select(
        *(keys or []),
        value,
        F.col(weight).alias("t"),
        (F.col(f"{weight}_before") + (F.col(weight) + 1) / 2.0).alias("avg_rank"),
    )
