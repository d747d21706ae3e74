"""Exact quantiles that stay parallel for arbitrarily large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so one huge group (a global quantile) ends in one task.  Here values are reduced
to distinct counts, running counts come from the range-partitioned ``cumulative_by_value``,
and the few wanted positions per group (a broadcast table) pick their values by a
range-conditioned join that never moves the running-count rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.operators.ranking import cumulative_by_value


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    keys: list[str] | None = None,
    method: str = "linear",
) -> DataFrame:
    """One row per group of ``keys`` with a column per entry of ``probs``.

    ``linear``: interpolation between order statistics at position p x (n - 1), as in
    pandas and Spark ``percentile``.  ``nearest``: the smallest value with at least p of
    the group's values at or below it.  Null values are ignored; a group also gets ``n``.

    Values are counted first and then ranged over partitions, so that no group lands in one
    task.
    """
    keys = list(keys or [])
    base = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"), F.lit(1).cast("bigint").alias("_w"))
    cum = cumulative_by_value(base, "_v", ["_w"], keys)
    n = cum.groupBy(*keys).agg(F.coalesce(F.max("_w_upto"), F.lit(0)).alias("n"))
    specs = []
    for name, p in probs.items():
        if method == "linear":
            pos = F.lit(float(p)) * (F.col("n") - 1)
            lo, hi, frac = F.floor(pos), F.ceil(pos), pos - F.floor(pos)
        elif method == "nearest":
            k = F.greatest(F.ceil(F.lit(float(p)) * F.col("n")) - 1, F.lit(0))
            lo, hi, frac = k, k, F.lit(0.0)
        else:
            raise ValueError(f"unknown quantile method {method!r}")
        specs.append(
            F.struct(F.lit(name).alias("_name"), lo.cast("bigint").alias("_lo"), hi.cast("bigint").alias("_hi"), frac.cast("double").alias("_frac"))
        )
    targets = n.select(*keys, "n", F.explode(F.array(*specs)).alias("_t")).select(*keys, "n", "_t.*")
    ends = targets.select(*keys, "_name", "_frac", F.col("_lo").alias("_k"), F.lit("lo").alias("_end")).unionByName(
        targets.select(*keys, "_name", "_frac", F.col("_hi").alias("_k"), F.lit("hi").alias("_end"))
    )
    t = ends.alias("t")
    c = cum.alias("c")
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    cond += [F.col("c._w_before") <= F.col("t._k"), F.col("t._k") < F.col("c._w_upto")]
    hits = c.join(F.broadcast(t), reduce(lambda a, b: a & b, cond)).select(
        *[F.col(f"t.{k}").alias(k) for k in keys], "t._name", "t._frac", "t._end", "c._v"
    )
    per = hits.groupBy(*keys, "_name").agg(
        F.max(F.when(F.col("_end") == "lo", F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_end") == "hi", F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    per = per.withColumn("_q", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).cast("double"))
    wide = per.groupBy(*keys).pivot("_name", list(probs)).agg(F.first("_q"))
    if keys:
        return n.join(wide, keys, "left")
    return n.crossJoin(wide)

