"""Top-k operators with total orders, so every cut is deterministic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_n(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*_cols(order)).limit(n)


def top_n_per_group(df: DataFrame, by: list[str], order: list, n: int, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of every group by ``order``; Spark plans a WindowGroupLimit
    before the shuffle, so each task ships at most ``n`` rows per group."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    rn = F.row_number().over(w)
    out = df.withColumn("_rn", rn).where(F.col("_rn") <= n)
    if rank_col:
        return out.withColumnRenamed("_rn", rank_col)
    return out.drop("_rn")


def top_n_else_other(df: DataFrame, col: str, n: int, out: str, other: str = "other") -> DataFrame:
    """Recode ``col`` to itself when among the ``n`` most frequent values (ties by value), else ``other``.

    The top list holds at most ``n`` rows and is broadcast.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    top = top_n(counts, [F.desc("_n"), F.asc(col)], n).select(F.col(col).alias("_top"))
    return df.join(F.broadcast(top), df[col].eqNullSafe(F.col("_top")), "left").withColumn(
        out, F.when(F.col("_top").isNotNull(), F.col(col)).otherwise(F.lit(other))
    ).drop("_top")
