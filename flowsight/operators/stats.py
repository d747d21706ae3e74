"""Statistical tests and rank correlations as Spark aggregations.

Every test reduces the fact rows with distributed aggregations to a few numbers per
test; only the final tail probability is evaluated by a scalar Python function on the
result rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.functions.special import chi2_sf, normal_sf
from flowsight.operators.quantiles import exact_percentiles
from flowsight.operators.ranking import average_ranks
from flowsight.session import scratch_path
from flowsight.sources.tables import write_table

_chi2_sf = F.udf(lambda x, k: chi2_sf(x, k), T.DoubleType())
_normal_sf = F.udf(lambda z: normal_sf(z), T.DoubleType())


def to_long(df: DataFrame, cols: list[str], keep: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot numeric ``cols`` to (keep..., name, value double)."""
    cast = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return cast.unpivot(keep, cols, name, value)


def chi_square(df: DataFrame, a: str, b: str, weight: str | None = None) -> DataFrame:
    """Chi-square test of independence of ``a`` and ``b`` with Cramer's V.

    One aggregation builds the observed cells; margins come from windows over the cells
    table (one row per observed pair).  Empty cells count through the identity that the
    expected counts of all cells sum to n, so the empty cells add n minus the expected
    counts of the observed cells and no cross product of the margins is formed.  Yates'
    continuity correction applies only at one degree of freedom (a 2 x 2 table, where all
    cells share the same |o - e|).
    """
    w = F.col(weight) if weight else F.lit(1)
    cells = df.groupBy(a, b).agg(F.sum(w).cast("double").alias("o"))
    by_a, by_b = Window.partitionBy(a), Window.partitionBy(b)
    c2 = cells.select(
        a, b, "o",
        F.sum("o").over(by_a).alias("r"),
        F.sum("o").over(by_b).alias("c"),
        F.count(F.lit(1)).over(by_a).alias("m_a"),
        F.count(F.lit(1)).over(by_b).alias("m_b"),
        F.sum("o").over(Window.partitionBy()).alias("n"),
    )
    e = F.col("r") * F.col("c") / F.col("n")
    res = c2.agg(
        F.sum(F.pow(F.col("o") - e, 2) / e).alias("s_t"),
        F.sum(e).alias("s_e"),
        F.max(F.abs(F.col("o") - e)).alias("d"),
        F.first("n").alias("n"),
        F.count_distinct(a).alias("nr"),
        F.count_distinct(b).alias("nc"),
        F.sum(1.0 / F.col("r") / F.col("m_a")).alias("inv_r"),
        F.sum(1.0 / F.col("c") / F.col("m_b")).alias("inv_c"),
    )
    dof = (F.col("nr") - 1) * (F.col("nc") - 1)
    plain = F.col("s_t") + (F.col("n") - F.col("s_e"))
    yates = F.pow(F.greatest(F.col("d") - 0.5, F.lit(0.0)), 2) * F.col("n") * F.col("inv_r") * F.col("inv_c")
    chi2 = F.when(dof == 1, yates).otherwise(plain)
    k = F.least(F.col("nr"), F.col("nc")) - 1
    return res.select(
        chi2.alias("chi2"),
        dof.cast("bigint").alias("dof"),
        _chi2_sf(chi2, dof.cast("double")).alias("p_value"),
        F.when(k > 0, F.sqrt(plain / (F.col("n") * k))).alias("cramers_v"),
        F.col("n").cast("bigint").alias("n"),
    )


def mann_whitney(df: DataFrame, cols: list[str], label: str = "label") -> DataFrame:
    """Two-sided Mann-Whitney U (attack = ``label`` 1 against 0) for every column of ``cols``.

    Ranks come from running counts over distinct values (ties share the mean rank); the
    p-value uses the normal approximation with tie-corrected variance and a 0.5
    continuity correction.  Also returns rank-biserial correlation and the medians.
    """
    long = to_long(df, cols, [label]).where(F.col("value").isNotNull())
    per_value = long.groupBy("column_name", "value").agg(
        F.count_if(F.col(label) == 1).alias("n1"), F.count(F.lit(1)).alias("t")
    )
    ranks = average_ranks(per_value, "value", weight="t", keys=["column_name"])
    joined = ranks.join(per_value.select("column_name", "value", "n1"), ["column_name", "value"])
    agg = joined.groupBy("column_name").agg(
        F.sum(F.col("n1") * F.col("avg_rank")).alias("r1"),
        F.sum("n1").cast("double").alias("n1"),
        F.sum("t").cast("double").alias("n"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("ties"),
    )
    n0 = F.col("n") - F.col("n1")
    u = F.col("r1") - F.col("n1") * (F.col("n1") + 1) / 2.0
    mu = F.col("n1") * n0 / 2.0
    var = F.col("n1") * n0 / 12.0 * ((F.col("n") + 1) - F.col("ties") / (F.col("n") * (F.col("n") - 1)))
    z = (F.abs(u - mu) - 0.5) / F.sqrt(F.when(var > 0, var))
    p = F.least(F.lit(1.0), F.lit(2.0) * _normal_sf(z))
    rb = F.lit(2.0) * u / (F.col("n1") * n0) - 1
    tests = agg.select(
        "column_name",
        u.alias("u_stat"),
        F.when(var > 0, p).otherwise(F.lit(1.0)).alias("p_value"),
        F.when(F.col("n1") * n0 > 0, rb).alias("rank_biserial"),
    )
    med = exact_percentiles(long, "value", {"median": 0.5}, keys=["column_name", label])
    meds = med.groupBy("column_name").agg(
        F.max(F.when(F.col(label) == 1, F.col("median"))).alias("median_attack"),
        F.max(F.when(F.col(label) == 0, F.col("median"))).alias("median_normal"),
    )
    a = F.abs(F.col("rank_biserial"))
    effect = F.when(a >= 0.5, "large").when(a >= 0.3, "medium").when(a >= 0.1, "small").otherwise("negligible")
    return tests.join(meds, "column_name", "left").select(
        "column_name", "u_stat", "p_value", "median_attack", "median_normal", "rank_biserial", effect.alias("effect")
    )


def spearman(df: DataFrame, cols: list[str]) -> DataFrame:
    """Spearman correlation of every ordered pair of ``cols`` over rows with no nulls in them.

    Each column's values are ranked exactly over distinct values (ties share the mean
    rank) in one aggregation over all columns.  The ranks are written with one folder per
    column and joined to the rows column by column.  Spark knows the size of each folder:
    it broadcasts the ranks of columns with few values, and sort-merges the others, where
    it splits hot values.  Pearson correlations of the ranks come from one aggregation.
    """
    complete = df.where(reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in cols]))
    per_value = to_long(complete, cols, []).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("t"))
    ranks = average_ranks(per_value, "value", weight="t", keys=["column_name"]).select("column_name", "value", "avg_rank")
    ranks = write_table(ranks, scratch_path(df.sparkSession, "ranks"), partition_by=["column_name"])
    wide = complete.select(*[F.col(c).cast("double").alias(c) for c in cols])
    for i, c in enumerate(cols):
        table = ranks.where(F.col("column_name") == c).select(F.col("value").alias(f"_v{i}"), F.col("avg_rank").alias(f"_r{i}"))
        wide = wide.join(table, F.col(c) == F.col(f"_v{i}"), "left").drop(c, f"_v{i}")
    return pearson_pairs(wide.toDF(*cols), cols)


def pearson_pairs(wide: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (null where a column is constant).

    The Gram matrix is accumulated by MLlib's tree aggregation; only the small
    correlation matrix reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=cols, outputCol="_vec").transform(wide.select(*cols)).select("_vec")
    m = Correlation.corr(vec, "_vec", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i != j:
                v = float(m[i, j])
                rows.append((a, b, None if v != v else v))
    return wide.sparkSession.createDataFrame(rows, "col_a string, col_b string, rho double")


def sample_skewness(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: bias-corrected sample skewness G1 and minimum.

    The columns are unpivoted so that one small aggregation per column runs inside
    generated code.  G1 = g1 x sqrt(n(n-1)) / (n-2); a constant column has skewness 0;
    fewer than three values give null.
    """
    long = to_long(df, cols, []).where(F.col("value").isNotNull())
    agg = long.groupBy("column_name").agg(
        F.skewness("value").alias("g"),
        F.count("value").cast("double").alias("n"),
        F.min("value").alias("min_value"),
        F.stddev_pop("value").alias("s"),
    )
    n = F.col("n")
    g = F.when(F.col("s") == 0, F.lit(0.0)).otherwise(F.col("g"))
    return agg.select("column_name", F.when(n >= 3, g * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew"), "min_value")
