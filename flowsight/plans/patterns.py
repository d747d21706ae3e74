"""Threat-pattern statistics over the clean flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.operators.quantiles import exact_percentiles
from flowsight.operators.stats import chi_square, mann_whitney, sample_skewness, spearman, to_long
from flowsight.operators.topk import top_n, top_n_else_other
from flowsight.plans.clean import FLAG_COLS

MEDIAN_COLS = ["dur", "sbytes", "dbytes", "spkts", "rate"]
BOX_COLS = ["sbytes", "dbytes", "dur"]
MWU_COLS = ["dur", "sbytes", "dbytes", "spkts", "dpkts", "rate", "sttl", "ct_srv_src"]
SPEARMAN_COLS = [
    "dur", "spkts", "dpkts", "sbytes", "dbytes", "rate", "sttl", "dttl", "sload", "dload",
    "sinpkt", "dinpkt", "smean", "dmean", "ct_srv_src", "ct_dst_ltm", "ct_src_ltm",
    "ct_dst_src_ltm", "ct_srv_dst", "label",
]


def category_medians(flows: DataFrame, cols: list[str] = MEDIAN_COLS) -> DataFrame:
    """Exact median of each measure per attack category."""
    long = to_long(flows, cols, ["attack_cat"])
    med = exact_percentiles(long, "value", {"median": 0.5}, keys=["attack_cat", "column_name"])
    wide = med.groupBy("attack_cat").pivot("column_name", cols).agg(F.first("median"))
    return wide.select("attack_cat", *[F.col(c).alias(f"median_{c}") for c in cols])


def category_box_summary(flows: DataFrame, cols: list[str] = BOX_COLS) -> DataFrame:
    """Box-plot figures of log10(x+1) per (column, category): quartiles, whiskers, outliers."""
    long = to_long(flows, cols, ["attack_cat"]).where(F.col("value") > -1)
    v = long.select("column_name", "attack_cat", F.log10(F.col("value") + 1).alias("v"))
    q = exact_percentiles(v, "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys=["column_name", "attack_cat"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    agg = v.join(F.broadcast(q.select("column_name", "attack_cat", "_lo", "_hi")), ["column_name", "attack_cat"]).groupBy(
        "column_name", "attack_cat"
    ).agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_hi"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("outliers"),
    )
    return q.join(agg, ["column_name", "attack_cat"]).select(
        "column_name", "attack_cat", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers"
    )


def with_proto_group(flows: DataFrame, n: int = 8) -> DataFrame:
    """Add ``proto_grp``: the protocol when among the ``n`` most frequent (ties by name), else 'other'."""
    return top_n_else_other(flows, "proto", n, "proto_grp")


def proto_group_crosstab(flows: DataFrame) -> DataFrame:
    """Row-normalised percentages of category per protocol group and per service, zero cells kept.

    The category list (at most the distinct categories) is broadcast and exploded per
    value row; value totals come from one aggregation.
    """
    g = with_proto_group(flows)
    long = g.select(
        F.explode(
            F.array(
                F.struct(F.lit("proto_grp").alias("dimension"), F.col("proto_grp").alias("value")),
                F.struct(F.lit("service").alias("dimension"), F.col("service").alias("value")),
            )
        ).alias("d"),
        "attack_cat",
    ).select("d.*", "attack_cat")
    cells = long.groupBy("dimension", "value", "attack_cat").agg(F.count(F.lit(1)).alias("n"))
    totals = cells.groupBy("dimension", "value").agg(F.sum("n").alias("_tot"))
    cats = cells.agg(F.array_sort(F.collect_set("attack_cat")).alias("_cats"))
    grid = totals.crossJoin(F.broadcast(cats)).select("dimension", "value", "_tot", F.explode("_cats").alias("attack_cat"))
    full = grid.join(cells, ["dimension", "value", "attack_cat"], "left")
    return full.select(
        "dimension", "value", "attack_cat", (F.lit(100.0) * F.coalesce("n", F.lit(0)) / F.col("_tot")).alias("pct")
    )


def chi_square_independence(flows: DataFrame) -> DataFrame:
    """Chi-square tests of category against protocol group and against service."""
    g = with_proto_group(flows)
    a = chi_square(g, "attack_cat", "proto_grp").select(F.lit("attack_cat x proto_grp").alias("pair"), "*")
    b = chi_square(g, "attack_cat", "service").select(F.lit("attack_cat x service").alias("pair"), "*")
    return a.unionByName(b)


def mann_whitney_tests(flows: DataFrame, cols: list[str] = MWU_COLS) -> DataFrame:
    return mann_whitney(flows, cols, "label")


def spearman_matrix(flows: DataFrame, cols: list[str] = SPEARMAN_COLS) -> DataFrame:
    return spearman(flows, cols)


def label_correlates(spearman_rows: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` columns with the largest |rho| against the label."""
    rows = spearman_rows.where(F.col("col_b") == "label").select("col_a", "rho", F.abs("rho").alias("abs_rho"))
    return top_n(rows, [F.desc_nulls_last("abs_rho"), "col_a"], k)


def numeric_feature_columns(flows: DataFrame) -> list[str]:
    """Numeric clean columns that may feed a model (keys, label and flags excluded)."""
    skip = {"flow_id", "orig_id", "label", "is_attack", *FLAG_COLS}
    numeric = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
    return [f.name for f in flows.schema.fields if isinstance(f.dataType, numeric) and f.name not in skip]


def skewed_features(flows: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Training-split skewness per numeric feature and whether it gets a log transform."""
    cols = numeric_feature_columns(flows)
    sk = sample_skewness(flows.where(F.col("split") == "train"), cols)
    return sk.select(
        "column_name", "skew", "min_value",
        F.coalesce((F.col("skew") > threshold) & (F.col("min_value") >= 0), F.lit(False)).alias("log_transform"),
    )


