"""Exploratory profile of the raw union (values as delivered)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.functions import round_half_up, traffic_label
from flowsight.operators.quantiles import exact_percentiles
from flowsight.operators.stats import to_long
from flowsight.plans.clean import FEATURE_COLS, row_hashes
from flowsight.session import saved
from flowsight.sources.flows import FLOW_NAMES

DESCRIBE_COLS = ["dur", "sbytes", "dbytes", "spkts", "rate"]
HIST_COLS = ["dur", "sbytes", "dbytes", "rate"]


def raw_profile(raw: DataFrame) -> DataFrame:
    """Long (metric, column_name, value): rows, nulls, in-split duplicates, split rows, attack share."""
    cols = FLOW_NAMES
    wide = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.avg("label").alias("_share"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols],
    )
    wide = saved(wide, "profile")  # one row that four parts of the result read
    nulls = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{c}").cast("double").alias("value")) for c in cols])).alias("r")
    ).select("r.*")
    per_col = nulls.where(F.col("value") > 0).select(F.lit("nulls").alias("metric"), "column_name", "value")
    total_nulls = nulls.agg(F.sum("value").alias("value")).select(F.lit("nulls").alias("metric"), F.lit("").alias("column_name"), "value")
    distinct = raw.select(*row_hashes([*FEATURE_COLS, "split"])).distinct().agg(F.count(F.lit(1)).alias("_d"))
    dups = wide.crossJoin(distinct).select(
        F.lit("duplicates").alias("metric"), F.lit("").alias("column_name"), (F.col("_rows") - F.col("_d")).cast("double").alias("value")
    )
    splits = raw.groupBy("split").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("split_rows").alias("metric"), F.col("split").alias("column_name"), "value"
    )
    head = wide.select(
        F.explode(
            F.array(
                F.struct(F.lit("rows").alias("metric"), F.lit("").alias("column_name"), F.col("_rows").cast("double").alias("value")),
                F.struct(F.lit("attack_share").alias("metric"), F.lit("").alias("column_name"), F.col("_share").cast("double").alias("value")),
            )
        ).alias("r")
    ).select("r.*")
    return head.unionByName(per_col).unionByName(total_nulls).unionByName(dups).unionByName(splits)


def categorical_value_counts(raw: DataFrame, cols: tuple[str, ...] = ("proto", "service", "state")) -> DataFrame:
    """Flows per (column, delivered value, traffic class); null is its own value."""
    long = raw.select(traffic_label().alias("traffic"), *cols).unpivot(["traffic"], list(cols), "column_name", "value")
    return long.groupBy("column_name", "value", "traffic").agg(F.count(F.lit(1)).alias("flows"))


def describe_numeric(raw: DataFrame, cols: list[str] = DESCRIBE_COLS, digits: int = 3) -> DataFrame:
    """count, mean, sample std, min, exact quartiles (linear), max per column."""
    long = to_long(raw, cols, []).where(F.col("value").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_percentiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, keys=["column_name"]).drop("n")
    out = basic.join(q, "column_name", "left")
    return out.select(
        "column_name",
        "count",
        *[round_half_up(c, digits).alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
    )


def log_histograms(raw: DataFrame, cols: list[str] = HIST_COLS, bins: int = 60) -> DataFrame:
    """Density histograms of ln(1+x) per (column, traffic class), equal-width bins on [min, max]."""
    long = to_long(raw.withColumn("traffic", traffic_label()), cols, ["traffic"])
    v = long.where(F.col("value").isNotNull() & (F.col("value") >= 0)).select(
        "column_name", "traffic", F.log1p("value").alias("v")
    )
    rng = v.groupBy("column_name", "traffic").agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins))
    )
    counted = v.join(F.broadcast(rng), ["column_name", "traffic"]).groupBy("column_name", "traffic", b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("flows")
    )
    out = counted.join(F.broadcast(rng), ["column_name", "traffic"])
    return out.select(
        "column_name",
        "traffic",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        "flows",
        F.when(width > 0, F.col("flows") / (F.col("n") * width)).alias("density"),
    )
