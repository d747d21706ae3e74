"""How far the distributions of the model features moved from training to test flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.operators.ranking import cumulative_by_value
from flowsight.operators.stats import to_long
from flowsight.plans.patterns import numeric_feature_columns

TEXT = ["proto", "service", "state"]
# TCP base sequence numbers are random by design.
RANDOM = {"stcpb", "dtcpb"}


def feature_drift(flows: DataFrame) -> DataFrame:
    """(feature, kind, shift) for each numeric feature and each of proto, service and state.

    The shift of a number is the largest difference between the shares of training and test
    values up to any point (the Kolmogorov-Smirnov distance); that of a text is half the sum of
    the differences of all shares.  It is 0 for equal distributions and null where a split has no
    value; nulls and NaN are left out.

    All numeric features go through one aggregation to distinct values and one range-partitioned
    running count.
    """
    numeric = [c for c in numeric_feature_columns(flows) if c not in RANDOM]
    in_split = lambda name: (F.col("split") == name).cast("bigint").alias(name)
    long = to_long(flows, numeric, ["split"], "feature").where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = long.select("feature", "value", in_split("train"), in_split("test"))
    running = cumulative_by_value(counts, "value", ["train", "test"], ["feature"])
    total = running.groupBy("feature").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))
    gap = F.abs(F.col("train_upto") / _some("n_train") - F.col("test_upto") / _some("n_test"))
    numbers = running.join(total, "feature").groupBy("feature").agg(F.max(gap).alias("shift"))

    texts = flows.select("split", *[F.col(c).cast("string").alias(c) for c in TEXT]).unpivot(["split"], TEXT, "feature", "value")
    texts = texts.where(F.col("value").isNotNull()).select("feature", "value", in_split("train"), in_split("test"))
    texts = texts.groupBy("feature", "value").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    total = texts.groupBy("feature").agg(F.sum("train").alias("n_train"), F.sum("test").alias("n_test"))
    gap = F.abs(F.col("train") / _some("n_train") - F.col("test") / _some("n_test"))
    words = texts.join(total, "feature").groupBy("feature").agg((F.sum(gap) / 2).alias("shift"))

    kinds = [(c, "numeric") for c in numeric] + [(c, "text") for c in TEXT]
    features = flows.sparkSession.createDataFrame(kinds, "feature string, kind string")
    return features.join(numbers.unionByName(words), "feature", "left").select("feature", "kind", "shift")


def _some(count: str) -> F.Column:
    """A count to divide by, null instead of zero."""
    return F.when(F.col(count) > 0, F.col(count))
