"""Model feature preprocessing fitted on training rows and applied to both splits.

The fitted state is small and explicit: the log-transform list, one median and one
interquartile range per numeric column (from a single approximate-percentile pass over
the training split), and the frequent values of each categorical column.  Applying it
is a per-row projection inside generated code followed by MLlib's StringIndexer,
OneHotEncoder and VectorAssembler, so transforming either split is a narrow map with
no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.plans.patterns import numeric_feature_columns, skewed_features
from flowsight.session import discard, saved

CATEGORICAL = ["proto", "service", "state"]
# Port numbers and TCP base sequence numbers identify a connection rather than describe it.
ID_LIKE = {"sport", "dsport", "stcpb", "dtcpb"}
RARE = "__rare__"
# Frequent-value lists are applied as literals up to this many values per column;
# protocol, service and state domains are far smaller.
MAX_FREQUENT_VALUES = 10_000


def model_numeric_columns(flows: DataFrame) -> list[str]:
    return [c for c in numeric_feature_columns(flows) if c not in ID_LIKE]


@dataclass
class FeatureSpec:
    """Everything learnt from the training rows."""

    numeric: list[str]
    logged: list[str]
    median: dict[str, float]
    iqr: dict[str, float]
    frequent: dict[str, list[str]]
    encoder: PipelineModel | None = field(default=None, repr=False)

    @property
    def names(self) -> list[str]:
        """Feature names in vector order: scaled numerics, then one-hot slots."""
        out = list(self.numeric)
        if self.encoder is not None:
            for stage, c in zip(self.encoder.stages[: len(CATEGORICAL)], CATEGORICAL):
                out += [f"{c}={v}" for v in stage.labels] + [f"{c}=<unseen>"]
        return out


def fit_features(train: DataFrame, min_frequency: int = 100, relative_error: float = 1e-4) -> FeatureSpec:
    """Learn log list, robust-scaling figures and frequent categories from ``train``.

    The columns needed are stored once, so that cleaning is not repeated for each figure.
    """
    train = saved(train.select(*numeric_feature_columns(train), *CATEGORICAL), "feature_columns")
    numeric = model_numeric_columns(train)
    skew = skewed_features(train.withColumn("split", F.lit("train"))).where("log_transform").select("column_name")
    logged = sorted(r[0] for r in skew.collect() if r[0] in numeric)
    pre = train.select(*[_log(c, logged) for c in numeric])
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    row = pre.agg(*[F.percentile_approx(c, probs, int(1 / relative_error)).alias(c) for c in numeric]).first()
    median, iqr = {}, {}
    for c in numeric:
        q = row[c] or [0.0, 0.0, 0.0]
        median[c] = float(q[1] or 0.0)
        spread = float((q[2] or 0.0) - (q[0] or 0.0))
        iqr[c] = spread if spread > 0 else 1.0
    counts = _frequent_values(train, min_frequency)
    spec = FeatureSpec(numeric, logged, median, iqr, {c: sorted(counts[c]) for c in CATEGORICAL})
    total = train.count()
    labels = {c: sorted({*counts[c], *([RARE] if sum(counts[c].values()) < total else [])}) for c in CATEGORICAL}
    spec.encoder = _encoder(spec, labels).fit(_project(train, spec, keep=[]))
    discard(train)
    return spec


def _frequent_values(train: DataFrame, min_frequency: int) -> dict[str, dict[str, int]]:
    """Rows of each frequent value, for every categorical column; one job counts them all."""
    values = train.select(*CATEGORICAL).unpivot([], CATEGORICAL, "column", "value").where("value is not null")
    frequent = values.groupBy("column", "value").count().where(F.col("count") >= min_frequency)
    found = {c: {} for c in CATEGORICAL}
    for column, value, n in frequent.limit(len(CATEGORICAL) * MAX_FREQUENT_VALUES + 1).collect():
        found[column][value] = n
    for c, counts in found.items():
        if len(counts) > MAX_FREQUENT_VALUES:
            raise ValueError(f"{c} has more than {MAX_FREQUENT_VALUES} frequent values; too many for a one-hot encoding")
    return found


def _log(c: str, logged: list[str]) -> F.Column:
    x = F.col(c).cast("double")
    return (F.log1p(x) if c in logged else x).alias(c)


def _project(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Scaled numerics (nulls to the median, i.e. 0) and rare-bucketed categoricals."""
    num = [
        F.coalesce((_log(c, spec.logged) - F.lit(spec.median[c])) / F.lit(spec.iqr[c]), F.lit(0.0)).alias(c)
        for c in spec.numeric
    ]
    cat = [
        F.when(F.col(c).isin(spec.frequent[c]), F.col(c)).otherwise(F.lit(RARE)).alias(f"{c}_cat") for c in CATEGORICAL
    ]
    return df.select(*keep, *num, *cat)


def _encoder(spec: FeatureSpec, labels: dict[str, list[str]]) -> Pipeline:
    """One slot for each of the ``labels`` of a column and one for values unseen; fitting reads no rows."""
    idx = [
        StringIndexerModel.from_labels(labels[c], inputCol=f"{c}_cat", outputCol=f"{c}_idx", handleInvalid="keep")
        for c in CATEGORICAL
    ]
    ohe = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], dropLast=False
    )
    asm = VectorAssembler(inputCols=spec.numeric + [f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    return Pipeline(stages=[*idx, ohe, asm])


def transform(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the assembled ``features`` vector."""
    return spec.encoder.transform(_project(df, spec, keep)).select(*keep, "features")
