"""Evaluation metrics as relational aggregations over (label, prediction, score) rows.

Ranking metrics reduce the rows to distinct scores with positive and negative counts,
then take exact running totals over range partitions (see ``ranking``), so ties are
grouped exactly and no stage is single-threaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.functions import round_half_up, safe_div
from flowsight.operators.ranking import cumulative_by_value


def _counts(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.select(
        F.col(score).cast("double").alias("_s"),
        (F.col(label) == 1).cast("bigint").alias("_pos"),
        (F.col(label) != 1).cast("bigint").alias("_neg"),
    )


def binary_metrics(df: DataFrame, label: str = "label", pred: str = "pred", by: list[str] | None = None, digits: int | None = 4) -> DataFrame:
    """Confusion counts and precision, recall, F1, FPR, accuracy (zero denominators give 0)."""
    by = list(by or [])
    y, p = F.col(label) == 1, F.col(pred) == 1
    agg = df.groupBy(*by).agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(y & ~p).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    prec = safe_div(tp, tp + fp, 0.0)
    rec = safe_div(tp, tp + fn, 0.0)
    f1 = safe_div(2 * prec * rec, prec + rec, 0.0)
    fpr = safe_div(fp, fp + tn, 0.0)
    acc = safe_div(tp + tn, tp + fp + tn + fn, 0.0)

    def r(c):
        return round_half_up(c, digits) if digits is not None else c

    return agg.select(
        *by, "tp", "fp", "tn", "fn",
        r(prec).alias("precision"), r(rec).alias("recall"), r(f1).alias("f1"), r(fpr).alias("fpr"), r(acc).alias("accuracy"),
    )


def roc_auc(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Exact ROC-AUC: P(score of a positive > score of a negative), ties counting one half."""
    cum = cumulative_by_value(_counts(df, score, label), "_s", ["_pos", "_neg"])
    agg = cum.agg(
        F.sum(F.col("_pos") * F.col("_neg_before") + 0.5 * F.col("_pos") * F.col("_neg")).alias("_u"),
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        F.when(both, F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("roc_auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def average_precision(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Step-wise average precision over distinct thresholds: sum of recall gain x precision."""
    cum = cumulative_by_value(_counts(df, score, label), "_s", ["_pos", "_neg"], descending=True)
    prec = F.col("_pos_upto") / (F.col("_pos_upto") + F.col("_neg_upto"))
    agg = cum.agg(F.sum(F.col("_pos") * prec).alias("_num"), F.sum("_pos").alias("_p"))
    return agg.select(F.when(F.col("_p") > 0, F.col("_num") / F.col("_p")).alias("average_precision"))


def average_precision_by(df: DataFrame, score: str, label: str, keys: list[str]) -> DataFrame:
    """``average_precision`` for every group of ``keys`` in one job."""
    base = df.select(
        *keys,
        F.col(score).cast("double").alias("_s"),
        (F.col(label) == 1).cast("bigint").alias("_pos"),
        (F.col(label) != 1).cast("bigint").alias("_neg"),
    )
    cum = cumulative_by_value(base, "_s", ["_pos", "_neg"], keys=keys, descending=True)
    prec = F.col("_pos_upto") / (F.col("_pos_upto") + F.col("_neg_upto"))
    agg = cum.groupBy(*keys).agg(F.sum(F.col("_pos") * prec).alias("_num"), F.sum("_pos").alias("_p"))
    return agg.select(*keys, F.when(F.col("_p") > 0, F.col("_num") / F.col("_p")).alias("average_precision"))


def curve_points(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """ROC and precision-recall points at every distinct score threshold, with prevalence."""
    cum = cumulative_by_value(_counts(df, score, label), "_s", ["_pos", "_neg"], descending=True)
    tot = cum.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    tp, fp = F.col("_pos_upto"), F.col("_neg_upto")
    return cum.crossJoin(F.broadcast(tot)).select(
        F.col("_s").alias("threshold"),
        tp.cast("bigint").alias("tp"),
        fp.cast("bigint").alias("fp"),
        safe_div(tp, F.col("_P")).alias("tpr"),
        safe_div(fp, F.col("_N")).alias("fpr"),
        safe_div(tp, tp + fp).alias("precision"),
        safe_div(tp, F.col("_P")).alias("recall"),
        safe_div(F.col("_P"), F.col("_P") + F.col("_N")).alias("prevalence"),
    )


def confusion_long(df: DataFrame, actual: str, predicted: str, classes: DataFrame) -> DataFrame:
    """Confusion counts over the full grid of ``classes`` (one column ``class_name``), zeros kept.

    Actual values outside the class list keep their observed pairs.  ``row_share`` is
    flows over the rows of that actual class (0 when the class has none).
    """
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("flows")
    )
    cl = F.broadcast(classes.select(F.col("class_name")))
    grid = cl.select(F.col("class_name").alias("actual")).crossJoin(cl.select(F.col("class_name").alias("predicted")))
    full = grid.join(counts, ["actual", "predicted"], "full_outer").select(
        "actual", "predicted", F.coalesce("flows", F.lit(0)).cast("bigint").alias("flows")
    )
    totals = counts.groupBy("actual").agg(F.sum("flows").alias("_row"))
    return full.join(totals, "actual", "left").select(
        "actual", "predicted", "flows", safe_div(F.col("flows"), F.col("_row"), 0.0).alias("row_share")
    )


def class_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro, weighted averages and accuracy."""
    act = df.groupBy(F.col(actual).alias("class_name")).agg(F.count(F.lit(1)).alias("support"))
    pred = df.groupBy(F.col(predicted).alias("class_name")).agg(F.count(F.lit(1)).alias("_pred"))
    hit = df.where(F.col(actual) == F.col(predicted)).groupBy(F.col(actual).alias("class_name")).agg(
        F.count(F.lit(1)).alias("_hit")
    )
    per = (
        act.join(pred, "class_name", "full_outer")
        .join(hit, "class_name", "left")
        .select(
            "class_name",
            F.coalesce("support", F.lit(0)).alias("support"),
            F.coalesce("_pred", F.lit(0)).alias("_pred"),
            F.coalesce("_hit", F.lit(0)).alias("_hit"),
        )
    )
    p = safe_div(F.col("_hit"), F.col("_pred"), 0.0)
    r = safe_div(F.col("_hit"), F.col("support"), 0.0)
    per = per.select("class_name", p.alias("precision"), r.alias("recall"), "support", "_hit")
    per = per.withColumn("f1", safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"), 0.0))
    tot = per.agg(
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
        F.sum("support").alias("n"),
        F.sum("_hit").alias("hits"),
    )
    acc = safe_div(F.col("hits"), F.col("n"), 0.0)
    extra = tot.select(
        F.explode(
            F.array(
                F.struct(F.lit("macro avg").alias("class_name"), F.col("mp").alias("precision"), F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("weighted avg").alias("class_name"), safe_div(F.col("wp"), F.col("n"), 0.0).alias("precision"), safe_div(F.col("wr"), F.col("n"), 0.0).alias("recall"), safe_div(F.col("wf"), F.col("n"), 0.0).alias("f1"), F.col("n").alias("support")),
                F.struct(F.lit("accuracy").alias("class_name"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"), F.col("n").alias("support")),
            )
        ).alias("r")
    ).select("r.*")
    return per.select("class_name", "precision", "recall", "f1", F.col("support").cast("bigint")).unionByName(
        extra.select("class_name", "precision", "recall", "f1", F.col("support").cast("bigint"))
    )
