"""Trained models on the clean flows: shapes, probability laws and minimum quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsight import jobs
from flowsight.operators import metrics as M


@pytest.fixture(scope="module")
def data(spark, data_root):
    return str(data_root / "sf0.01")


def test_feature_matrix_covers_both_splits(spark, data):
    fm = jobs.build_feature_matrix(spark, data)
    assert fm.count() == jobs.flows(spark, data).count()
    width = len(fm.first()["features"])
    assert width == len(jobs.feature_spec(spark, data).names)


def test_binary_classifier_quality(spark, data):
    preds = jobs.train_binary_classifier(spark, data)
    test = jobs.flows(spark, data).where(F.col("split") == "test").select("flow_id", "label")
    assert preds.count() == test.count()
    joined = preds.join(test, "flow_id")
    assert joined.count() == test.count()
    assert joined.where((F.col("p_attack") < 0) | (F.col("p_attack") > 1)).count() == 0
    assert joined.where(F.col("pred_attack") != (F.col("p_attack") >= 0.5).cast("int")).count() == 0
    assert M.roc_auc(joined, "p_attack", "label").first()["roc_auc"] >= 0.90
    assert M.binary_metrics(joined, "label", "pred_attack").first()["recall"] >= 0.80


def test_multiclass_probabilities_and_accuracy(spark, data):
    preds = jobs.train_multiclass_classifier(spark, data)
    pcols = [c for c in preds.columns if c.startswith("p_")]
    assert len(pcols) == 10
    total = sum((F.col(c) for c in pcols), F.lit(0.0))
    assert preds.where(F.abs(total - 1.0) > 1e-6).count() == 0
    test = jobs.flows(spark, data).where(F.col("split") == "test").select("flow_id", "attack_cat")
    acc = preds.join(test, "flow_id").agg(F.avg((F.col("pred_attack_cat") == F.col("attack_cat")).cast("double"))).first()[0]
    assert acc >= 0.70


def test_anomaly_scores_are_normalised(spark, data):
    s = jobs.anomaly_scores(spark, data)
    assert s.where((F.col("anomaly_score_norm") < 0) | (F.col("anomaly_score_norm") > 1)).count() == 0
    flagged = s.agg(F.avg("anomaly_flag")).first()[0]
    assert 0.0 < flagged < 1.0


def test_importances(spark, data):
    fi = jobs.feature_importance(spark, data)
    for task in ("binary", "multiclass"):
        rows = fi.where(F.col("task") == task)
        if rows.count():
            assert rows.where(F.col("importance") > 0).count() <= 20
    perm = jobs.permutation_importance(spark, data)
    drops = {r["feature"]: r["ap_drop"] for r in perm.collect()}
    assert set(drops) == {*jobs.feature_spec(spark, data).numeric, "proto", "service", "state"}
    assert max(drops.values()) > 0
