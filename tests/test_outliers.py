"""Nearest neighbours and the outlier factor against all pairs, on small made-up vectors."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from flowsight import jobs


def made_up_vectors(n, seed):
    """Clusters of very different width, with many equal rows and a few far away."""
    rng = np.random.default_rng(seed)
    centre, width = rng.normal(size=(8, 6)) * 10, np.array([0.01, 0.1, 1, 1, 2, 3, 5, 20])
    at = rng.integers(0, 8, n)
    v = centre[at] + rng.normal(size=(n, 6)) * width[at, None]
    return np.where(rng.random((n, 1)) < 0.3, centre[at], v).round(2)


def brute_force(points, asked, k):
    """Scores by the definition, row by row."""
    distance = lambda a: np.sqrt(((a[:, None] - points) ** 2).sum(axis=2))
    own, other = distance(points), distance(asked)
    np.fill_diagonal(own, np.inf)
    near = np.argsort(own, axis=1, kind="stable")[:, :k]
    reach = np.take_along_axis(own, near, 1).max(axis=1)
    density = lambda d, n: 1 / (1e-10 + np.maximum(np.take_along_axis(d, n, 1), reach[n]).mean(axis=1))
    of_points = density(own, near)
    near = np.argsort(other, axis=1, kind="stable")[:, :k]
    return of_points[near].mean(axis=1) / density(other, near)


def _frame(spark, v, counted):
    df = spark.createDataFrame([(x.tolist(),) for x in v], "v array<double>").withColumn("id", F.xxhash64("v"))
    return df.groupBy("id").agg(F.first("v").alias("v"), F.count("*").alias("n")) if counted else df


def test_attacks_stand_apart(spark, small_dir):
    rows = jobs.local_outlier_scores(spark, small_dir)
    assert rows.count() == jobs.flows(spark, small_dir).where("split = 'test'").count()
    mean = {r["label"]: r["score"] for r in rows.groupBy("label").agg(F.percentile("score", 0.5).alias("score")).collect()}
    assert mean[1] > mean[0] > 0.8
