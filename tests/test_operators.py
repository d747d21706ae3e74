"""Rank, metric and statistics operators against brute-force Python on small built rows.

The rows include ties, repeated scores, nulls and single-class groups on purpose.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from flowsight.operators import metrics as M
from flowsight.operators import stats as S
from flowsight.operators.ranking import global_row_number, ntile_bins


def _scored_rows(n=300, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = 1 if rnd.random() < 0.4 else 0
        # few distinct scores, so many ties across both classes
        score = round(rnd.random() * 0.6 + 0.3 * label, 1)
        rows.append((i, label, score))
    return rows


def _brute_auc(rows):
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    u = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return u / (len(pos) * len(neg))


def _brute_ap(rows):
    thresholds = sorted({s for _, _, s in rows}, reverse=True)
    n_pos = sum(y for _, y, _ in rows)
    ap, prev_recall = 0.0, 0.0
    for t in thresholds:
        sel = [y for _, y, s in rows if s >= t]
        tp = sum(sel)
        recall = tp / n_pos
        ap += (recall - prev_recall) * (tp / len(sel))
        prev_recall = recall
    return ap


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(_scored_rows(), "flow_id long, label int, score double")


def test_roc_auc_with_ties(scored):
    got = M.roc_auc(scored, "score", "label").first()
    assert got["roc_auc"] == pytest.approx(_brute_auc(_scored_rows()), abs=1e-12)


def test_average_precision_with_ties(scored):
    got = M.average_precision(scored, "score", "label").first()["average_precision"]
    assert got == pytest.approx(_brute_ap(_scored_rows()), abs=1e-12)


def test_auc_of_one_class_is_null(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.9)], "flow_id long, label int, score double")
    row = M.roc_auc(df, "score", "label").first()
    assert row["roc_auc"] is None and row["n_pos"] == 2 and row["n_neg"] == 0


def test_binary_metrics_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (0, 0)], "label int, pred int")
    r = M.binary_metrics(df, "label", "pred").first()
    assert (r["tp"], r["fp"], r["tn"], r["fn"]) == (0, 0, 3, 0)
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and r["f1"] == 0.0 and r["accuracy"] == 1.0


def test_global_row_number_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    got = global_row_number(df, ["v", "id"]).orderBy("rn").collect()
    assert [r["rn"] for r in got] == list(range(1, 501))
    assert [(r["v"], r["id"]) for r in got] == sorted((v, i) for i, v in rows)


def test_ntile_matches_sql_ntile(spark):
    rows = [(i, (i * 37) % 101) for i in range(203)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = {r["id"]: r["tile"] for r in ntile_bins(df, ["v", "id"], 20).collect()}
    df.createOrReplaceTempView("nt")
    ref = {r["id"]: r["t"] for r in df.sparkSession.sql("SELECT id, ntile(20) OVER (ORDER BY v, id) AS t FROM nt").collect()}
    assert got == ref


def test_mann_whitney_u_matches_pairs(spark):
    rnd = random.Random(11)
    rows = [(i, 1 if i % 3 == 0 else 0, float(rnd.randint(0, 9)) if i % 17 else None) for i in range(240)]
    df = spark.createDataFrame(rows, "flow_id long, label int, x double")
    got = S.mann_whitney(df, ["x"], "label").first()
    a = [x for _, y, x in rows if y == 1 and x is not None]
    b = [x for _, y, x in rows if y == 0 and x is not None]
    u = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in a for q in b)
    assert got["u_stat"] == pytest.approx(u)
    assert got["rank_biserial"] == pytest.approx(2 * u / (len(a) * len(b)) - 1)
    assert 0.0 <= got["p_value"] <= 1.0


def _avg_ranks(xs):
    order = sorted(range(len(xs)), key=lambda i: xs[i])
    ranks = [0.0] * len(xs)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and xs[order[j + 1]] == xs[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def _pearson(a, b):
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b))
    return cov / math.sqrt(sum((x - ma) ** 2 for x in a) * sum((y - mb) ** 2 for y in b))


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000_000])
def test_spearman_with_either_join(spark, broadcast_bytes):
    rnd = random.Random(5)
    rows = [(i, float(rnd.randint(0, 6)), float(rnd.randint(0, 3) + i % 5)) for i in range(150)]
    df = spark.createDataFrame(rows, "k long, a double, b double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(broadcast_bytes))
    try:
        got = {(r[0], r[1]): r[2] for r in S.spearman(df, ["a", "b"]).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    want = _pearson(_avg_ranks([r[1] for r in rows]), _avg_ranks([r[2] for r in rows]))
    pair = [v for (x, y), v in got.items() if {x, y} == {"a", "b"}]
    assert pair and all(v == pytest.approx(want, abs=1e-9) for v in pair)


def test_chi_square_known_table(spark):
    # 2x2 table [[10, 20], [30, 40]]
    rows = [("x", "p")] * 10 + [("x", "q")] * 20 + [("y", "p")] * 30 + [("y", "q")] * 40
    df = spark.createDataFrame(rows, "a string, b string")
    r = S.chi_square(df, "a", "b").first().asDict()
    obs = {("x", "p"): 10, ("x", "q"): 20, ("y", "p"): 30, ("y", "q"): 40}
    n = 100
    ra = {"x": 30, "y": 70}
    cb = {"p": 40, "q": 60}
    yates = sum((abs(o - ra[a] * cb[b] / n) - 0.5) ** 2 / (ra[a] * cb[b] / n) for (a, b), o in obs.items())
    assert r["dof"] == 1
    assert r["chi2"] == pytest.approx(yates)


def test_many_distinct_values_get_equal_tiles_and_the_right_auc(spark):
    n = 3_000_000
    df = spark.range(n).select(
        "id", F.pmod(F.xxhash64("id"), F.lit(1 << 40)).alias("v"), F.col("id").cast("string").alias("other")
    )
    tiles = ntile_bins(df, ["v", "id"], 20).groupBy("tile").agg(F.count("other").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
    tiles = tiles.orderBy("tile").collect()
    assert [t["n"] for t in tiles] == [n // 20] * 20
    assert all(a["high"] <= b["low"] for a, b in zip(tiles, tiles[1:]))
    scored = spark.range(n).select(F.col("id").alias("score"), (F.col("id") >= n // 2).cast("int").alias("label"))
    assert M.roc_auc(scored, "score", "label").first()["roc_auc"] == pytest.approx(1.0)
    mixed = spark.range(n).select(F.col("id").alias("score"), (F.col("id") % 2).cast("int").alias("label"))
    assert M.roc_auc(mixed, "score", "label").first()["roc_auc"] == pytest.approx(0.5, abs=1e-5)


def test_mann_whitney_of_a_constant_column(spark):
    df = spark.createDataFrame([(i, i % 2, 4.0) for i in range(10)], "flow_id long, label int, x double")
    got = S.mann_whitney(df, ["x"], "label").first()
    assert got["p_value"] == 1.0 and got["rank_biserial"] == 0.0
