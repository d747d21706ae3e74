"""Hard negatives against all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np

from flowsight.llm import hard_negatives


def brute_force(rows, anchors, positives=5, negatives=10):
    """All scores of all pairs in Python integers."""
    out = []
    for a, la, va in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, label, v in rows if i != a and len(v) == len(va))
        for s, p, _ in [x for x in scored if x[2] == la][:positives]:
            fit = [x for x in scored if x[2] != la and 30 * -s <= 100 * -x[0] <= 90 * -s][:negatives]
            out += [(a, p, rank + 1, i, -s, -t) for rank, (t, i, _) in enumerate(fit)]
    return sorted(out)


def test_exact_products_of_small_large_and_long_vectors():
    rng = np.random.default_rng(1)
    for most, dim in ((300, 64), (2**29, 7), (5, 3000), (1, 1), (4, 0)):
        a, b = rng.integers(-most, most, (9, dim)), rng.integers(-most, most, (300, dim))
        a[0], b[0] = -most, -most
        expected = np.array([[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a])
        assert (hard_negatives.exact_products(a, b)(slice(0, 9), slice(0, 300)) == expected).all()


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_VECTOR_LANE", 500)
    monkeypatch.setattr(hard_negatives, "_ANCHOR_LANE", 60)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(0, 3)), [float(x) for x in rng.integers(-2, 6, 4)]) for i in range(600)]
    rows += [(i, 1, [1.0, 2.0, 3.0, 1.0]) for i in range(600, 900)]  # one vector many times
    rows += [(900, 1, [3.0, 1.0]), (901, 2, [2.0, 1.0]), (902, 1, [3.0, 2.0]), (920, 7, [1.0, 1.0, 1.0, 1.0])]
    unusable = [(940, 1, None), (941, None, [1.0] * 4), (942, 1, [1.0, None, 1.0, 1.0]), (943, 1, [float("nan")] * 4), (None, 1, [1.0] * 4)]
    df = spark.createDataFrame(rows + rows[:5] + unusable, "vec_id long, label int, embedding array<double>")
    df = df.withColumn("rank", df.vec_id).withColumn("score", df.vec_id)
    vectors = hard_negatives.labelled_vectors(df, 2)
    got = hard_negatives.mine_hard_negatives(vectors, vectors.filter("id % 20 = 0"))
    integers = [(i, label, [int(2 * x) for x in v]) for i, label, v in rows]
    assert sorted(map(tuple, got.collect())) == brute_force(integers, set(range(0, 960, 20)))


def test_no_vectors(spark):
    df = hard_negatives.labelled_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"))
    assert hard_negatives.mine_hard_negatives(df, df).count() == 0
