"""The Pitman-Yor model on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from flowsight.llm import pitman_yor


def made_up_docs(n):
    """Texts of two made-up languages, each with its own syllables."""
    rng = random.Random(8)
    syllables = (["ka", "mi", "to", "ré"], ["strug", "blend", "ox", "ing"])
    for i in range(n):
        word = lambda: "".join(rng.choice(syllables[i % 2]) for _ in range(rng.randrange(1, 4)))
        yield i, " ".join(word() for _ in range(rng.randrange(30))).capitalize(), i % 5 > 0


@pytest.fixture(scope="module")
def scored(spark):
    rows = [*made_up_docs(200), (900, None, True), (901, "", False), (902, " \t\n", None), (903, "日本 " * 2000, False), (903, "Ox  ox", True)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, learn boolean, score double")
    return rows, pitman_yor.score_texts(df, context=3, sweeps=3).toPandas()


def base_figures(rows):
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    tokens = [[*(text or "").translate(lower).split(), "\n"] for _, text, _ in rows]
    c = Counter(t for row, ts in zip(rows, tokens) if row[2] for t in ts)
    total = sum(c.values())
    for (doc_id, _, _), ts in zip(rows, tokens):
        yield doc_id, len(ts), sum(c[t] > 0 for t in ts), total, sum(math.log10((c[t] + 1) / (total + len(c) + 1)) for t in ts)


def test_counts_and_base_score(scored):
    rows, got = scored
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
    for own, expected in zip(sorted(got[columns].itertuples(index=False)), sorted(base_figures(rows))):
        assert tuple(own) == pytest.approx(expected)
    assert len(got) == len(rows)


def test_rare_keys_are_joined_with_the_same_result(spark, scored, monkeypatch):
    rows, expected = scored
    monkeypatch.setattr(pitman_yor, "_MOST_ANSWERS", 50)
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = pitman_yor.score_texts(df, context=3, sweeps=3).toPandas()
    order = ["doc_id", "n_tokens"]
    for name in ("n_known", "base_score", "score"):
        assert np.allclose(got.sort_values(order)[name], expected.sort_values(order)[name], rtol=1e-3)


def test_held_out_texts_score_above_word_frequencies_and_foreign_ones(scored):
    rows, got = scored
    held_out = got[(got["doc_id"] < 200) & ~got["learn"]]
    assert held_out["score"].sum() > held_out["base_score"].sum()
    foreign = got[got["n_tokens"] == 2001].iloc[0]
    assert foreign["score"] / 2001 < 3 * held_out["score"].sum() / held_out["n_tokens"].sum()


def test_probabilities_after_a_context_sum_to_one(spark):
    seen = {b"aba": 90, b"abb": 7, b"cba": 3, b"bab": 60, b"xyz": 1}
    asked = {bytes([*head, last]): 0 for head in (b"ab", b"cb", b"qq") for last in range(256)}
    rows = [(int.from_bytes(k, "big"), c) for k, c in {**asked, **seen}.items()]
    p = pitman_yor.byte_probabilities(spark.createDataFrame(rows, "key long, c long"), 2, 6)
    p = {k.to_bytes(3, "big"): v for k, v in p.collect()}
    for head in (b"ab", b"cb", b"qq"):
        assert sum(v for k, v in p.items() if k[:2] == head) == pytest.approx(1)
    assert p[b"aba"] > 0.8 and p[b"cba"] > p[b"cbb"] > p[b"cbc"] and p[b"qqa"] > p[b"qqc"]


def test_parties_open_tables_as_single_customers_do():
    rng = np.random.default_rng(1)
    n, size, others, p = 4000, 60, 5, 0.3
    got, _ = pitman_yor.seat_parties(np.full(n, size), np.full(n, others), np.full(n, p), 0.5, 1.0, rng)
    mean = {0: 1.0}  # chance of each number of tables after one customer, two, ...
    for seated in range(size):
        after = Counter()
        for t, chance in mean.items():
            new = (1 + 0.5 * (others + t)) * p
            new = 1 if not seated else new / (new + seated - 0.5 * t)
            after[t + 1] += chance * new
            after[t] += chance * (1 - new)
        mean = after
    assert got.mean() == pytest.approx(sum(t * chance for t, chance in mean.items()), rel=0.05)


def test_no_documents(spark):
    assert pitman_yor.score_texts(spark.createDataFrame([], "doc_id long, text string, learn boolean")).count() == 0
