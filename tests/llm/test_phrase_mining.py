"""Phrase mining against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from flowsight.llm import phrase_mining


def brute_force(rows, longest, least, top, absorb):
    counts = defaultdict(Counter)
    for lang, text in rows:
        own = counts["und" if lang is None else lang]
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            own[()] += len(words)
            own.update(words[i : i + n] for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        phrases = [p for p in f if len(p) > 1 and f[p] >= least]
        parts = defaultdict(int)
        for p in phrases:
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                parts[part] = max(parts[part], f[p])
        ranked = []
        for p in phrases:
            if 100 * parts[p] < absorb * f[p] or not parts[p]:
                score, k = min((1000 * f[p] * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        ranked = sorted(ranked)[:top]
        out += [(lang, i + 1, p.decode(), -a, left, right, f[()], -s) for i, (s, a, p, left, right) in enumerate(ranked)]
    return sorted(out)


def made_up_texts(n):
    rng = random.Random(4)
    words = ["de", "la", "New", "new", "york", "CITY", "é", "À", "x", " b", "日本"] + [f"r{i}" for i in range(300)]
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "!? ", " ; ", "\v"]
    for i in range(n):
        text = "".join(rng.choice(words[: rng.choice([5, 11, 311])]) + rng.choice(marks) for _ in range(rng.randrange(60)))
        yield ("fr", "en", None, "und", "")[i % 5], text


def test_phrases_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "_FLUSH", 500)
    monkeypatch.setattr(phrase_mining, "_BLOCK", 700)
    rows = [*made_up_texts(900), ("fr", None), ("en", ""), ("en", " \t.,"), (None, "one two three four five six seven"), ("de", "a " * 3000)]
    rows += [("en", "new york city hall is old")] * 40
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, word string").repartition(3)
    for longest, least, top, absorb in ((5, 6, 2000, 100), (3, 20, 7, 60), (2, 6, 50, 100)):
        got = phrase_mining.mine_phrases(docs, longest, least, top, absorb)
        assert sorted(map(tuple, got.collect())) == brute_force(rows, longest, least, top, absorb)


def test_products_beyond_64_bits(spark):
    count = 3_000_000_000
    rows = [(1, [], 9 * 10**18), (1, [5], count), (1, [6], count + 1), (1, [5, 6], count - 1)]
    cut = phrase_mining._best_cuts(spark.createDataFrame(rows, "lang_key long, ids array<long>, f long")).first()
    assert cut["score"] == 1000 * (count - 1) * 9 * 10**18 // (count * (count + 1))


def test_no_documents_and_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrase_mining.mine_phrases(docs).count() == 0
    assert phrase_mining.mine_phrases(spark.createDataFrame([("en", None), (None, "a b")], docs.schema)).count() == 0
