"""Quality counts, URL rules and source targets against plain Python, on random made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from flowsight.llm import quality_lines, source_mix, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n):
    rng = random.Random(12)
    words = ["a", "bé", "c#", "%d", "e|f", "日本", "<b>", "seven", "x" * 30]
    for _ in range(n):
        few = rng.sample(words, rng.choice([1, 3, 9]))
        yield "".join(rng.choice(few) + rng.choice([" ", " ", "  ", "\t", "\n", "\n", "\r\n", " \n \n"]) for _ in range(rng.randrange(60)))


def plain_counts(text):
    words = WORD.findall(text)
    seen, same_lines = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            same_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), same_lines, len(repeated), failed


def test_quality_counts(spark):
    texts = [*made_up_texts(300), "", " \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = quality_lines.fit_line_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = quality_lines.judge_quality(docs, model).orderBy("doc_id").select(*columns).collect()
    assert [tuple(r) for r in got] == [plain_counts(t) for t in texts]


def plain_verdict(url, rules):
    host, path = "", ""
    if url is not None and "://" in url:
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.DOTALL).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]), len(r[1])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_url_rules(spark):
    rng = random.Random(13)
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("net", "/y", "block"), ("b.net", "/y", "allow")]
    part = lambda: rng.choice(["a", "b", "A", "www", "com", "net", "é"])
    urls = [None, "", "://", "a.com/x/"]
    for _ in range(400):
        host = ".".join([*(part() for _ in range(rng.randrange(3))), rng.choice(["com", "net", "a.com", "B.a.com", "b.net"])])
        path = "".join(rng.choice(["/", "/x", "/x/", "/y", "z", "?q=/x/", "#/y", "://", "\n"]) for _ in range(rng.randrange(4)))
        urls.append(rng.choice(["http://", "https://", "", "x://"]) + host + path)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r["page_id"]: tuple(r)[1:] for r in judged.select("page_id", "host", "path", "rule", "verdict").collect()}
    assert got == {i: plain_verdict(url, rules) for i, url in enumerate(urls)}


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; what exceeds a limit goes to the others, until nothing does."""
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        target |= {s: float(most * sizes[s]) for s in over}
        left -= sum(target[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("seed", [1, 2])
def test_source_targets(spark, seed):
    rng = np.random.default_rng(seed)
    sizes = {s: int(n) for s, n in zip(["a", "B", "é", "zz", None], rng.integers(1, [20, 4000, 300, 50, 900]))}
    rows = [(i, "w " * int(part), s) for s, n in sizes.items() for i, part in enumerate([n // 2, n - n // 2])]
    sized = source_mix.with_sampling_key(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = {r["source"]: r["target"] for r in source_mix.mixing_plan(sized.cache()).collect()}
    assert got == pytest.approx(plain_targets(sizes))
