"""Mixing, sharding, URL rules and vector search on small made-up rows."""

from __future__ import annotations

from flowsight.llm import hash_tree, source_mix, topk_search, url_filter


def test_mix_reaches_targets_and_repeats_no_document_too_often(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), ["a", "b", "c", None][min(3, i % 10)]) for i in range(2000)]
    rows += [(5000, None, "a"), (5001, "", "z"), (None, "x y", "b")]
    sized = source_mix.with_sampling_key(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    got = source_mix.mix(sized, source_mix.mixing_plan(sized)).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    by_source = got.groupby("source", dropna=False).agg({"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert ((by_source["taken"] - by_source["target"]).abs() <= 7).all()
    assert abs(by_source["target"].sum() - got["size"].sum()) < 1e-6


def test_growing_the_tree_moves_rows_only_to_the_new_shard(spark):
    rows = [(i, f"text {i}") for i in range(3000)] + [(None, None)] * 3
    got = hash_tree.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert set(got["grown_shard"][got["shard"] != got["grown_shard"]]) == {8}
    assert all(sorted(x["slot"]) == list(range(len(x))) for _, x in got.groupby("shard"))
    assert got["shard"].value_counts().min() > 250


def test_rows_move_only_where_shards_or_weights_change(spark):
    trees = {f"s{n}": hash_tree.even_tree(n) for n in range(1, 21)}
    trees["heavy_shard"] = hash_tree.even_tree(8, {5: 3.0})
    trees["light_region"] = [hash_tree.scaled(trees["s8"][0], 0.5), *trees["s8"][1:]]
    got = spark.range(4000).select(*[hash_tree.shard_of("id", tree).alias(name) for name, tree in trees.items()]).toPandas()
    for n in range(1, 20):
        old, new = got[f"s{n}"], got[f"s{n + 1}"]
        assert set(new[old != new]) == {n} and set(new) == set(range(n + 1))
    before, heavy, light = got["s8"], got["heavy_shard"], got["light_region"]
    assert set(heavy[before != heavy]) == {5} and abs((heavy == 5).mean() - 0.3) < 0.04
    moved = before != light
    assert set(before[moved]) == set(range(4)) and set(light[moved]) == set(range(4, 8))
    assert abs((light < 4).mean() - 1 / 3) < 0.04


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x", "block"), ("b.a.com", "/x/y", "allow")], "host string, path string, verdict string")
    urls = ["http://A.com/x", "http://q.b.a.com/x/y?z", "http://b.a.com/x/", "http://aa.com/x", "http://a.com", "a.com/x", None, "http://a.com/x", "http://" + "s." * 3000 + "a.com/xx#f"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    got = [tuple(r) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").select("rule", "verdict").collect()]
    block, default = ("a.com/x", "block"), (None, "allow")
    assert got == [block, ("b.a.com/x/y", "allow"), block, ("com/", "allow"), default, default, default, block, block]


def test_top_k_with_ties_and_unusable_vectors(spark):
    nan = float("nan")
    rows = [(i, [float(i % 5), 1.0, -0.5]) for i in range(60)] + [(60, None), (61, [1.0, None, 0.0]), (62, [nan, 0.0, 0.0]), (63, [1e9, 2e9, -1e9])]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in topk_search.top_k(vectors, vectors.filter("id % 20 = 0"), 7).orderBy("query_id", "rank").collect()]
    own = {i: [int(64 * x) for x in v] for i, v in rows if i < 60 or i == 63}
    expected = []
    for q in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(own[q], v)), i) for i, v in own.items() if i != q)[:7]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert got == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    sized = source_mix.with_sampling_key(docs)
    assert source_mix.mix(sized, source_mix.mixing_plan(sized)).count() == 0
    assert hash_tree.assign_shards(docs, 8).count() == 0
    rules = spark.createDataFrame([("com", "/", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages, rules).count() == 0
    assert url_filter.judge_urls(spark.createDataFrame([(1, "http://a.com/")], pages.schema), rules.limit(0)).count() == 1
    vectors = topk_search.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert topk_search.top_k(vectors, vectors, 3).count() == 0
