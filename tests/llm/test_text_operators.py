"""Text operators on small made-up rows, against brute-force versions and exact round trips."""

from __future__ import annotations

import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flowsight.llm import jaccard_join, language_id, line_templates, quality_lines, sentencepiece_codec, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COMMON = " ".join(f"w{i}" for i in range(40))
OTHER = " ".join(f"v{i}" for i in range(60))
# Made-up rows: copies, near copies, shared passages, nulls, blanks, odd spaces and a long word.
ROWS = [
    (1, COMMON),
    (2, "start " + COMMON.replace(" ", "\n") + "\tend"),
    (3, COMMON),
    (4, None),
    (5, ""),
    (6, " \n "),
    (7, "é" * 5000 + " " + OTHER),
    (8, OTHER + " x"),
    (9, OTHER.upper()),
    (9, "one two three"),
    (10, "one two three"),
    (None, COMMON),
    (11, " ".join(["same"] * 50)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra", 7) for i, t in ROWS], "doc_id long, text string, n_words string, size int")


def test_repeated_passages_match_a_search_of_all_windows(docs):
    first: dict = {}
    for i, t in ROWS:
        words = WORD.findall(t or "")
        for j in range(len(words) - 12 if i is not None else 0):
            key = tuple(words[j : j + 13])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, t in ROWS:
        words = WORD.findall(t or "")
        gone = set()
        for j in range(len(words) - 12 if i is not None else 0):
            if first[tuple(words[j : j + 13])] < i:
                gone |= set(range(j, j + 13))
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = substring_dedup.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_text")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_near_duplicates_find_the_smallest_linked_id(docs):
    got = {(r["doc_id"], r["n_shingles"]): r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert got[1, 36] == got[2, 38] == got[3, 36] == 1
    assert got[7, 57] == got[8, 57] == got[9, 56] == 7
    assert got[9, 1] == got[10, 1] == 7  # through the other text of document 9
    assert got[4, 0] == 4 and got[5, 0] == 5 and got[6, 0] == 6 and got[None, 36] is None
    assert got[11, 1] == 11


def test_chains_of_near_duplicates_are_one_group(spark):
    words = [f"c{i}" for i in range(300)]
    rows = [(i, " ".join(words[10 * i : 10 * i + 150])) for i in range(12)]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {0}


def test_a_repeated_id_ties_its_texts_together(spark):
    rows = [(9, COMMON), (9, OTHER), (3, OTHER), (12, COMMON), (20, "a b"), (20, "a b c"), (None, "x"), (None, "x"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.near_duplicates(docs.filter("doc_id < 20")).collect()
    assert [r["component_id"] for r in got] == [3] * 4
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(3, OTHER), (20, "a b c"), (None, "x"), (None, "y")]))


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    # Made-up families of edited texts around the threshold; all texts share one long passage.
    draw = random.Random(11)
    rows = []
    for family in range(12):
        base = [f"f{family}x{i}" for i in range(draw.randint(40, 160))]
        for _ in range(10):
            words = list(base)
            for _ in range(draw.randint(0, 5)):
                words[draw.randrange(len(words))] = f"new{draw.random()}"
            rows.append((len(rows), " ".join([*COMMON.split(), *words])))
    sets = []
    for _, text in rows:
        words = text.split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 12 < len(set(group)) < len(rows)
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(group))


def test_template_lines_go_and_prose_stays(spark):
    names = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(30)]
    rows = [(i, f"{x}o stands alone here\nRead more about item {i} today\nlast {x}a {x}b {x}c") for i, x in enumerate(names)]
    rows += [(99, None), (100, "")]
    got = {r["doc_id"]: r for r in line_templates.drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i]["n_dropped"] == 1 and got[i]["text"] == f"{x}o stands alone here\nlast {x}a {x}b {x}c" for i, x in enumerate(names))
    assert got[99]["text"] is None and got[100]["text"] == "" and got[100]["n_dropped"] == 0


def letters(i):
    return "".join(chr(97 + int(d)) for d in str(i))


def without_templates(spark, texts):
    """The text of each row after template lines went."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in line_templates.drop_template_lines(rows).orderBy("doc_id").collect()]


def test_recurring_lines_of_any_length_go(spark):
    # Made-up pages; a one-word line and a long passage recur, single numbers differ.
    own = [f"{letters(i)}o stands alone here\n{i}\n\nlast {letters(i)}a {letters(i)}b {letters(i)}c" for i in range(30)]
    assert without_templates(spark, [f"Menu.\n{x}\n{OTHER} {i}" for i, x in enumerate(own)]) == own


def test_pages_of_mostly_shared_lines_count_each(spark):
    # Made-up pages: thirty shared lines and one own line each.
    menu = [f"{letters(i)} menu {letters(i)}x" for i in range(30)]
    own = [f"{letters(i)}o stands {letters(i)}p here" for i in range(12)]
    assert without_templates(spark, ["\n".join([*menu, x]) for x in own]) == own


def test_a_list_in_one_document_is_no_template(spark):
    # Made-up recipes: the list stands in one text, and one other text has a line like it.
    recipe = "\n".join(f"You need {i} grams {letters(i)}" for i in range(12))
    texts = [recipe, *(f"You need {i} grams {letters(i + 50)}" for i in range(11))]
    assert without_templates(spark, texts[:2]) == texts[:2]
    assert without_templates(spark, texts[:9]) == texts[:9]
    assert without_templates(spark, texts) == [""] * 12


def test_spacing_does_not_part_template_lines(spark):
    # Made-up pages: one menu with single spaces, double spaces and tabs.
    own = [f"{letters(i)}o stands {letters(i)}p here" for i in range(12)]
    texts = [("Home  News About", "Home\tNews\tAbout", "Home News \t About\r")[i % 3] + f"\n{x}" for i, x in enumerate(own)]
    assert without_templates(spark, texts) == own


def test_quality_counts_of_odd_texts(docs):
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    model = quality_lines.fit_line_model(docs, labels)
    got = {(r["doc_id"], r["word_chars"]): r for r in quality_lines.judge_quality(docs, model).collect()}
    assert got[4, 0]["base_failed"] and got[4, 0]["text"] is None and not got[4, 0]["kept"]
    assert got[11, 200]["n_repeat_words"] == 50 and got[11, 200]["base_failed"]
    assert got[7, 5000 + len(OTHER.replace(" ", ""))]["kept"]


def test_content_lines_are_told_from_symbols(spark):
    good = "Some plain words stand in this line and say little."
    rows = [(i, "\n".join([good if i % 2 else "%% a$$ || b## && c** %% ||"] * 5 + [f"line {i}"])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality_lines.fit_line_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality")), rounds=60)
    got = quality_lines.judge_quality(docs, model).select("doc_id", "content_share").collect()
    assert all((r["content_share"] > 0.5) == (r["doc_id"] % 2 == 1) for r in got)


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).filter("lang is not null and length(text) > 50")
    model = language_id.fit_language_model(docs.filter("doc_id % 5 <> 0"))
    got = language_id.identify_languages(docs.filter("doc_id % 5 = 0"), model)
    assert got.filter("lang = lang_pred").count() >= 0.95 * got.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 %",), ("the",)], "text string")
    assert [r["lang_pred"] for r in language_id.identify_languages(odd, model).collect()][:3] == ["und"] * 3


def test_rare_scripts_keep_their_letters(spark):
    # Made-up training texts: few in Greek and Russian among many in Latin letters.
    latin = "".join(map(chr, range(97, 123))) + " .,;:!?()[]{}<>+-*/=%&$#"
    rows = [(i, latin * 20, "xx") for i in range(40)] + [(50, "καλημέρα σε όλους", "el"), (51, "доброе утро всем", "ru")]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    pairs = {chr(c): language_id.text_costs(model, pa.array([chr(c)], pa.large_string()))[0][0] for c in (0x3BB, 0x43E)}
    el, ru = model.languages.index("el"), model.languages.index("ru")
    assert pairs["λ"][el] + 1 < pairs["λ"][ru] and pairs["о"][ru] + 1 < pairs["о"][el]


def test_sentencepiece_round_trip(spark):
    texts = ["Hello world", " lead  two ", "▁a▁▁ b▁", "\x00x\ty\n\nz", "日本 😀é", "", "▁", " ", None, "<unk> <s> <0x0A>", "a" * 50_000]
    model = sentencepiece_codec.unigram_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id int, original string, text string")
    back = sentencepiece_codec.decode(sentencepiece_codec.encode(rows, model), model)
    assert back.filter("not (original <=> text)").count() == 0 and back.count() == len(texts)


def test_empty_tables(docs):
    none = docs.filter("false")
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert jaccard_join.near_duplicates(none).count() == 0
    assert line_templates.drop_template_lines(none).count() == 0
    labels = docs.sparkSession.createDataFrame([], "doc_id long, quality int")
    assert quality_lines.judge_quality(none, quality_lines.fit_line_model(none, labels)).count() == 0
