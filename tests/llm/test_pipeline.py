"""Every stage of the pipeline on small made-up documents with clashing extra columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("n_words", "size", "key", "target", "taken", "dropped", "n_dropped", "kept", "component_id", "set_key", "a.b", "lang")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """200 texts of plain words in two sources, a menu line in all of them, some copies and junk."""
    rng = random.Random(6)
    words = ["".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 5))) for _ in range(400)]
    rows = []
    for i in range(200):
        lines = [" ".join(rng.choice(words) for _ in range(12)) + "." for _ in range(6)]
        rows.append((i, "\n".join(["Home News About us Contact", *lines]), "web" if i % 3 else "books"))
    rows += [(1000 + i, rows[i][1] + " again", "web") for i in range(20)]
    rows += [(2000, "%% $$ ## ||", "web"), (2001, "", None), (2002, None, "books")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select("doc_id", *[F.col("doc_id").cast("string").alias(c) for c in CLASHING], "source", "text")
    folder = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.select("doc_id", (F.col("doc_id") < 2000).cast("int").alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_stages_keep_all_columns_as_they_are(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = {"quality_rules": 220, "line_dedup": 220, "near_duplicates": 200}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name)
        assert docs.columns == before.columns and docs.count() == expected.get(name, docs.count())
        same = [F.col(f"`{c}`") == F.col("doc_id").cast("string") for c in CLASHING]
        assert docs.where(~F.least(*same)).count() == 0
        if name != "quality_rules":
            assert docs.where(F.col("text").contains("Home News")).count() == 0
    tokens = corpus_pipeline.tokens(spark, docs, folder)
    assert tokens.columns == ["doc_id", "source", "token_ids"] and tokens.where("size(token_ids) > 50").count() == docs.count()


def test_run_applies_all_stages(spark, folder):
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
