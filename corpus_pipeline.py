"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the one before it kept,
and returns the columns of ``docs``; only the last returns token ids.  ``sf_dir`` holds
documents.parquet, and labels.parquet for the quality stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsight.llm import jaccard_join, line_templates, quality_lines, sentencepiece_codec, source_mix
from flowsight.llm.queries import default_vocabulary, documents
from flowsight.session import discard, saved

_KNOWN = ("doc_id", "text", "source")
_OTHERS = "_others"


def _packed(docs: DataFrame) -> DataFrame:
    """Columns that no stage knows go along as one, so that their names clash with nothing."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in _KNOWN]
    return docs.select(*[c for c in docs.columns if c in _KNOWN], F.struct(*others, F.lit(0)).alias(_OTHERS))


def _unpacked(result: DataFrame, docs: DataFrame) -> DataFrame:
    """``result`` with the columns of ``docs``."""
    return result.select(*[F.col(c) if c in _KNOWN else F.col(_OTHERS)[c].alias(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of enough words whose lines are mostly content."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = quality_lines.judge_quality(_packed(docs), quality_lines.fit_line_model(docs.select("doc_id", "text"), labels))
    return _unpacked(judged.filter("kept"), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take template lines that recur across documents out of the texts."""
    return _unpacked(line_templates.drop_template_lines(_packed(docs)), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the longest text under the smallest id.

    Documents without an id are in no group; their rows equal in all columns stay once.
    """
    groups = jaccard_join.near_duplicates(docs.select("doc_id", "text"))
    others = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    row = F.xxhash64(*[c for c in docs.columns if c in _KNOWN], _OTHERS)
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), row)).orderBy(F.length("text").desc_nulls_last(), row)
    kept = _packed(docs).join(others, "doc_id", "left_anti").withColumn("_place", F.row_number().over(same))
    return _unpacked(kept.filter("_place = 1"), docs)


def source_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or leave out documents so that the sources reach their target weights."""
    sized = source_mix.with_sampling_key(_packed(docs))
    plan = source_mix.mixing_plan(saved(sized.select("source", "size", "key"), "sized"))
    mixed = source_mix.mix(sized, plan).filter("taken > 0")
    times = (F.col("taken") / F.col("size")).cast("int")
    return _unpacked(mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times))), docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, source and token_ids."""
    model = sentencepiece_codec.unigram_model(default_vocabulary())
    return sentencepiece_codec.encode(docs.select("doc_id", "source", "text"), model)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("source_mixture", source_mixture),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents.parquet; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        result = saved(stage(spark, docs, sf_dir), name)
        discard(docs)
        docs = result
    return docs
