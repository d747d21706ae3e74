"""One function per published result, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds documents.parquet, pages.parquet, embeddings.parquet and labels.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.llm import (
    hard_negatives,
    hash_tree,
    jaccard_join,
    language_id,
    line_templates,
    phrase_mining,
    pitman_yor,
    quality_lines,
    sentencepiece_codec,
    source_mix,
    substring_dedup,
    topk_search,
    url_filter,
)
from flowsight.session import saved

SHARDS = 8
QUERY_STEP = 20
ANCHOR_STEP = 100
VOCABULARY = "piece_bpe_32k.model"
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, words removed as repeated, and a digest of the words kept."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    kept = substring_dedup.remove_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives the text again.

    ``vocabulary`` is the path of a SentencePiece model; by default one in TOKENIZER_DIR.
    """
    model = sentencepiece_codec.unigram_model(vocabulary or default_vocabulary())
    docs = documents(spark, data_dir).select("doc_id", F.md5("text").alias("digest"), "text")
    decoded = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model)
    same = F.md5("text").eqNullSafe(F.col("digest"))
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", same.alias("round_trip"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by target weights takes of each document."""
    docs = source_mix.with_sampling_key(documents(spark, data_dir)).select("doc_id", "source", "size", "key")
    sized = saved(docs, "sized")
    mixed = source_mix.mix(sized, source_mix.mixing_plan(sized))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles of each document and the smallest doc_id among its near duplicates."""
    return jaccard_join.near_duplicates(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document, and whether the quality rules keep it."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = quality_lines.fit_line_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_lines.judge_quality(docs, model).select("doc_id", *counts, "base_failed", "kept", "content_share")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other vectors of every twentieth vector by inner product."""
    vectors = topk_search.integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    vectors = saved(vectors, "vectors")
    return topk_search.top_k(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0))


def template_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines of recurring templates, and how many went."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return line_templates.drop_template_lines(docs)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among eight shards, and its shard among nine."""
    placed = hash_tree.assign_shards(documents(spark, data_dir), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of them is held out from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    docs = documents(spark, data_dir).select("doc_id", held_out, "text", "lang")
    model = language_id.fit_language_model(docs.filter("not held_out"))
    return language_id.identify_languages(docs.drop("lang"), model)


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector; a seventh of the labels is noisy on purpose."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").withColumn("label", label)
    vectors = saved(hard_negatives.labelled_vectors(rows), "vectors")
    return hard_negatives.mine_hard_negatives(vectors, vectors.filter(F.col("id") % ANCHOR_STEP == 0))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrase_mining.mine_phrases(documents(spark, data_dir).select("lang", "text"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document; a seventh of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = pitman_yor.score_texts(documents(spark, data_dir).select("doc_id", "text", (~held_out).alias("learn")))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
