"""Input file inventory and dataset release detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, paths: list[str], header_chars: int = 80) -> DataFrame:
    """Per input parquet file: name, size in MB, data rows and the start of its header line.

    The header line is the comma-joined column names as a CSV export would carry them.
    Row counts come from one scan of the file metadata column.
    """
    frames = []
    for p in paths:
        df = spark.read.parquet(p)
        header = ",".join(df.columns)[:header_chars]
        frames.append(
            df.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("_size"))
            .groupBy("file", "_size")
            .agg(F.count(F.lit(1)).alias("data_rows"))
            .select("file", F.round(F.col("_size") / 1e6, 2).alias("size_mb"), "data_rows", F.lit(header).alias("first_line"))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def detect_release(inventory: DataFrame) -> DataFrame:
    """Which release the files form: numbered headerless parts ('full'), a train/test pair, else an error."""
    names = inventory.agg(F.collect_set("file").alias("_f"))
    full = F.exists("_f", lambda f: f.rlike(r"_[0-9]+\.(csv|parquet)$"))
    pair = F.exists("_f", lambda f: f.contains("train")) & F.exists("_f", lambda f: f.contains("test"))
    kind = F.when(full, "full").when(pair, "train_test").otherwise(F.raise_error(F.lit("no flow release found")))
    return names.select(kind.alias("release"), F.array_sort("_f").alias("files"))
