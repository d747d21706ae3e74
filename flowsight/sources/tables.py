"""Table sinks: replace-writes, keyed merges and load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as read back.

    Reading back cuts the lineage: later jobs start from the written files, so a lost
    executor does not recompute the upstream plan.
    """
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w = w.option("header", True)
    w.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).schema(df.schema)
    return reader.load(path)


def reconcile(source: DataFrame, loaded: DataFrame, sum_col: str = "label") -> DataFrame:
    """One row comparing row counts and the sum of ``sum_col`` between source and loaded table."""
    a = source.agg(F.count(F.lit(1)).alias("source_rows"), F.sum(sum_col).cast("bigint").alias("source_label_sum"))
    b = loaded.agg(F.count(F.lit(1)).alias("loaded_rows"), F.sum(sum_col).cast("bigint").alias("loaded_label_sum"))
    both = a.crossJoin(b)
    return both.select(
        "source_rows",
        "loaded_rows",
        "source_label_sum",
        "loaded_label_sum",
        (
            (F.col("source_rows") == F.col("loaded_rows"))
            & F.col("source_label_sum").eqNullSafe(F.col("loaded_label_sum"))
        ).alias("match"),
    )
