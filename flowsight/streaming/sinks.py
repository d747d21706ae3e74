"""Micro-batch sinks that only append, so that a batch replayed after a failure does no harm."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch to the parquet table at ``path``.

    Every row carries its ``batch_id``; a batch replayed after a failure writes the same
    rows again under the same id, and readers keep one copy per key and batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def run_available(rows: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Pass everything available now, from the checkpointed position on, to ``write``; then stop."""
    q = (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
