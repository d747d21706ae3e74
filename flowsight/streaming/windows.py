"""Attack and flow counts per ten-minute event-time window and service, from a stream.

A row counts however late it comes, and once however often it is delivered.  No watermark could
promise that, so what the stream has seen is kept in two tables instead of in its state:

* ``seen`` holds the key of each flow counted so far, in folders by day of start time.  A
  micro-batch is compared only with the days that its own rows fall on;
* ``changes`` holds what each micro-batch adds to the counts of each window, however old the
  window is.  The result is their sum.

Both tables are only appended to.  Rows carry the number of their micro-batch: one that runs again
after a failure compares itself with earlier ones, adds the same rows again, and repeats drop out
when the tables are read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.plans.hosts import utc_floor
from flowsight.streaming.sinks import run_available
from flowsight.streaming.sources import read_flow_stream

WINDOW_SECONDS = 600  # ten minutes
_SEEN = "split string, id bigint, batch_id bigint, day bigint"
_CHANGES = "window_start timestamp, service string, flows bigint, attack_flows bigint, batch_id bigint"


def count_new_flows(table: str, seconds: int = WINDOW_SECONDS) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds the flows of a micro-batch not seen before to the counts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.floor(F.unix_seconds("stime") / 86400).alias("day")
        rows = batch.select("split", "id", day, utc_floor("stime", seconds).alias("window_start"), "service", "label")
        rows = rows.where(F.col("day").isNotNull()).dropDuplicates(["split", "id"]).persist()
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        batch_number = F.lit(batch_id).cast("bigint").alias("batch_id")
        # Appending no rows makes the table if this is the first batch.
        rows.limit(0).select("split", "id", batch_number, "day").write.mode("append").partitionBy("day").parquet(f"{table}/seen")
        earlier = spark.read.schema(_SEEN).parquet(f"{table}/seen").where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
        fresh = rows.join(earlier.select("split", "id"), ["split", "id"], "left_anti").persist()
        changes = fresh.groupBy("window_start", "service").agg(F.count(F.lit(1)).alias("flows"), F.sum("label").cast("bigint").alias("attack_flows"))
        changes.select("*", batch_number).write.mode("append").parquet(f"{table}/changes")
        # Last, because Spark forgets rows kept in memory that were read from a table once it is written to.
        fresh.select("split", "id", batch_number, "day").write.mode("append").partitionBy("day").parquet(f"{table}/seen")
        fresh.unpersist()
        rows.unpersist()

    return write


def run_window_counts(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the windowed-count stream over both splits; return the counts."""
    train, test = (
        read_flow_stream(spark, path, split, max_files_per_trigger) for path, split in ((train_path, "train"), (test_path, "test"))
    )
    run_available(train.unionByName(test), checkpoint, count_new_flows(table))
    return window_counts(spark, table)


def window_counts(spark: SparkSession, table: str) -> DataFrame:
    """(window_start, service, flows, attack_flows) after all micro-batches so far."""
    changes = spark.read.schema(_CHANGES).parquet(f"{table}/changes").dropDuplicates()
    return changes.groupBy("window_start", "service").agg(F.sum("flows").alias("flows"), F.sum("attack_flows").alias("attack_flows"))
