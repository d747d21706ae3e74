"""Incremental risk scoring of arriving test flows.

Thresholds are computed once from the training flows and frozen into a one-row
literal table before the stream starts, so every micro-batch scores with the same
figures.  Rows arrive already carrying their anomaly score and class probabilities
(from whatever scorer the caller applies per row); scoring is then a per-row
projection without state, so a row counts however late it comes.  The sink appends each
batch under its id, and the final read keeps one row per flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowsight.plans.risk import RISK_COLS, score_joined
from flowsight.streaming.sinks import append_batches, run_available


def frozen(df: DataFrame) -> DataFrame:
    """A one-row (or few-row) frame materialised as literals, detached from its source plan."""
    rows = df.collect()
    if len(rows) > 1000:
        raise ValueError("only small frames can be frozen into literals")
    return df.sparkSession.createDataFrame(rows, df.schema)


def score_stream(rows: DataFrame, thresholds: DataFrame, dim: DataFrame) -> DataFrame:
    """Risk rows for streaming ``rows`` keyed by ``flow_id``, one for each delivery of a flow."""
    return score_joined(rows, frozen(thresholds), frozen(dim))


def run_risk_stream(scored: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Run (or resume) the scoring stream into the flow risk table at ``sink_path``."""
    run_available(scored, checkpoint, append_batches(sink_path))


def final_flow_risk(spark: SparkSession, sink_path: str) -> DataFrame:
    """The flow risk table with one row per flow (replayed batches collapse)."""
    return spark.read.parquet(sink_path).dropDuplicates(["flow_id"]).select(*RISK_COLS)
