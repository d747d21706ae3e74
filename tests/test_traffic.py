"""Flows cleaned as they are read: the same rows as the clean table, and none of them moves."""

from __future__ import annotations

from flowsight import jobs
from flowsight.plans.clean import REPEAT_COLS


def test_traffic_has_the_rows_of_the_clean_table(spark, small_dir):
    whole, read = jobs.flows(spark, small_dir).drop(*REPEAT_COLS), jobs.traffic(spark, small_dir)
    assert read.columns == whole.columns
    assert read.exceptAll(whole).count() == whole.exceptAll(read).count() == 0


def test_traffic_moves_no_flow(spark, small_dir):
    for rows in (jobs.traffic(spark, small_dir), jobs._split(spark, small_dir, "test")):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "InMemoryTableScan" not in plan
