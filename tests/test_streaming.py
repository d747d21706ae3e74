"""Windowed stream counts survive a stop and restart and count re-delivered rows once."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from flowsight import jobs
from flowsight.streaming.windows import count_new_flows, run_window_counts, window_counts


def _batch_counts(clean):
    once = clean.dropDuplicates(["split", "orig_id"])
    return {
        (r["w"], r["service"]): (r["flows"], r["attack_flows"])
        for r in once.groupBy(F.window("stime", "10 minutes").start.alias("w"), "service")
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("label").alias("attack_flows"))
        .collect()
    }


def _run(spark, folder, max_files=1):
    got = run_window_counts(spark, f"{folder}/train", f"{folder}/test", f"{folder}/table", f"{folder}/checkpoint", max_files)
    return {(r["window_start"], r["service"]): (r["flows"], r["attack_flows"]) for r in got.collect()}


def test_window_counts_resume_after_stop(spark, small_dir, tmp_path):
    """Both splits arrive in two deliveries, the second of which repeats three hours of the first."""
    tables = {name: spark.read.parquet(f"{small_dir}/flow_{name}.parquet") for name in ("train", "test")}
    ts = F.unix_timestamp("stime")
    cut = tables["test"].select(F.percentile_approx(ts, 0.5).alias("t")).first()["t"]
    for name, rows in tables.items():
        rows.where(ts < cut).write.parquet(f"{tmp_path}/{name}/part0")
    _run(spark, tmp_path)
    tables["train"].where(ts >= cut).write.parquet(f"{tmp_path}/train/part1")
    tables["test"].where(ts >= cut - 3 * 3600).write.parquet(f"{tmp_path}/test/part1")
    assert _run(spark, tmp_path) == _batch_counts(jobs.flows(spark, small_dir))


def test_rows_a_day_late_correct_earlier_windows(spark, small_dir, tmp_path):
    """The later half comes first, then the earlier half of each split in turn, then all of it again."""
    ts = F.unix_timestamp("stime")
    tables = {name: spark.read.parquet(f"{small_dir}/flow_{name}.parquet") for name in ("train", "test")}
    for name, rows in tables.items():
        cut = rows.select(F.percentile_approx(ts, 0.5).alias("t")).first()["t"]
        tables[name] = [rows.where(ts >= cut), rows.where(ts < cut), rows]
    for delivery in (["train0", "test0"], ["test1"], ["train1"], ["train2", "test2"]):
        for name, part in ((x[:-1], x[-1]) for x in delivery):
            tables[name][int(part)].write.parquet(f"{tmp_path}/{name}/part{part}")
        counts = _run(spark, tmp_path, None)
    assert counts == _batch_counts(jobs.flows(spark, small_dir))


def test_a_repeated_micro_batch_changes_nothing(spark, tmp_path):
    """A batch that failed after its write runs again under its number; made-up flows."""
    schema = "split string, id long, stime timestamp, service string, label int"
    at = datetime(2026, 3, 2, 12, 5)
    first = spark.createDataFrame([("train", i, at, "dns", i % 2) for i in range(4)], schema)
    second = spark.createDataFrame([("train", i, at, "dns", i % 2) for i in range(2, 7)] + [("test", 1, at - timedelta(days=9), "http", 1)], schema)
    write = count_new_flows(str(tmp_path))
    for number, batch in ((0, first), (1, second), (1, second), (2, first), (3, first.limit(0))):
        write(batch, number)
    got = {(r["window_start"], r["service"], r["flows"], r["attack_flows"]) for r in window_counts(spark, str(tmp_path)).collect()}
    assert got == {(datetime(2026, 3, 2, 12), "dns", 7, 3), (datetime(2026, 2, 21, 12), "http", 1, 1)}
