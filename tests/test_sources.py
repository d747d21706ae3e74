"""Flow files as CSV: types, order and dense flow ids."""

from __future__ import annotations

from flowsight.plans.clean import assign_flow_ids
from flowsight.sources.flows import load_raw


def test_csv_flows_are_numbered_in_file_order(spark, small_dir, tmp_path):
    """A small read size cuts the files into many blocks."""
    for split in ("train", "test"):
        rows = spark.read.parquet(f"{small_dir}/flow_{split}.parquet").coalesce(1)
        rows.write.option("header", True).csv(f"{tmp_path}/{split}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        raw = load_raw(spark, f"{tmp_path}/train", f"{tmp_path}/test", "csv", keep_position=True)
        assert raw.rdd.getNumPartitions() > 4
        got = [(r["flow_id"], r["split"], r["id"]) for r in assign_flow_ids(raw).select("flow_id", "split", "id").orderBy("flow_id").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    ids = {s: [r["id"] for r in spark.read.parquet(f"{small_dir}/flow_{s}.parquet").select("id").collect()] for s in ("train", "test")}
    expected = [("train", i) for i in ids["train"]] + [("test", i) for i in ids["test"]]
    assert got == [(n + 1, *row) for n, row in enumerate(expected)]
