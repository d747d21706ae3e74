"""Dashboard views answer by name, stage by stage; their export files read back."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flowsight import jobs
from flowsight.plans import views


def test_base_views_come_before_risk_views(spark, small_dir, tmp_path):
    for name in views.BASE_VIEWS + views.RISK_VIEWS:
        spark.catalog.dropTempView(name)
    flows = jobs.flows(spark, small_dir)
    views.register_base_views(flows, jobs.dim(spark, small_dir))
    known = flows.where(F.col("attack_cat").isin([r["attack_cat"] for r in jobs.dim(spark, small_dir).collect()])).count()
    for name in views.BASE_VIEWS[1:]:
        total = spark.sql(f"SELECT sum(flows) FROM {name}").first()[0]
        assert total == (known if name == "v_attack_by_type" else flows.count())
    with pytest.raises(AnalysisException):
        spark.table("v_critical_flows")

    views.export_views(spark, views.BASE_VIEWS, str(tmp_path))
    for name in views.BASE_VIEWS:
        back = spark.read.option("header", True).csv(f"{tmp_path}/{name}")
        assert back.columns == spark.table(name).columns and back.count() == spark.table(name).count()
    views.write_load_summary(flows, f"{tmp_path}/summary")
    (line,) = [x for p in Path(tmp_path, "summary").glob("*.json") for x in p.read_text().splitlines()]
    assert json.loads(line) == {"rows_loaded": flows.count(), "attack_rows": flows.where("label = 1").count()}

    score = F.when(F.col("label") == 1, F.pmod("orig_id", F.lit(100)).cast("double")).otherwise(5.0)
    risk = flows.where("split = 'test'").select(
        "flow_id", "proto", "service", "state", "label", "attack_cat", score.alias("risk_score"), F.col("label").alias("pred_attack"),
        F.col("attack_cat").alias("pred_attack_cat"), F.when(score < 50, "Low").otherwise("High").alias("risk_bucket"),
    )
    exported = views.export_dashboard(risk, flows, jobs.dim(spark, small_dir), f"{tmp_path}/export")
    assert exported.count() == risk.count() and {"traffic", "bucket_order"} < set(exported.columns)
    read = lambda name: spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_path}/export/{name}")
    assert read("attack_by_type").agg(F.sum("flows")).first()[0] == flows.count()
    assert read("risk_buckets").count() == 4 and read("confusion").count() >= 100
    views.register_risk_views(risk)
    got = {r["view_name"]: r for r in views.describe_views(spark).collect()}
    assert list(got) == [*views.BASE_VIEWS, *views.RISK_VIEWS]
    assert got["v_kpi_overview"]["row_count"] == 1 and got["v_kpi_overview"]["flows"] == flows.count()
    assert got["v_critical_flows"]["row_count"] == got["v_critical_flows"]["flows"] == 0
    assert got["v_risk_bucket_distribution"]["flows"] == risk.count()
    top = [tuple(r) for r in spark.table("v_top_risky_segments").select("max_risk", "mean_risk", "segment").collect()]
    assert 0 < len(top) <= 50
