"""Dashboard views that can be queried by name, in two stages, and their export files.

The base views need the clean flows only, so dashboards work before any model is trained; the risk
views follow once flows are scored.  Views are definitions: their rows are computed on reading.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.functions import dur_bin_left
from flowsight.operators.metrics import confusion_long
from flowsight.operators.topk import top_n
from flowsight.plans.queries import attack_by_type, kpi_overview
from flowsight.plans.risk import export_flow_rows, risk_bucket_summary, segment_risk
from flowsight.sources.tables import write_table

BASE_VIEWS = ("v_kpi_overview", "v_attack_by_type", "v_protocol_service_matrix", "v_attack_by_state", "v_attack_by_duration_bin")
RISK_VIEWS = ("v_risk_bucket_distribution", "v_top_risky_segments", "v_critical_flows")


def register_base_views(flows: DataFrame, dim: DataFrame) -> None:
    """Make the views of ``BASE_VIEWS`` over the clean flows available to SQL."""
    counted = lambda *keys: flows.groupBy(*keys, "attack_cat").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("label").cast("bigint").alias("attack_flows")
    )
    views = [
        kpi_overview(flows),
        attack_by_type(flows, dim).join(dim.select("attack_cat"), "attack_cat", "left_semi"),
        counted("proto", "service"),
        counted("state"),
        counted(dur_bin_left().alias("dur_bin")),
    ]
    for name, view in zip(BASE_VIEWS, views, strict=True):
        view.createOrReplaceTempView(name)


def register_risk_views(risk: DataFrame, segments: int = 50) -> None:
    """Make the views of ``RISK_VIEWS`` over scored flows available to SQL."""
    buckets = risk.groupBy("risk_bucket").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("label").cast("bigint").alias("attack_flows"), F.avg("risk_score").alias("mean_risk")
    )
    highest = [F.desc("max_risk"), F.desc("mean_risk"), "segment"]
    views = [buckets, top_n(segment_risk(risk), highest, segments), risk.where(F.col("risk_bucket") == "Critical")]
    for name, view in zip(RISK_VIEWS, views, strict=True):
        view.createOrReplaceTempView(name)


def export_dashboard(risk: DataFrame, flows: DataFrame, dim: DataFrame, folder: str) -> DataFrame:
    """Write the dashboard's files under ``folder`` and return the flow rows as read back.

    flows: every scored flow, as Parquet.  As CSV with a header: attack_by_type, risk_buckets
    and confusion, the true against the predicted attack types.
    """
    classes = dim.select(F.col("attack_cat").alias("class_name"))
    tables = {
        "attack_by_type": attack_by_type(flows, dim),
        "risk_buckets": risk_bucket_summary(risk),
        "confusion": confusion_long(risk, "attack_cat", "pred_attack_cat", classes),
    }
    for name, table in tables.items():
        write_table(table, f"{folder}/{name}", "csv")
    return write_table(export_flow_rows(risk), f"{folder}/flows")


def export_views(spark: SparkSession, names: Iterable[str], folder: str) -> None:
    """Write each view as CSV with a header into a folder of its name."""
    for name in names:
        write_table(spark.table(name), f"{folder}/{name}", "csv")


def write_load_summary(flows: DataFrame, path: str) -> DataFrame:
    """Write rows and attack rows loaded as JSON, and return them as read back."""
    summary = flows.agg(F.count(F.lit(1)).alias("rows_loaded"), F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("attack_rows"))
    return write_table(summary, path, "json")


def describe_views(spark: SparkSession) -> DataFrame:
    """(view_name, stage, row_count, flows): the rows of each view and the flows that they stand for."""
    flows = {"v_kpi_overview": F.col("total_flows"), "v_critical_flows": F.lit(1)}
    described = None
    for stage, names in (("base", BASE_VIEWS), ("risk", RISK_VIEWS)):
        for name in names:
            total = F.coalesce(F.sum(flows.get(name, F.col("flows"))), F.lit(0)).cast("bigint")
            row = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"), total.alias("flows"))
            row = row.select(F.lit(name).alias("view_name"), F.lit(stage).alias("stage"), "row_count", "flows")
            described = row if described is None else described.unionAll(row)
    return described
