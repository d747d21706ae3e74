"""Headline KPI table and the evidence figures behind the security recommendations.

Both are long tables assembled from one-row (or top-1) aggregates of results the other
jobs already produce: the clean flows, the model tables and the flow risk table.  Each
part is a small aggregation; the parts are unioned, never collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsight.functions import bucket_of, round_half_up, safe_div


def _long(df: DataFrame, items: list[tuple[str, F.Column, str]]) -> DataFrame:
    """Rows (kpi, value, unit) from a one-row frame; values are text, 'N/A' where there is none."""
    rows = [
        F.struct(F.lit(k).alias("kpi"), F.coalesce(v.cast("string"), F.lit("N/A")).alias("value"), F.lit(u).alias("unit"))
        for k, v, u in items
    ]
    return df.select(F.inline(F.array(*rows)))


def _top(df: DataFrame, key: str) -> DataFrame:
    """One row with the most frequent value of ``key``; ties go to the smallest value."""
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).count()
    return counts.agg(F.min_by("value", F.struct(-F.col("count"), "value")).alias("value"))


def kpi_table(
    flows: DataFrame,
    risk: DataFrame,
    binary_metrics: DataFrame,
    multiclass_reports: DataFrame,
    anomaly_metrics: DataFrame,
    unavailable: list[str] | None = None,
    min_segment_flows: int = 20,
) -> DataFrame:
    """Long table (kpi, value, unit) of headline KPIs, with 'N/A' for items not computed.

    High-risk segments are those whose rows have a mean risk in the High or Critical bucket.
    """
    totals = flows.agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("label").alias("attacks"),
    )
    attacks = flows.where(F.col("label") == 1)
    traffic = _long(
        totals,
        [
            ("Total flows", F.col("flows"), "flows"),
            ("Attack flows", F.col("attacks"), "flows"),
            ("Attack rate", round_half_up(safe_div(F.col("attacks") * 100.0, F.col("flows")), 2), "%"),
        ],
    )
    # Formatted from days and hours since the epoch: a timestamp would print in the session's time zone.
    hour = F.floor(F.unix_seconds("stime") / 3600)
    clock = F.format_string("%s %02d:00:00", F.date_from_unix_date(F.floor(hour / 24).cast("int")).cast("string"), F.pmod(hour, F.lit(24)))
    hours = attacks.select(clock.alias("hour"))
    tops = [
        _long(_top(attacks, "attack_cat"), [("Top attack type", F.col("value"), "attack type")]),
        _long(_top(attacks.where(F.col("service") != "none"), "service"), [("Most attacked service", F.col("value"), "service")]),
        _long(_top(attacks, "dsport"), [("Most attacked port", F.col("value"), "port")]),
        _long(_top(hours, "hour"), [("Peak attack hour", F.col("value"), "hour, UTC")]),
        _long(attacks.agg(F.count_distinct("srcip").alias("hosts")), [("Attacking hosts", F.col("hosts"), "hosts")]),
    ]
    best_bin = binary_metrics.agg(F.max_by(F.struct("model", "average_precision", "recall", "fpr"), "average_precision").alias("b"))
    bin_rows = _long(
        best_bin,
        [
            ("Best binary model", F.col("b.model"), "model"),
            ("Best binary PR-AUC", round_half_up(F.col("b.average_precision"), 4), "share"),
            ("Best binary recall", round_half_up(F.col("b.recall"), 4), "share"),
            ("Best binary FPR", round_half_up(F.col("b.fpr"), 4), "share"),
        ],
    )
    macro = multiclass_reports.where(F.col("class_name") == "macro avg")
    acc = multiclass_reports.where(F.col("class_name") == "accuracy").select("model", F.col("f1").alias("accuracy"))
    best_mc = macro.join(acc, "model").agg(F.max_by(F.struct("model", "f1", "accuracy"), "f1").alias("m"))
    mc_rows = _long(
        best_mc,
        [
            ("Best multiclass model", F.col("m.model"), "model"),
            ("Best multiclass macro F1", round_half_up(F.col("m.f1"), 4), "share"),
            ("Best multiclass accuracy", round_half_up(F.col("m.accuracy"), 4), "share"),
        ],
    )
    best_an = anomaly_metrics.agg(F.max_by(F.struct("model", "average_precision", "recall"), "average_precision").alias("a"))
    an_rows = _long(
        best_an,
        [
            ("Best anomaly detector", F.col("a.model"), "model"),
            ("Best anomaly PR-AUC", round_half_up(F.col("a.average_precision"), 4), "share"),
            ("Best anomaly recall", round_half_up(F.col("a.recall"), 4), "share"),
        ],
    )
    rk = risk.agg(
        F.count_if(F.col("risk_bucket") == "Critical").alias("critical"),
        F.count_if(F.col("risk_bucket") == "High").alias("high"),
        F.count(F.lit(1)).alias("scored"),
        F.avg("risk_score").alias("avg_risk"),
    )
    risk_rows = _long(
        rk,
        [
            ("Critical flows", F.col("critical"), "flows"),
            ("High-risk flows", F.col("high"), "flows"),
            ("Critical and high share", round_half_up(safe_div((F.col("critical") + F.col("high")) * 100.0, F.col("scored")), 2), "%"),
            ("Average risk score", round_half_up(F.col("avg_risk"), 2), "score"),
        ],
    )
    segments = risk.groupBy("proto", "service", "state").agg(F.count(F.lit(1)).alias("flows"), F.avg("risk_score").alias("mean_risk"))
    risky = segments.where(F.col("flows") >= min_segment_flows).agg(
        F.count_if(bucket_of("mean_risk").isin("Critical", "High")).alias("segments")
    )
    segment_rows = _long(risky, [("High-risk segments", F.col("segments"), "segments")])
    parts = [traffic, *tops, bin_rows, mc_rows, an_rows, risk_rows, segment_rows]
    if unavailable:
        spark = flows.sparkSession
        parts.append(spark.createDataFrame([(k, "N/A", None) for k in unavailable], "kpi string, value string, unit string"))
    return reduce(DataFrame.unionByName, parts)


def recommendation_evidence(
    flows: DataFrame,
    risk: DataFrame,
    binary_predictions: DataFrame,
    anomaly_scores: DataFrame,
    multiclass_reports: DataFrame,
    best_multiclass: str,
) -> DataFrame:
    """(priority, finding, metric, value) rows: the figures each recommendation rests on."""
    test = flows.where(F.col("split") == "test")

    def row(prio: int, finding: str, df: DataFrame, metrics: list[tuple[str, F.Column]]) -> DataFrame:
        subject = F.col("subject").cast("string") if "subject" in df.columns else F.lit(None).cast("string")
        pairs = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in metrics])
        return df.select(F.explode(pairs).alias("r"), subject.alias("subject")).select(
            F.lit(prio).alias("priority"),
            F.concat_ws(": ", F.lit(finding), F.col("subject")).alias("finding"),
            "r.metric",
            "r.value",
        )

    seg = (
        flows.groupBy("proto", "service", "state")
        .agg(F.count(F.lit(1)).alias("flows"), F.sum("label").alias("attacks"))
        .agg(F.max_by(F.struct(F.concat_ws("/", "proto", "service", "state").alias("subject"), "flows", "attacks"), F.struct("attacks", "flows")).alias("s"))
        .select("s.*")
    )
    exploit = (
        flows.where(F.col("attack_cat") == "Exploits")
        .groupBy("service")
        .count()
        .agg(F.max_by(F.struct(F.col("service").alias("subject"), "count"), F.struct("count", "service")).alias("s"), F.sum("count").alias("all_exploits"))
        .select("s.*", "all_exploits")
    )
    rare = risk.groupBy().agg(
        F.avg(F.when(F.col("label") == 1, F.col("flag_rare_proto"))).alias("attack_hit"),
        F.avg(F.when(F.col("label") == 0, F.col("flag_rare_proto"))).alias("normal_hit"),
    )
    fa = binary_predictions.join(test.select("flow_id", "label"), "flow_id").agg(
        F.count_if((F.col("pred_attack") == 1) & (F.col("label") == 0)).alias("fp"),
        F.count_if(F.col("label") == 0).alias("normals"),
    )
    ttl = (
        flows.groupBy("sttl", "dttl")
        .agg(F.count(F.lit(1)).alias("flows"), F.avg("label").alias("rate"))
        .where(F.col("flows") >= 200)
        .agg(F.max_by(F.struct(F.concat_ws("/", "sttl", "dttl").alias("subject"), "flows", "rate"), F.struct("rate", "flows")).alias("s"))
        .select("s.*")
    )
    gaps = (
        anomaly_scores.join(test.select("flow_id", "attack_cat"), "flow_id")
        .where(F.col("attack_cat") != "Normal")
        .groupBy("attack_cat")
        .agg(F.avg("anomaly_flag").alias("flag_rate"), F.count(F.lit(1)).alias("flows"))
        .agg(F.min_by(F.struct(F.col("attack_cat").alias("subject"), "flag_rate", "flows"), F.struct("flag_rate", "attack_cat")).alias("s"))
        .select("s.*")
    )
    weak = (
        multiclass_reports.where((F.col("model") == best_multiclass) & ~F.col("class_name").isin("macro avg", "weighted avg", "accuracy"))
        .where(F.col("support") > 0)
        .agg(F.min_by(F.struct(F.col("class_name").alias("subject"), "f1", "support"), F.struct("f1", "class_name")).alias("s"))
        .select("s.*")
    )
    crit = risk.agg(
        F.count_if(F.col("risk_bucket") == "Critical").alias("critical"),
        F.count_if((F.col("risk_bucket") == "Critical") & (F.col("label") == 1)).alias("critical_attacks"),
    )
    parts = [
        row(1, "Segment with most attack flows", seg, [("flows", F.col("flows")), ("attack_flows", F.col("attacks")), ("attack_rate", safe_div(F.col("attacks"), F.col("flows")))]),
        row(2, "Service most targeted by exploits", exploit, [("exploit_flows", F.col("count")), ("share_of_exploits", safe_div(F.col("count"), F.col("all_exploits")))]),
        row(3, "Rare-protocol rule", rare, [("attack_hit_rate", F.col("attack_hit")), ("normal_hit_rate", F.col("normal_hit"))]),
        row(4, "False alarms of the binary model", fa, [("false_positives", F.col("fp")), ("false_positive_rate", safe_div(F.col("fp"), F.col("normals")))]),
        row(5, "TTL pair with highest attack rate", ttl, [("flows", F.col("flows")), ("attack_rate", F.col("rate"))]),
        row(6, "Attack type least flagged by the anomaly detector", gaps, [("flag_rate", F.col("flag_rate")), ("flows", F.col("flows"))]),
        row(7, "Weakest class of the category model", weak, [("f1", F.col("f1")), ("support", F.col("support"))]),
        row(8, "Critical bucket precision", crit, [("critical_flows", F.col("critical")), ("precision", safe_div(F.col("critical_attacks"), F.col("critical")))]),
    ]
    return reduce(DataFrame.unionByName, parts)
