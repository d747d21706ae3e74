"""Host and time views: per-source summaries, hourly trend, approximate sketches for scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.operators.ranking import cumulative_by_value

_MINUTE = 60_000_000  # microseconds

def source_host_summary(flows: DataFrame) -> DataFrame:
    """Per source address: flows, attacks, distinct peers and attack types, first and last seen.

    One hash aggregation; the busiest host (a tenth of all flows) is combined map-side.
    """
    return flows.groupBy("srcip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("label").cast("bigint").alias("attack_flows"),
        F.count_distinct("dstip").alias("distinct_peers"),
        F.count_distinct(F.when(F.col("label") == 1, F.col("attack_cat"))).alias("distinct_attack_types"),
        F.min("stime").alias("first_seen"),
        F.max("ltime").alias("last_seen"),
    )


def utc_floor(ts: str, seconds: int) -> F.Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (time-zone independent)."""
    return F.timestamp_seconds(F.floor(F.unix_micros(F.col(ts)) / (seconds * 1_000_000)) * seconds)


def hourly_attack_trend(flows: DataFrame) -> DataFrame:
    """Per UTC hour of start time: flows, attacks, rate, change from the previous hour, peak mark.

    Windows run over the aggregated hours only (one row per hour present).
    """
    agg = flows.groupBy(utc_floor("stime", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("flows"), F.sum("label").cast("bigint").alias("attack_flows")
    )
    agg = agg.withColumn("attack_rate", F.col("attack_flows") / F.col("flows"))
    w = Window.orderBy("hour")
    return agg.select(
        "hour",
        "flows",
        "attack_flows",
        "attack_rate",
        (F.col("attack_rate") - F.lag("attack_rate").over(w)).alias("change"),
        (F.col("attack_flows") == F.max("attack_flows").over(Window.partitionBy())).alias("is_peak"),
    )


def approx_peers_per_host(flows: DataFrame, log_cells: int = 14) -> DataFrame:
    """Per source address: exact flows and an estimate of distinct destinations, within 1% or so.

    The sketches list the values of hosts with few peers, and take 2^``log_cells`` cells for busy
    ones only.
    """
    return flows.groupBy("srcip").agg(
        F.count(F.lit(1)).alias("flows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("dstip", log_cells)), F.lit(0)).cast("bigint").alias("approx_peers"),
    )


def approx_rate_quantiles(flows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per protocol: exact flows and Greenwald-Khanna estimates of the median, p95 and p99 rate."""
    q = F.percentile_approx("rate", [0.5, 0.95, 0.99], accuracy)
    agg = flows.groupBy("proto").agg(F.count(F.lit(1)).alias("flows"), q.alias("_q"))
    return agg.select("proto", "flows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


def port_scan_hosts(flows: DataFrame, minutes: int = 60) -> DataFrame:
    """The most distinct destination ports that each source address reached within ``minutes``.

    A window starts at any flow of the address and holds its flows until ``minutes`` later,
    the end left out.  peak_start is the earliest window that reaches peak_ports, peak_targets
    its distinct destinations, total_ports the distinct ports over all time.  Flows without a
    port start windows but count for nothing.

    A port belongs to every window that starts at most ``minutes`` before one of its flows.
    These stretches of start times are joined where they overlap; running sums over where they
    begin and end then give the ports of each window.  The sums are taken over time ranges, so
    that a busy host is spread over many tasks.
    """
    width = minutes * _MINUTE
    rows = flows.select("srcip", "dsport", "dstip", F.unix_micros("stime").alias("at"))
    # Flows to one port that are less than a window apart form one stretch: keep first and last.
    spell = (F.col("at") - F.pmod("at", F.lit(width))).alias("spell")
    visits = rows.where(F.col("dsport").isNotNull()).groupBy("srcip", "dsport", spell)
    visits = visits.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    previous = F.lag("last").over(Window.partitionBy("srcip", "dsport").orderBy("spell"))
    opens, closes = F.greatest(F.col("first") - width, previous) + 1, F.col("last") + 1
    change = lambda at, ports: F.struct(at.alias("at"), F.lit(ports).alias("ports"), F.lit(0).alias("starts"))
    changes = visits.select("srcip", F.array(change(opens, 1), change(closes, -1)).alias("changes")).select("srcip", F.inline("changes"))
    starts = rows.groupBy("srcip", "at").agg(F.lit(0).alias("ports"), F.lit(1).alias("starts"))
    windows = cumulative_by_value(changes.unionByName(starts), "at", ["ports", "starts"], ["srcip"]).where("starts > 0")
    peak = F.max(F.struct(F.col("ports_upto").alias("ports"), (-F.col("at")).alias("before"))).alias("peak")
    peaks = windows.groupBy("srcip").agg(peak).select(
        F.col("srcip").alias("host"), F.col("peak.ports").alias("peak_ports"), (-F.col("peak.before")).alias("peak_at")
    )
    inside = F.col("at").between(F.col("peak_at"), F.col("peak_at") + width - 1)
    joined = rows.join(peaks, F.col("srcip").eqNullSafe(F.col("host")))
    return joined.groupBy("srcip", F.timestamp_micros("peak_at").alias("peak_start"), "peak_ports").agg(
        F.count_distinct(F.when(inside, F.col("dstip"))).alias("peak_targets"), F.count_distinct("dsport").alias("total_ports")
    )


def host_incidents(risk: DataFrame, minutes: int = 30) -> DataFrame:
    """High-risk flows of each source address grouped into incidents, one row each.

    ``risk`` holds scored flows with srcip, dstip and stime.  Alerts are flows in the buckets
    High and Critical.  One that comes more than ``minutes`` after the host's previous alert
    begins a new incident.  top_attack is the most frequent predicted category but Normal, ties
    to the first in the alphabet.

    Alerts of a host within the same ``minutes`` belong together in any case.  Only the first and
    last time of each such stretch are put in order, never all alerts of a host.
    """
    gap = minutes * _MINUTE
    at = F.unix_micros("stime")
    alerts = risk.where(F.col("risk_bucket").isin("High", "Critical") & F.col("stime").isNotNull())
    alerts = alerts.withColumn("spell", at - F.pmod(at, F.lit(gap)))
    spells = alerts.groupBy("srcip", "spell").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    in_order = Window.partitionBy("srcip").orderBy("spell")
    previous = F.lag("last").over(in_order)
    begins = F.when(previous.isNull() | (F.col("first") - previous > gap), F.col("first"))
    spells = spells.withColumn("begins", begins).select(
        F.col("srcip").alias("host"), F.col("spell").alias("stretch"), F.max("begins").over(in_order).alias("incident")
    )
    of_incident = F.col("srcip").eqNullSafe(F.col("host")) & (F.col("spell") == F.col("stretch"))
    attack = F.when(F.col("pred_attack_cat") != "Normal", F.col("pred_attack_cat"))
    return alerts.join(spells, of_incident).groupBy("srcip", "incident").agg(
        F.min("stime").alias("first_alert"),
        F.max("stime").alias("last_alert"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("risk_bucket") == "Critical").alias("critical_alerts"),
        F.count_distinct("dstip").alias("targets"),
        F.max("risk_score").alias("max_risk"),
        F.sum("label").cast("bigint").alias("true_attacks"),
        F.mode(attack, True).alias("top_attack"),
    ).drop("incident")
