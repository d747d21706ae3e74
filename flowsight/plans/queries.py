"""The analytical query catalogue over the clean fact table.

Every function takes the clean flows (and the attack-type dimension where severity is
needed) and returns one small result DataFrame.  Group keys decide the shuffle; partial
aggregation runs map-side, so hot keys (one source host, one protocol) are combined
before the exchange.  Shares over the whole result use a window over the aggregated
rows, never over fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsight.functions import dur_bin_left, pct, round_half_up, traffic_label
from flowsight.operators.quantiles import exact_percentiles
from flowsight.operators.ranking import ntile_bins
from flowsight.operators.topk import top_n

def _share_of_total(count_col: str, digits: int = 2):
    return pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy()), digits)


def attack_rate_by(
    flows: DataFrame,
    by: list[str],
    min_flows: int = 0,
    limit: int | None = None,
    order: list | None = None,
) -> DataFrame:
    """Flows, attack flows and attack rate (percent, 2 decimals) per group.

    ``min_flows`` filters groups after aggregation; ``limit`` keeps the first groups by
    ``order`` (a total order, so the cut is deterministic).
    """
    out = flows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("label").cast("bigint").alias("attack_flows"),
        round_half_up(F.avg("label") * 100.0, 2).alias("attack_rate_pct"),
    )
    if min_flows:
        out = out.where(F.col("flows") >= min_flows)
    if limit is not None:
        out = top_n(out, order or [F.desc("flows")] + [F.asc(c) for c in by], limit)
    return out


def attack_vs_normal(flows: DataFrame) -> DataFrame:
    """Flow count and share per traffic class."""
    agg = flows.groupBy(traffic_label().alias("traffic")).agg(F.count(F.lit(1)).alias("flows"))
    return agg.select("traffic", "flows", _share_of_total("flows").alias("pct"))


def attack_rate_by_proto(flows: DataFrame) -> DataFrame:
    """Protocols with at least 100 flows; the 20 largest, ties by name."""
    return attack_rate_by(flows, ["proto"], min_flows=100, limit=20)


def attack_rate_by_service(flows: DataFrame) -> DataFrame:
    return attack_rate_by(flows, ["service"])


def attack_rate_by_state(flows: DataFrame) -> DataFrame:
    return attack_rate_by(flows, ["state"])


def land_flag_rate(flows: DataFrame) -> DataFrame:
    """Attack rate with and without equal source and destination address and port."""
    return attack_rate_by(flows, ["is_sm_ips_ports"])


def ttl_fingerprints(flows: DataFrame, min_flows: int = 200, limit: int = 15) -> DataFrame:
    """Most common (sttl, dttl) pairs with their attack rate."""
    return attack_rate_by(flows, ["sttl", "dttl"], min_flows=min_flows, limit=limit)


def attack_category_impact(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Attack flows per category with severity, share of attacks and weighted impact.

    The dimension holds one row per category and is broadcast.
    """
    agg = (
        flows.where(F.col("label") == 1)
        .groupBy("attack_cat")
        .agg(F.count(F.lit(1)).alias("flows"))
        .join(F.broadcast(dim.select("attack_cat", "severity_level", "severity_weight")), "attack_cat")
    )
    return agg.select(
        "attack_cat",
        "severity_level",
        "severity_weight",
        "flows",
        _share_of_total("flows").alias("pct_of_attacks"),
        round_half_up(F.col("flows") * F.col("severity_weight"), 1).alias("weighted_impact"),
    )


def service_dominant_attack(flows: DataFrame) -> DataFrame:
    """Per identified service: attack flows and the most frequent category with its share."""
    per_cat = (
        flows.where((F.col("label") == 1) & (F.col("service") != "none"))
        .groupBy("service", "attack_cat")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The smallest (-count, name) picks the largest count, then the smallest name.
    best = per_cat.groupBy("service").agg(
        F.sum("n").alias("attack_flows"),
        F.min_by("attack_cat", F.struct(-F.col("n"), F.col("attack_cat"))).alias("dominant_attack"),
        F.max("n").alias("dominant_flows"),
    )
    return best.select(
        "service",
        F.col("attack_flows").cast("bigint").alias("attack_flows"),
        "dominant_attack",
        F.col("dominant_flows").cast("bigint").alias("dominant_flows"),
        pct(F.col("dominant_flows"), F.col("attack_flows"), 1).alias("dominant_pct"),
    )


def segment_stats(flows: DataFrame) -> DataFrame:
    """Per (proto, service, state): counts, rate, distinct attack types, averages."""
    return flows.groupBy("proto", "service", "state").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("label").cast("bigint").alias("attack_flows"),
        F.avg("label").alias("attack_rate"),
        F.count_distinct(F.when(F.col("label") == 1, F.col("attack_cat"))).alias("distinct_attack_types"),
        F.avg("sbytes").alias("avg_sbytes"),
        F.avg("rate").alias("avg_rate"),
    )


def segment_summary(flows: DataFrame) -> DataFrame:
    """The segment summary table (unrounded fraction as attack rate)."""
    return segment_stats(flows)


def top_attack_segments(flows: DataFrame, min_flows: int = 50, limit: int = 25) -> DataFrame:
    """Segments with at least ``min_flows`` flows, the ``limit`` with most attack flows."""
    seg = segment_stats(flows).where(F.col("flows") >= min_flows)
    seg = top_n(seg, [F.desc("attack_flows"), "proto", "service", "state"], limit)
    return seg.select(
        "proto",
        "service",
        "state",
        "flows",
        "attack_flows",
        round_half_up(F.col("attack_rate") * 100.0, 2).alias("attack_rate_pct"),
        "distinct_attack_types",
    )


def scan_like_flows(flows: DataFrame) -> DataFrame:
    """Many connections to one host pair, few ports, no response bytes: counts by category."""
    rule = (F.col("ct_dst_src_ltm") >= 10) & (F.col("ct_src_dport_ltm") <= 2) & (F.col("dbytes") == 0)
    agg = (
        flows.where(rule)
        .groupBy("attack_cat")
        .agg(
            F.count(F.lit(1)).alias("scan_like_flows"),
            F.avg("ct_dst_src_ltm").alias("_pair"),
            F.avg("spkts").alias("_spkts"),
        )
    )
    return agg.select(
        "attack_cat",
        "scan_like_flows",
        _share_of_total("scan_like_flows").alias("pct_of_scan_like"),
        round_half_up("_pair", 1).alias("avg_pair_conns"),
        round_half_up("_spkts", 1).alias("avg_spkts"),
    )


def context_counters_by_category(flows: DataFrame) -> DataFrame:
    """Mean host-context counters per category."""
    names = [
        ("avg_src_conns", "ct_src_ltm"),
        ("avg_dst_conns", "ct_dst_ltm"),
        ("avg_pair_conns", "ct_dst_src_ltm"),
        ("avg_src_same_dport", "ct_src_dport_ltm"),
        ("avg_srv_dst_conns", "ct_srv_dst"),
    ]
    return flows.groupBy("attack_cat").agg(
        F.count(F.lit(1)).alias("flows"), *[round_half_up(F.avg(c), 2).alias(n) for n, c in names]
    )


def hot_destination_flows(flows: DataFrame) -> DataFrame:
    """Per category: flows to busy destinations, their share, mean rate and bytes."""
    hot = ((F.col("ct_dst_ltm") >= 20) | (F.col("ct_srv_dst") >= 20)).cast("int")
    return flows.groupBy("attack_cat").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(hot).cast("bigint").alias("hot_destination_flows"),
        round_half_up(F.avg(hot) * 100.0, 2).alias("hot_destination_pct"),
        round_half_up(F.avg("rate"), 0).alias("avg_pkt_rate"),
        round_half_up(F.avg("sbytes"), 0).alias("avg_sbytes"),
    )


def services_above_baseline(flows: DataFrame) -> DataFrame:
    """Services whose attack rate beats the overall rate, with the lift in points.

    The overall rate is a one-row aggregate joined by a broadcast nested-loop join.
    """
    overall = flows.agg(F.avg("label").alias("_overall"))
    svc = flows.groupBy("service").agg(F.count(F.lit(1)).alias("flows"), F.avg("label").alias("_rate"))
    return (
        svc.crossJoin(F.broadcast(overall))
        .where(F.col("_rate") > F.col("_overall"))
        .select(
            "service",
            "flows",
            round_half_up(F.col("_rate") * 100.0, 2).alias("attack_rate_pct"),
            round_half_up(F.col("_overall") * 100.0, 2).alias("overall_rate_pct"),
            round_half_up((F.col("_rate") - F.col("_overall")) * 100.0, 2).alias("lift_pct_points"),
        )
    )


def top_three_categories_per_service(flows: DataFrame, k: int = 3) -> DataFrame:
    """Per service, attack categories ranked in the top ``k`` by flows, ties sharing a rank."""
    per = (
        flows.where(F.col("label") == 1)
        .groupBy("service", "attack_cat")
        .agg(F.count(F.lit(1)).alias("flows"))
    )
    w = Window.partitionBy("service").orderBy(F.desc("flows"))
    return per.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= k)


def duration_bin_trend(flows: DataFrame) -> DataFrame:
    """Attack rate per left-closed duration bin, with the change from the previous bin.

    The window runs over the seven aggregated bins only.
    """
    agg = flows.groupBy(dur_bin_left().alias("dur_bin")).agg(
        F.count(F.lit(1)).alias("flows"),
        round_half_up(F.avg("label") * 100.0, 2).alias("attack_rate_pct"),
    )
    w = Window.orderBy("dur_bin")
    prev = F.lag("attack_rate_pct").over(w)
    return agg.select(
        "dur_bin",
        "flows",
        "attack_rate_pct",
        prev.alias("prev_bin_rate"),
        round_half_up(F.col("attack_rate_pct") - prev, 2).alias("change_pts"),
    )


def sbytes_quantile_bins(flows: DataFrame, k: int = 20) -> DataFrame:
    """Equal-count bins of source bytes (ties ordered by flow_id), rolling three-bin rate.

    Bin numbers come from an exact global row number computed over range partitions,
    so no stage holds all rows in one task.
    """
    binned = ntile_bins(flows.select("sbytes", "flow_id", "label"), ["sbytes", "flow_id"], k, "bytes_bin")
    agg = binned.groupBy("bytes_bin").agg(
        F.min("sbytes").alias("min_sbytes"),
        F.max("sbytes").alias("max_sbytes"),
        F.count(F.lit(1)).alias("flows"),
        F.sum("label").cast("bigint").alias("attack_flows"),
    )
    w = Window.orderBy("bytes_bin").rowsBetween(-2, 0)
    return agg.select(
        F.col("bytes_bin").cast("int").alias("bytes_bin"),
        "min_sbytes",
        "max_sbytes",
        "flows",
        "attack_flows",
        pct(F.col("attack_flows"), F.col("flows")).alias("attack_rate_pct"),
        F.sum("attack_flows").over(w).cast("bigint").alias("rolling3_attack_flows"),
        pct(F.sum("attack_flows").over(w), F.sum("flows").over(w)).alias("rolling3_attack_rate_pct"),
    )


def nearest_rank_threshold(values: DataFrame, col: str, q: float) -> DataFrame:
    """One-row frame ``thr``: the smallest value with at least ``q`` of non-null values at or below it."""
    return exact_percentiles(values, col, {"thr": q}, method="nearest").select("thr")


def high_rate_outliers(flows: DataFrame, q: float = 0.99) -> DataFrame:
    """Flows above the nearest-rank ``q`` quantile of rate among normal training flows."""
    normal = flows.where((F.col("label") == 0) & (F.col("split") == "train"))
    thr = nearest_rank_threshold(normal, "rate", q)
    agg = (
        flows.join(F.broadcast(thr), F.col("rate") > F.col("thr"))
        .groupBy("attack_cat")
        .agg(F.count(F.lit(1)).alias("high_rate_flows"), F.first("thr").alias("_thr"))
    )
    return agg.select(
        "attack_cat",
        "high_rate_flows",
        _share_of_total("high_rate_flows").alias("pct_of_high_rate"),
        round_half_up("_thr", 1).alias("rate_threshold"),
    )


def class_mix_by_split(flows: DataFrame) -> DataFrame:
    """Rows per category in each split and the category's share of that split."""
    agg = flows.groupBy("attack_cat").agg(
        F.count_if(F.col("split") == "train").alias("train_flows"),
        F.count_if(F.col("split") == "test").alias("test_flows"),
    )
    return agg.select(
        "attack_cat",
        "train_flows",
        "test_flows",
        _share_of_total("train_flows").alias("train_pct"),
        _share_of_total("test_flows").alias("test_pct"),
    )


def kpi_overview(flows: DataFrame) -> DataFrame:
    """One row of headline counts; several distinct counts share one aggregation."""
    return flows.agg(
        F.count(F.lit(1)).alias("total_flows"),
        F.sum("label").cast("bigint").alias("attack_flows"),
        round_half_up(F.avg("label") * 100.0, 2).alias("attack_rate_pct"),
        F.count_distinct("proto").alias("protocols"),
        F.count_distinct("service").alias("services"),
        F.count_distinct("attack_cat").alias("attack_types"),
    )


def attack_by_type(flows: DataFrame, dim: DataFrame) -> DataFrame:
    """Per category: split counts, traffic means, severity and share of all flows."""
    agg = flows.groupBy("attack_cat").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(F.col("split") == "train").alias("train_flows"),
        F.count_if(F.col("split") == "test").alias("test_flows"),
        F.avg("dur").alias("avg_dur"),
        F.avg("sbytes").alias("avg_sbytes"),
        F.avg("dbytes").alias("avg_dbytes"),
        F.avg("spkts").alias("avg_spkts"),
        F.avg("rate").alias("avg_rate"),
    )
    joined = agg.join(F.broadcast(dim.select("attack_cat", "severity_weight", "severity_level")), "attack_cat", "left")
    return joined.select(
        "attack_cat",
        "flows",
        "train_flows",
        "test_flows",
        "avg_dur",
        "avg_sbytes",
        "avg_dbytes",
        "avg_spkts",
        "avg_rate",
        "severity_weight",
        "severity_level",
        _share_of_total("flows").alias("pct_of_all"),
    )


def proto_service_category_matrix(flows: DataFrame) -> DataFrame:
    """Flow counts per (proto, service, category) and per (state, category) in one long table."""
    a = flows.groupBy("proto", "service", "attack_cat").agg(F.count(F.lit(1)).alias("flows"))
    b = flows.groupBy("state", "attack_cat").agg(F.count(F.lit(1)).alias("flows"))
    return a.select(
        F.lit("proto_service").alias("dimension"),
        F.col("proto").alias("value_a"),
        F.col("service").alias("value_b"),
        "attack_cat",
        "flows",
    ).unionByName(
        b.select(
            F.lit("state").alias("dimension"),
            F.col("state").alias("value_a"),
            F.lit("").alias("value_b"),
            "attack_cat",
            "flows",
        )
    )


def duration_bins_by_category(flows: DataFrame) -> DataFrame:
    """Flows per right-closed duration bin and attack category, with the bin's attack rate.

    One aggregation on (bin, category) carries the label sum; the per-bin rate is a
    window over the at most 7 x categories aggregated rows.
    """
    from flowsight.functions import dur_bin_right, dur_bin_right_label

    agg = flows.groupBy(dur_bin_right().alias("bin_order"), "attack_cat").agg(
        F.count(F.lit(1)).alias("flows"), F.sum("label").alias("attacks")
    )
    w = Window.partitionBy("bin_order")
    rate = round_half_up(F.sum("attacks").over(w) * 100.0 / F.sum("flows").over(w), 2)
    return agg.select(
        dur_bin_right_label(F.col("bin_order")).alias("dur_bin"),
        F.col("bin_order").cast("int").alias("bin_order"),
        "attack_cat",
        "flows",
        rate.cast("double").alias("bin_attack_rate_pct"),
    )


def service_category_crosstab(flows: DataFrame, classes: list[str]) -> DataFrame:
    """Flows per service (rows) and attack category (one column per class, fixed order).

    The class list comes from the attack-type dimension, so the pivot needs no pass to
    discover its values; absent combinations are 0.  Rows carry their total.
    """
    wide = flows.groupBy("service").pivot("attack_cat", classes).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c.lower()) for c in classes]
    out = wide.select("service", *cols)
    return out.withColumn("total", sum((F.col(c.lower()) for c in classes), F.lit(0)).cast("bigint"))


def duration_bin_traffic(flows: DataFrame) -> DataFrame:
    """Normal and attack flows per right-closed duration bin, all seven bins present.

    The bin dimension is a seven-row literal table, so empty bins show zeros.
    """
    from flowsight.functions import DUR_BINS_RIGHT, dur_bin_right, dur_bin_right_label

    agg = flows.groupBy(dur_bin_right().alias("bin_order")).agg(
        F.count_if(F.col("label") == 0).alias("normal_flows"), F.count_if(F.col("label") == 1).alias("attack_flows")
    )
    bins = flows.sparkSession.range(len(DUR_BINS_RIGHT)).select(F.col("id").cast("int").alias("bin_order"))
    return bins.join(F.broadcast(agg), "bin_order", "left").select(
        dur_bin_right_label(F.col("bin_order")).alias("dur_bin"),
        "bin_order",
        F.coalesce("normal_flows", F.lit(0)).cast("bigint").alias("normal_flows"),
        F.coalesce("attack_flows", F.lit(0)).cast("bigint").alias("attack_flows"),
    )
