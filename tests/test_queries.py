"""Queries of the catalogue on a few made-up flows, with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowsight import jobs
from flowsight.plans import queries as Q
from flowsight.plans.clean import flag_repeats, quality_flag_totals


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def attacks(spark):
    """Attack counts by service and category; a service of ordinary flows; unnamed services."""
    counts = {
        ("dns", "DoS"): 3, ("dns", "Worms"): 3, ("dns", "Generic"): 1, ("dns", "Fuzzers"): 1, ("dns", "Analysis"): 1,
        ("http", "Exploits"): 2, ("http", "Generic"): 1, ("none", "Generic"): 9,
    }
    flows = [(service, category, 1) for (service, category), n in counts.items() for _ in range(n)]
    flows += [("dns", "Normal", 0)] * 3 + [("http", "Normal", 0)] * 12 + [("ssh", "Normal", 0)] * 4
    return spark.createDataFrame(flows, "service string, attack_cat string, label int")


def test_most_frequent_attack_of_each_service(attacks):
    assert rows(Q.service_dominant_attack(attacks)) == {("dns", 9, "DoS", 3, 33.3), ("http", 3, "Exploits", 2, 66.7)}


def test_ties_share_a_rank_among_the_top_three(attacks):
    assert rows(Q.top_three_categories_per_service(attacks)) == {
        ("dns", "DoS", 3, 1), ("dns", "Worms", 3, 1), ("dns", "Generic", 1, 3), ("dns", "Fuzzers", 1, 3), ("dns", "Analysis", 1, 3),
        ("http", "Exploits", 2, 1), ("http", "Generic", 1, 2), ("none", "Generic", 9, 1),
    }


def test_services_above_the_overall_rate(attacks):
    # 21 of 40 flows are attacks: 52.5 %.
    assert rows(Q.services_above_baseline(attacks)) == {("dns", 12, 75.0, 52.5, 22.5), ("none", 9, 100.0, 52.5, 47.5)}


def test_busy_destinations(spark):
    flows = [("DoS", 20, 0, 10.4, 100), ("DoS", 19, 19, 20.0, 101), ("DoS", 1, 25, 1.0, 102), ("Normal", None, 3, None, 7)]
    flows = spark.createDataFrame(flows, "attack_cat string, ct_dst_ltm long, ct_srv_dst long, rate double, sbytes long")
    got = rows(Q.hot_destination_flows(flows.where("attack_cat = 'DoS'")))
    assert got == {("DoS", 3, 2, 66.67, 10.0, 101.0)}


def test_attack_rate_by_duration(spark):
    flows = [(0.0, 1), (-1.0, 0), (0.0009, 1), (0.001, 1), (0.05, 0), (0.05, 1), (0.05, 0), (10.0, 1), (None, 0)]
    got = rows(Q.duration_bin_trend(spark.createDataFrame(flows, "dur double, label int")))
    assert got == {
        ("0: 0s", 1, 100.0, None, None), ("1: <1ms", 2, 50.0, 100.0, -50.0), ("2: 1-10ms", 1, 100.0, 50.0, 50.0),
        ("3: 10-100ms", 3, 33.33, 100.0, -66.67), ("6: >=10s", 2, 50.0, 33.33, 16.67),
    }


def test_equal_bins_of_bytes(spark):
    """Ten flows in four bins: sizes 3, 3, 2, 2; flows of equal bytes go by flow id."""
    flows = [(i, b, y) for i, (b, y) in enumerate([(5, 1), (5, 0), (5, 0), (5, 1), (1, 1), (9, 0), (9, 1), (9, 1), (9, 0), (50, 0)])]
    got = Q.sbytes_quantile_bins(spark.createDataFrame(flows, "flow_id long, sbytes long, label int").repartition(4), 4)
    assert rows(got) == {
        (1, 1, 5, 3, 2, 66.67, 2, 66.67), (2, 5, 9, 3, 1, 33.33, 3, 50.0), (3, 9, 9, 2, 2, 100.0, 5, 62.5), (4, 9, 50, 2, 0, 0.0, 3, 42.86),
    }


def test_rates_above_the_ordinary(spark):
    """Of 200 ordinary training flows 198 have rates up to 198; the threshold is the 198th."""
    flows = [("train", 0, "Normal", float(i)) for i in range(1, 201)] + [("train", 0, "Normal", None), ("test", 0, "Normal", 1e9)]
    flows += [("train", 1, "DoS", 198.0), ("train", 1, "DoS", 198.5), ("test", 1, "Worms", 500.0)]
    flows = spark.createDataFrame(flows, "split string, label int, attack_cat string, rate double")
    assert rows(Q.high_rate_outliers(flows)) == {("Normal", 3, 60.0, 198.0), ("DoS", 1, 20.0, 198.0), ("Worms", 1, 20.0, 198.0)}


def test_repeats_within_and_between_splits(spark):
    """Nulls are equal to each other, but not to values that move to another column."""
    flows = [
        (1, "train", "a", None, 0.0), (2, "train", "a", None, -0.0), (3, "train", None, "a", 0.0), (4, "train", "b", "b", 1.0),
        (5, "test", "a", None, 0.0), (6, "test", "a", None, 0.0), (7, "test", "c", None, 0.0), (8, "test", "c", None, 0.0), (9, "test", "b", "b", 2.0),
    ]
    flows = spark.createDataFrame(flows, "flow_id long, split string, x string, y string, z double")
    flagged = flag_repeats(flows, ["x", "y", "z"]).select("flow_id", "is_duplicate", "in_both_splits")
    assert rows(flagged) == {(1, 0, 0), (2, 1, 0), (3, 0, 0), (4, 0, 0), (5, 0, 1), (6, 1, 1), (7, 0, 0), (8, 1, 0), (9, 0, 0)}
    other = ["flag_zero_duration", "flag_invalid_ftp_login", "flag_label_mismatch"]
    totals = quality_flag_totals(flagged.select("*", *[F.lit(i).alias(c) for i, c in enumerate(other)]))
    assert rows(totals) == {
        ("duplicate_in_split", 3), ("test_row_seen_in_train", 2), ("zero_duration", 0), ("invalid_ftp_login", 9), ("label_mismatch", 18),
    }


def test_profile_and_cleaning_report_of_real_flows(spark, small_dir):
    raw = jobs.load_raw_flows(spark, small_dir)
    pdf = raw.toPandas()
    profile = {(r["metric"], r["column_name"]): r["value"] for r in jobs.raw_profile(spark, small_dir).collect()}
    repeats = pdf.drop(columns="id").duplicated()
    expected = {("rows", ""): len(pdf), ("attack_share", ""): pdf["label"].mean(), ("duplicates", ""): repeats.sum(), ("nulls", ""): pdf.isna().sum().sum()}
    expected |= {("split_rows", split): n for split, n in pdf["split"].value_counts().items()}
    expected |= {("nulls", c): n for c, n in pdf.isna().sum().items() if n}
    assert profile == pytest.approx(expected)

    category = pdf["attack_cat"].fillna("").str.strip(" ")
    affected = {
        "service_dash": (pdf["service"].str.strip(" ") == "-").sum(),
        "attack_cat_missing": (category == "").sum(),
        "is_ftp_login": (pdf["is_ftp_login"] > 1).sum(),
        "zero_duration": (pdf["dur"] <= 0).sum(),
        "ttl_range": ((pdf["sttl"] > 255) | (pdf["dttl"] > 255)).sum(),
        "column_names": 0,
    }
    report = {r["step"]: tuple(r)[1:] for r in jobs.cleaning_report(spark, small_dir).collect()}
    assert {step: report[step] for step in affected} == {step: (n, len(pdf), len(pdf)) for step, n in affected.items()}
