"""Port scans, incidents and drift on small made-up flows, against plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from flowsight.plans.drift import feature_drift
from flowsight.plans.hosts import approx_peers_per_host, host_incidents, port_scan_hosts

START = datetime(2026, 3, 2)
HOUR = timedelta(hours=1)


def made_up_flows(n, seed=5):
    """Flows of a busy host and some quiet ones, many at equal times or exactly an hour apart."""
    rng = random.Random(seed)
    for _ in range(n):
        host = rng.choice(["10.0.0.1"] * 6 + ["10.0.0.2", "10.0.0.3", None])
        at = START + timedelta(minutes=15 * rng.randrange(60), microseconds=rng.choice([0, 0, 1, 999_999]))
        yield host, rng.choice([None, *range(1, 40)]), rng.choice(["a", "b", "c", "d"]), at


def test_port_scans_equal_all_windows(spark):
    rows = list(made_up_flows(400))
    rows += rows[:50] + [("10.0.0.9", None, "a", START), ("10.0.0.8", 1, "a", START), ("10.0.0.8", 2, "b", START + HOUR)]
    expected = set()
    for host in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == host]
        best = (-1,)
        for start in sorted({r[3] for r in own}):
            inside = [r for r in own if start <= r[3] < start + HOUR]
            ports = len({r[1] for r in inside} - {None})
            if ports > best[0]:
                best = ports, start, len({r[2] for r in inside})
        expected.add((host, best[1], best[0], best[2], len({r[1] for r in own} - {None})))
    flows = spark.createDataFrame(rows, "srcip string, dsport long, dstip string, stime timestamp").repartition(7)
    got = port_scan_hosts(flows).select("srcip", "peak_start", "peak_ports", "peak_targets", "total_ports")
    assert {tuple(r) for r in got.collect()} == expected


def test_incidents_end_after_more_than_the_gap(spark):
    rng = random.Random(3)
    rows = []
    for host, port, target, at in made_up_flows(300, 9):
        at = START + (at - START) * 3
        score = rng.choice([10.0, 55.0, 75.0, 95.0])
        bucket = {10.0: "Low", 55.0: "Medium", 75.0: "High", 95.0: "Critical"}[score]
        rows.append((host, target, at, bucket, score, (port or 0) % 2, rng.choice(["Normal", "DoS", "Worms", "Generic", None])))
    gap = timedelta(minutes=30)
    for k, at in enumerate([START, START + gap, START + 2 * gap + timedelta(microseconds=1)]):
        rows.append(("10.9.9.9", "a", at, "High", 70.0 + k, 1, "Normal"))
    expected = []
    for host in {r[0] for r in rows}:
        alerts = sorted((r for r in rows if r[0] == host and r[3] in ("High", "Critical")), key=lambda r: r[2])
        groups = []
        for r in alerts:
            if not groups or r[2] - groups[-1][-1][2] > gap:
                groups.append([])
            groups[-1].append(r)
        for g in groups:
            attacks = Counter(r[6] for r in g if r[6] not in ("Normal", None))
            top = min(attacks, key=lambda c: (-attacks[c], c)) if attacks else None
            critical = sum(r[3] == "Critical" for r in g)
            expected.append((host, g[0][2], g[-1][2], len(g), critical, len({r[1] for r in g}), max(r[4] for r in g), sum(r[5] for r in g), top))
    schema = "srcip string, dstip string, stime timestamp, risk_bucket string, risk_score double, label int, pred_attack_cat string"
    got = [tuple(r) for r in host_incidents(spark.createDataFrame(rows, schema).repartition(5)).collect()]
    by_start = lambda r: (str(r[0]), r[1])
    assert sorted(got, key=by_start) == sorted(expected, key=by_start)
    assert len([r for r in got if r[0] == "10.9.9.9"]) == 2


def test_drift_of_equal_disjoint_and_missing_values(spark):
    nan = float("nan")
    rows = [("train", i % 10, 1.0 * i, 5.0, "tcp", "dns", None) for i in range(20)]
    rows += [("test", i % 10, 100.0 + i, nan, "tcp" if i % 4 else "udp", "http", "FIN") for i in range(40)]
    rows += [("test", None, None, None, None, None, None)]
    flows = spark.createDataFrame(rows, "split string, same long, apart double, gone double, proto string, service string, state string")
    got = {r["feature"]: (r["kind"], r["shift"]) for r in feature_drift(flows).collect()}
    assert got == {
        "same": ("numeric", 0.0), "apart": ("numeric", 1.0), "gone": ("numeric", None),
        "proto": ("text", pytest.approx(0.25)), "service": ("text", 1.0), "state": ("text", None),
    }


def test_estimated_peers(spark):
    """A busy host with 30,000 peers, one of them often, and quiet ones."""
    flows = spark.range(60_000).selectExpr("'busy' AS srcip", "concat('p', id % 30000) AS dstip")
    flows = flows.unionAll(spark.range(90).selectExpr("concat('q', id % 9) AS srcip", "concat('p', id % 45) AS dstip"))
    flows = flows.unionAll(spark.createDataFrame([("none", None)], "srcip string, dstip string"))
    got = {r["srcip"]: (r["flows"], r["approx_peers"]) for r in approx_peers_per_host(flows).collect()}
    flows_of_busy, peers = got.pop("busy")
    assert flows_of_busy == 60_000 and abs(peers / 30_000 - 1) < 0.03
    assert got == {f"q{i}": (10, 5) for i in range(9)} | {"none": (1, 0)}
