"""Cleaning reports on a few made-up flows with missing values, repeated record numbers and repeated rows."""

from __future__ import annotations

import pytest

from flowsight import jobs
from flowsight.plans import clean as C
from flowsight.sources.flows import FLOW_NAMES, FLOW_SCHEMA


def _flow(**values):
    return tuple(values.get(name) for name in FLOW_NAMES)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    web = {"proto": "tcp", "service": "http", "state": "FIN", "dur": 1.0, "label": 0, "sttl": 31}
    train = [
        _flow(id=1, **web), _flow(id=1, **web), _flow(id=None, **web), _flow(), _flow(id=5),
        _flow(id=6, proto=" TCP", service="-", dur=0.0, sbytes=-1, is_ftp_login=3, label=1, attack_cat=" "),
    ]
    test = [_flow(id=1, **web), _flow(id=2, **web), _flow(id=3, label=1, attack_cat="backdoors", dttl=300), _flow(id=4)]
    for name, rows in (("flow_train", train), ("flow_test", test)):
        spark.createDataFrame(rows, FLOW_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in ("flow_train", "flow_test"):
        spark.createDataFrame([], FLOW_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_summary_of_odd_flows(spark, odd_dir):
    got = {tuple(r) for r in jobs.cleaning_summary_by_split(spark, odd_dir).collect()}
    assert got == {("train", 6, 1, 1, 1, 1, 3, 0), ("test", 4, 0, 0, 0, 0, 1, 3)}


def test_parts_stored_apart_hold_the_whole_table(spark, odd_dir):
    apart, whole = jobs.flows(spark, odd_dir), jobs.flows(spark, odd_dir, whole=True)
    assert apart.columns == whole.columns == C.CLEAN_COLS
    assert sorted(map(str, apart.collect())) == sorted(map(str, whole.collect()))


def test_summing_flags_moves_no_whole_rows(spark, odd_dir):
    """The flags of repeated rows are joined after unread columns are dropped, not before rows are stored."""
    plan = jobs.cleaning_summary_by_split(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    above_the_store = plan.split("InMemoryRelation")[0]
    assert "Join LeftOuter" in above_the_store and "dinpkt" not in above_the_store


def test_summary_of_no_flows(spark, empty_dir):
    assert jobs.cleaning_summary_by_split(spark, empty_dir).count() == 0
    assert {r["affected"] for r in jobs.cleaning_report(spark, empty_dir).collect()} == {0}


def test_negative_values_beside_missing_ones(spark):
    nan = float("nan")
    flows = [_flow(dur=nan, sport=-1), _flow(dur=-0.5), _flow(dur=nan), _flow(dur=-0.0, sbytes=0), _flow(id=-7, label=-1), _flow(sport=2**62, rate=-1e-300)]
    got = C.standardise(spark.createDataFrame(flows, FLOW_SCHEMA)).select("flag_negative")
    assert [r[0] for r in got.collect()] == [1, 1, 0, 0, 0, 1]


def test_cleaning_code_is_short_enough_to_be_compiled(spark, odd_dir):
    """Java only interprets methods of over 8,000 bytes, which takes several times the CPU time."""
    clean = C.clean_flows(jobs.raw_flows(spark, odd_dir), repeats=False).where("flow_id > 0")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = clean._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000
