"""Keyed merges on small made-up rows."""

from __future__ import annotations

from pathlib import Path

from flowsight.plans import database
from flowsight.plans.database import merge_into, read_merged

SCHEMA = "split string, id long, bytes double, note string"


def _files(folder):
    return {p for p in Path(folder).rglob("*.parquet")}


def test_merges_rewrite_only_what_changes(spark, tmp_path):
    target, keys = str(tmp_path / "flows"), ["split", "id"]
    rows = {("train", i): (1.0 * i, None if i % 3 else "x") for i in range(300)} | {("test", i): (float("nan"), None) for i in range(50)}
    frame = lambda rows: spark.createDataFrame([(*k, *v) for k, v in rows.items()], SCHEMA)
    as_set = lambda df: {tuple(map(str, r)) for r in df.collect()}
    merge_into(target, frame(rows), keys, buckets=8)
    first = _files(target)
    assert as_set(merge_into(target, frame(rows).union(frame(rows)), keys)) == as_set(frame(rows)) and _files(target) == first

    rows[("train", 7)] = (None, "changed")
    got = merge_into(target, frame({("train", 7): rows[("train", 7)]}), keys)
    assert as_set(got) == as_set(frame(rows)) and got.count() == 350
    assert len({p.parent for p in _files(target) - first}) == 1
    more = {("test", 999): (1.0, "new"), ("train", 0): (5.0, None)}
    merge_into(target, frame(more), keys)
    assert as_set(read_merged(spark, target, frame(more))) == as_set(frame(rows | more))


def test_merging_nothing_into_nothing(spark, tmp_path):
    assert merge_into(str(tmp_path / "none"), spark.createDataFrame([], SCHEMA), ["split", "id"]).count() == 0


def test_many_and_few_replaced_keys_merge_alike(spark, tmp_path, monkeypatch):
    rows = lambda ids, note: spark.createDataFrame([("train", i, 1.0 * i, note) for i in ids], SCHEMA)
    for few in (0, 1000):
        monkeypatch.setattr(database, "_FEW_KEYS", few)
        target = str(tmp_path / str(few))
        merge_into(target, rows(range(200), "old"), ["split", "id"], buckets=4)
        got = merge_into(target, rows(range(150, 260), "new"), ["split", "id"])
        assert sorted((r["id"], r["note"]) for r in got.collect()) == [(i, "old" if i < 150 else "new") for i in range(260)]


def test_rows_are_stored_in_between_only_to_be_compared(spark, tmp_path, monkeypatch):
    names, saved = [], database.saved
    monkeypatch.setattr(database, "saved", lambda df, name: names.append(name) or saved(df, name))
    rows = spark.createDataFrame([("train", i, 1.0, "x") for i in range(20)], SCHEMA)
    merge_into(str(tmp_path / "t"), rows, ["split", "id"], buckets=4)
    assert names == []
    assert merge_into(str(tmp_path / "t"), rows, ["split", "id"]).count() == 20
    assert names == ["incoming", "new"]


def test_missing_keys_never_match_stored_rows(spark, tmp_path):
    target, keys = str(tmp_path / "t"), ["split", "id"]
    merge = lambda *rows: sorted(map(str, (tuple(r) for r in merge_into(target, spark.createDataFrame(rows, SCHEMA), keys, buckets=2).collect())))
    nothing = ("train", None, None, None)
    assert merge() == []
    assert merge(nothing, nothing, ("train", 1, 1.0, None)) == sorted(map(str, [nothing, ("train", 1, 1.0, None)]))
    assert merge(nothing, ("train", 1, None, None)) == sorted(map(str, [nothing, nothing, ("train", 1, None, None)]))
