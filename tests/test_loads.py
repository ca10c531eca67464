"""Load strategies on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions.columns import row_hash
from carelake.operators.loads import (
    append_new, scd1_upsert, scd2_apply, scd2_history, scd2_merge, snapshot_diff,
)
from helpers import plan_text

T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
HIST = "k string, v string, _row_hash string, is_current boolean, effective_from timestamp, effective_to timestamp"


def _batch(spark, rows):
    df = spark.createDataFrame(rows, "k string, v string, t timestamp")
    return df.withColumn("_row_hash", row_hash(["v"]))


def _fold(spark, batches):
    target = spark.createDataFrame([], HIST)
    for rows, t in batches:
        b = _batch(spark, rows).drop("t")
        target = scd2_merge(target, b, ["k"], F.lit(t))
    return target


def test_value_returning_to_old_opens_three_abutting_versions(spark):
    batches = [([("a", "X", T1)], T1), ([("a", "Y", T2)], T2), ([("a", "X", T3)], T3)]
    out = sorted(_fold(spark, batches).collect(), key=lambda r: r.effective_from)
    assert [r.v for r in out] == ["X", "Y", "X"]
    assert [r.is_current for r in out] == [False, False, True]
    assert out[0].effective_to == out[1].effective_from and out[1].effective_to == out[2].effective_from
    assert out[2].effective_to is None


def test_bulk_history_equals_folding_batches(spark):
    rows = [("a", "X", T1), ("b", "P", T1), ("a", "X", T2), ("b", "Q", T2), ("c", None, T2), ("a", "Y", T3)]
    bulk = scd2_history(_batch(spark, rows), ["k"], "t").select(
        "k", "v", "_row_hash", "is_current", "effective_from", "effective_to")
    by_time = {}
    for k, v, t in rows:
        by_time.setdefault(t, []).append((k, v, t))
    folded = _fold(spark, [(by_time[t], t) for t in sorted(by_time)])
    assert sorted(bulk.collect()) == sorted(folded.select(*bulk.columns).collect())


def test_absent_key_stays_current_and_replay_adds_nothing(spark):
    once = _fold(spark, [([("a", "X", T1), ("b", "P", T1)], T1), ([("a", "Y", T2)], T2)])
    current = {r.k: r.v for r in once.where("is_current").collect()}
    assert current == {"a": "Y", "b": "P"}
    again = scd2_merge(once, _batch(spark, [("a", "Y", T2)]).drop("t"), ["k"], F.lit(T3))
    assert sorted(again.collect()) == sorted(once.collect())


def test_scd2_apply_skips_batches_already_reflected(spark):
    rows = [("a", "X", T1), ("a", "Y", T2), ("b", "P", T1)]
    hist = scd2_history(_batch(spark, rows), ["k"], "t").select(
        "k", "v", "_row_hash", "is_current", "effective_from", "effective_to")
    replayed = scd2_apply(hist, _batch(spark, rows), ["k"], "t")
    assert sorted(replayed.collect()) == sorted(hist.collect())
    later = scd2_apply(hist, _batch(spark, [("b", "Q", T3)]), ["k"], "t")
    b = sorted((r.v, r.is_current) for r in later.where("k = 'b'").collect())
    assert b == [("P", False), ("Q", True)]


def test_scd2_apply_sorts_only_versions_whose_key_arrived(spark):
    first = [("a", "X", T1), ("b", "X", T1), (None, "X", T1)]
    stored = scd2_apply(spark.createDataFrame([], HIST), _batch(spark, first), ["k"], "t")
    stored = spark.createDataFrame(stored.collect(), HIST)
    out = scd2_apply(stored, _batch(spark, [("a", "Y", T2), (None, "Y", T2)]), ["k"], "t")
    assert sorted((str(r.k), r.v, r.is_current) for r in out.collect()) == [
        ("None", "X", False), ("None", "Y", True), ("a", "X", False), ("a", "Y", True), ("b", "X", True)]
    assert "LeftAnti" in plan_text(out, "simple") and "LeftSemi" in plan_text(out, "simple")


def test_upsert_overwrites_with_null_and_keeps_insert_only(spark):
    schema = "id string, copay double, created string"
    target = spark.createDataFrame([("c1", 5.0, "2024-01-01"), ("c2", 1.0, "2024-01-01")], schema)
    batch = spark.createDataFrame([("c1", None, "2024-02-01"), ("c3", 2.0, "2024-02-01")], schema)
    out = {r.id: r for r in scd1_upsert(target, batch, ["id"], insert_only=["created"]).collect()}
    assert out["c1"].copay is None and out["c1"].created == "2024-01-01"
    assert out["c3"].created == "2024-02-01" and out["c2"].copay == 1.0


def test_null_key_rows_are_not_inserted_twice(spark):
    schema = "id string, v int"
    target = spark.createDataFrame([(None, 1), ("a", 2)], schema)
    batch = spark.createDataFrame([(None, 1), (None, 1), ("a", 3)], schema)
    assert sorted(append_new(target, batch, ["id"]).collect(), key=str) == sorted(target.collect(), key=str)
    up = scd1_upsert(target, batch, ["id"])
    assert up.where("id IS NULL").count() == 1


def test_append_keeps_first_version(spark):
    schema = "id string, amount double"
    target = spark.createDataFrame([("t1", 10.0)], schema)
    batch = spark.createDataFrame([("t1", 99.0), ("t2", 5.0)], schema)
    assert dict(append_new(target, batch, ["id"]).collect()) == {"t1": 10.0, "t2": 5.0}


def test_snapshot_diff_labels(spark):
    schema = "npi string, upd string"
    cur = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None), ("4", "x")], schema)
    prev = spark.createDataFrame([("1", "a"), ("2", "c"), ("3", "z"), ("9", "q")], schema)
    got = dict(snapshot_diff(cur, prev, "npi", "upd").select("npi", "change_type").collect())
    assert got == {"1": "UNCHANGED", "2": "UPDATED", "3": "UNCHANGED", "4": "NEW"}
    assert {r.change_type for r in snapshot_diff(cur, None, "npi", "upd").collect()} == {"NEW"}
