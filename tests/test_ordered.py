"""Ordered steps and joins that keep the rows of one very frequent key apart."""

from __future__ import annotations

from cellar.operators import users as U
from cellar.operators.history import product_funnel
from cellar.operators.ordered import hot_values, join_unique, last_known
from tests.conftest import rows


def test_only_frequent_values_are_hot(spark):
    df = spark.createDataFrame([(1,)] * 60 + [(None,)] * 30 + [(i,) for i in range(2, 12)], "id BIGINT")
    assert hot_values(df, "id", 0.05) == [1]
    assert hot_values(df.limit(0), "id") == []


def test_rows_of_a_hot_key_are_joined_where_they_are(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = spark.createDataFrame([(1, 10), (1, 11), (2, 12), (3, 13), (None, 14)], "id BIGINT, seq BIGINT")
        table = spark.createDataFrame([(1, "a"), (2, "b")], "id BIGINT, name STRING")
        joined = join_unique(left, table, "id", [1])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
        want = [(1, 10, "a"), (1, 11, "a"), (2, 12, "b"), (3, 13, None), (None, 14, None)]
        assert rows(joined) == want == rows(join_unique(left, table, "id", []))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_last_known_carries_values_over_ranges(spark):
    data = [("k", i, f"v{i}" if i % 7 == 0 else None) for i in range(1, 40)] + [("m", 5, None), ("m", 6, "x")]
    df = spark.createDataFrame(data, "key STRING, seq BIGINT, value STRING")
    want = [(k, s, v, (f"v{s // 7 * 7}" if s >= 7 else None) if k == "k" else v) for k, s, v in data]
    for buckets in (1, 4, 4096):
        got = last_known(df, ["key"], "seq", ["value"], buckets=buckets)
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_only_rows_of_hot_keys_are_split(spark):
    data = [("k", i, f"v{i}" if i % 7 == 0 else None, i == 9) for i in range(1, 40)] + [("k", 9, None, True), ("m", 5, "x", False)]
    df = spark.createDataFrame(data, "key STRING, seq BIGINT, value STRING, counts BOOLEAN")
    want = sorted({(*r, "x" if r[0] == "m" else f"v{r[1] // 7 * 7}" if r[1] >= 7 else None) for r in data}, key=lambda r: r[:2])
    for hot in ([], ["k"], ["k", "m"]):
        got = last_known(df, ["key"], "seq", ["value"], buckets=8, hot=("key", hot), once="counts")
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want
    plan = last_known(df, ["key"], "seq", ["value"], span=(1, 40), hot=("key", []))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # no hot key: rows are dealt out once


def test_user_versions_leave_no_gap(spark):
    base = spark.createDataFrame([(1, "Ash", None), (2, "Birch", 20)], "id BIGINT, name STRING, age INT")
    changes = spark.createDataFrame(
        [(10, "update", 1, "Ash", 5), (11, "update", 1, "Ash", 5), (12, "insert", None, "Cedar", 7),
         (13, "delete", 1, None, None), (14, "update", 1, "Elm", 9), (15, "update", 3, "Cedar", 8)],
        U.CHANGE_SCHEMA)
    assert rows(U.user_versions(base, changes)) == [
        (1, "Ash", 5, 10, 13), (1, "Ash", None, None, 10), (2, "Birch", 20, None, None),
        (3, "Cedar", 7, 12, 15), (3, "Cedar", 8, 15, None)]
    assert rows(U.user_versions(base, changes.limit(0))) == [
        (1, "Ash", None, None, None), (2, "Birch", 20, None, None)]


def test_funnel_steps_must_follow_each_other(spark):
    steps = {"a": "VIEW CLICK PURCHASE", "b": "CLICK VIEW PURCHASE", "c": "VIEW PURCHASE CLICK", "d": "CLICK PURCHASE",
             "e": "VIEW VIEW CLICK view PURCHASE PURCHASE"}
    data = [(100 * i + j, customer, kind, "mug") for i, (customer, kinds) in enumerate(steps.items())
            for j, kind in enumerate(kinds.split())]
    history = spark.createDataFrame(data + [(900, "f", "VIEW", None)],
                                    "seq BIGINT, customer_id STRING, activity_type STRING, product STRING")
    assert rows(product_funnel(history)) == [("mug", 4, 3, 2)]
