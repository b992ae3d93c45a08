"""Keyed users table: body validation, ordered changes against a dict model, exports."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellar.functions.requests import body_check, users_path_id
from cellar.operators import users as U
from cellar.operators.ordered import dense_positions, previous_in_order
from tests.conftest import rows

USERS = "id BIGINT, name STRING, age INT"
CHANGES = "seq BIGINT, op STRING, id BIGINT, name STRING, age INT"
REQUESTS = "seq BIGINT, received_at TIMESTAMP_NTZ, method STRING, path STRING, body STRING"


def test_ordered_changes_from_an_empty_table(spark):
    base = spark.createDataFrame([], USERS)
    changes = spark.createDataFrame(
        [(1, "insert", None, "Fir", 30), (2, "update", 1, "Gum", 31), (3, "update", 1, "Gum", 31),
         (4, "delete", 2, None, None), (5, "delete", 1, None, None), (6, "update", 1, "Hazel", 32),
         (7, "delete", 1, None, None), (8, "insert", None, "Fir", 30)],
        CHANGES,
    )
    outcomes = rows(U.change_outcomes(base, changes, 0).select("seq", "id", "outcome"))
    assert outcomes == [
        (1, 1, "created"), (2, 1, "updated"), (3, 1, "unchanged"), (4, 2, "not_found"),
        (5, 1, "deleted"), (6, 1, "not_found"), (7, 1, "not_found"), (8, 2, "created"),
    ]
    assert rows(U.apply_changes(base, changes, 0)) == [(2, "Fir", 30)]


def test_dirty_ops_and_missing_fields_are_rejected(spark):
    base = spark.createDataFrame([(1, "A", 1)], USERS)
    changes = spark.createDataFrame(
        [(1, " INSERT ", 99, "B", 2), (2, "upsert", 1, "C", 3), (3, None, 1, "C", 3),
         (4, "update", None, "C", 3), (5, "insert", None, None, 3), (6, "delete", None, None, None),
         (6, "delete", None, None, None)],
        CHANGES,
    )
    got = rows(U.change_outcomes(base, changes).select("seq", "op", "id", "outcome"))
    assert got == [(1, "insert", 2, "created"), (2, "upsert", 1, "rejected"), (3, None, 1, "rejected"),
                   (4, "update", None, "rejected"), (5, "insert", None, "rejected"),
                   (6, "delete", None, "rejected")]


# Request bodies as a client might send them, odd ones included (all made up for the test).
BODIES = [
    ('{"name":"Fir","age":30}', None, "Fir", 30),
    ('{"age": "30", "name": "Fir"}', None, "Fir", 30),
    ('{"name":"Fir","age":30.0}', None, "Fir", 30),
    ('{"name":"","age":-1,"extra":1}', None, "", -1),
    ('{"name":"Caf\\u00e9","age":"-7"}', None, "Café", -7),
    ('{"name":"Fir"}', "missing_field", None, None),
    ('{"name":null,"age":30}', "missing_field", None, None),
    ('{"name":7,"age":30}', "wrong_type_name", None, None),
    ('{"name":"Fir","age":"x"}', "wrong_type_age", None, None),
    ('{"name":"Fir","age":30.5}', "wrong_type_age", None, None),
    ('{"name":"Fir","age":true}', "wrong_type_age", None, None),
    ('{"name":"Fir","age":3000000000}', "wrong_type_age", None, None),
    ('{"name":"Fir","age":"3000000000"}', "wrong_type_age", None, None),
    ('{"name":"Fir","age":2147483647}', None, "Fir", 2147483647),
    (' { "name" : "Fir" , "age" : 30 } ', None, "Fir", 30),
    ('{"name":"Tab\\tQuote\\"","age":"007"}', None, 'Tab\tQuote"', 7),
    ('{"name":"Zero","age":"-0"}', None, "Zero", 0),
    ('{"name":"Exp","age":1e2}', None, "Exp", 100),
    ('{"name":"Exp","age":1.5e1}', None, "Exp", 15),
    ('{"name":"Neg","age":-2147483648}', None, "Neg", -2147483648),
    ('{"name":"Neg","age":-2147483649}', "wrong_type_age", None, None),
    ('{"name":{"first":"F"},"age":3}', "wrong_type_name", None, None),
    ('{"name":"Arr","age":[3]}', "wrong_type_age", None, None),
    ('{"name":"Plus","age":"+3"}', "wrong_type_age", None, None),
    ('{"name":"Space","age":" 3"}', "wrong_type_age", None, None),
    ('"just text"', "malformed_json", None, None),
    ('{x', "malformed_json", None, None),
    ('[1,2]', "malformed_json", None, None),
    (None, "malformed_json", None, None),
]


def test_body_validation(spark):
    reqs = spark.createDataFrame(
        [(i, None, "POST", "/users", b) for i, (b, _, _, _) in enumerate(BODIES)], REQUESTS)
    got = {r["seq"]: (r["reason"], r["name"], r["age"], r["valid"])
           for r in U.validate_requests(reqs).collect()}
    for i, (body, reason, name, age) in enumerate(BODIES):
        assert got[i] == (reason, name, age, reason is None), body


def test_request_paths_and_kinds(spark):
    reqs = spark.createDataFrame(
        [(1, None, "GET", "/users/12", None), (2, None, "GET", "/users/abc", None),
         (3, None, "GET", "/users/12.0", None), (4, None, "GET", "/users/", None),
         (5, None, "GET", "/users", None), (6, None, "DELETE", "/users/99999999999999999999", None),
         (7, None, "PUT", "/users/3", '{"name":"A","age":1}'), (8, None, "POST", "/users/3", '{"name":"A","age":1}')],
        REQUESTS,
    )
    kinds = {r["seq"]: (r["kind"], r["id"]) for r in U.request_kinds(reqs).collect()}
    assert kinds == {1: ("get", 12), 2: ("rejected", None), 3: ("rejected", None), 4: ("rejected", None),
                     5: ("list", None), 6: ("rejected", None), 7: ("update", 3), 8: ("rejected", 3)}


def test_single_kind_changes(spark):
    base = spark.createDataFrame([(1, "A", 10), (2, "B", 20), (5, "E", 50)], USERS)
    changes = spark.createDataFrame(
        [(1, "update", 2, "B2", 21), (4, "update", 2, "B3", 22), (2, "update", 9, "Z", 1),
         (3, "delete", 1, None, None), (5, "insert", 7, "F", 60), (6, "insert", None, "F", 60)],
        CHANGES,
    )
    assert rows(U.update(base, changes)) == [(1, "A", 10), (2, "B3", 22), (5, "E", 50)]
    assert rows(U.delete(base, changes)) == [(2, "B", 20), (5, "E", 50)]
    assert rows(U.insert(base, changes)) == [
        (1, "A", 10), (2, "B", 20), (5, "E", 50), (6, "F", 60), (7, "F", 60)]


def test_lookup_and_json_export(spark):
    base = spark.createDataFrame([(1, "Ann \"Q\"", None), (2, None, 5)], USERS)
    keys = spark.createDataFrame([(1,), (1,), (3,)], "id BIGINT")
    assert rows(U.lookup(base, keys)) == [(1, True, 'Ann "Q"', None), (3, False, None, None)]
    exported = {r["id"]: json.loads(r["json"]) for r in U.json_records(base).collect()}
    assert exported == {1: {"id": 1, "name": 'Ann "Q"', "age": None}, 2: {"id": 2, "name": None, "age": 5}}


def test_duplicate_payloads(spark):
    base = spark.createDataFrame(
        [(1, "A", 1), (3, "A", 1), (2, "A", 1), (4, "a", 1), (5, None, None), (6, None, None), (7, "B", 2)],
        USERS)
    got = rows(U.duplicate_payloads(base))
    assert got == [("A", 1, 3, 1, [1, 2, 3]), (None, None, 2, 5, [5, 6])]


def test_positions_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).selectExpr("id * 3 AS seq")
    one = rows(dense_positions(df.coalesce(1), "seq", 10))
    many = rows(dense_positions(df.repartition(13), "seq", 10))
    assert one == many == [(i * 3, 10 + i) for i in range(5000)]


def test_previous_in_order_matches_lag_on_a_hot_key(spark):
    data = [(1 if i % 3 else i, i * 7, f"v{i}") for i in range(600)]
    df = spark.createDataFrame(data, "k BIGINT, seq BIGINT, v STRING")
    got = {(r["k"], r["seq"]): r["prev_v"] for r in previous_in_order(df, ["k"], "seq", ["v"], buckets=16).collect()}
    last = {}
    for k, seq, v in sorted(data, key=lambda t: t[1]):
        assert got[(k, seq)] == last.get(k), (k, seq)
        last[k] = v


# ---------------------------------------------------------------- model check

change = st.tuples(
    st.sampled_from(["insert", "update", "delete", "Update ", "upsert"]),
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), st.sampled_from(["A", "B", ""])),
    st.one_of(st.none(), st.integers(0, 2)),
)


def replay(base: dict, changes: list):
    """Apply changes one by one, the plain definition of the outcomes."""
    table, last, out, gone = dict(base), max(base, default=0), {}, set()
    for seq, (op, cid, name, age) in enumerate(changes):
        op = op.strip().lower()
        full = name is not None and age is not None
        if op == "insert" and full:
            last += 1
            table[last] = (name, age)
            out[seq] = (last, "created")
        elif op == "update" and full and cid is not None:
            if cid in table:
                out[seq] = (cid, "unchanged" if table[cid] == (name, age) else "updated")
                table[cid] = (name, age)
            else:
                out[seq] = (cid, "not_found")
        elif op == "delete" and cid is not None:
            if cid in table:
                del table[cid]
                gone.add(cid)
                out[seq] = (cid, "deleted")
            else:
                out[seq] = (cid, "not_found")
        else:
            out[seq] = (cid, "rejected")
    return table, out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, max_size=30), st.sets(st.integers(1, 4), max_size=3))
def test_changes_match_the_model(spark, changes, base_ids):
    base = {i: (f"n{i}", i) for i in base_ids}
    base_df = spark.createDataFrame([(i, n, a) for i, (n, a) in base.items()], USERS)
    changes_df = spark.createDataFrame(
        [(seq * 10, op, cid, name, age) for seq, (op, cid, name, age) in enumerate(changes)], CHANGES
    ).repartition(3)
    table, out = replay(base, changes)
    got = {r["seq"] // 10: (r["id"], r["outcome"]) for r in U.change_outcomes(base_df, changes_df).collect()}
    assert got == out
    assert rows(U.apply_changes(base_df, changes_df)) == sorted((i, n, a) for i, (n, a) in table.items())


def test_only_one_whole_object_and_digits_are_accepted(spark):
    """Bodies and paths with something after their end (made up for this test)."""
    good = '{"name":"a","age":1}'
    bodies = [good, f" {good}\n", good + "}", good + "}} junk", good + "] junk", good + good, f"{good},{good}", good + ",",
              '{"name":"a","age":"24\\n"}', '{"name":"a","age":"24"}', f"[{good}]", "null", None]
    frame = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i INT, body STRING")
    got = [r[0] for r in frame.select("i", body_check(F.col("body"))["reason"].alias("r")).orderBy("i").select("r").collect()]
    bad = "malformed_json"
    assert got == [None, None, bad, bad, bad, bad, bad, bad, "wrong_type_age", None, bad, bad, bad]
    paths = spark.createDataFrame([("/users/12",), ("/users/12\n",), ("/users/",)], "path STRING")
    assert [r[0] for r in paths.select(users_path_id(F.col("path"))).collect()] == [12, None, None]
