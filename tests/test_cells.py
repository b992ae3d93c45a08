"""Column-family table: golden five-customer table, edge cases and batch splits."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellar.functions.cells import declared_families
from cellar.operators import cells as C
from cellar.operators import views as V
from tests.conftest import rows

FAMILIES = ["activity", "profile"]
PUT_SCHEMA = (
    "seq BIGINT, batch_id BIGINT, row_key STRING, family STRING, qualifier STRING, "
    "value STRING, client_ts TIMESTAMP_NTZ"
)
DELETE_SCHEMA = "seq BIGINT, batch_id BIGINT, row_key STRING, family STRING, qualifier STRING"
MAPPING = [
    ("customer_id", ":key"), ("name", "profile:name"), ("city", "profile:city"),
    ("product", "activity:product"), ("activity_type", "activity:type"),
    ("activity_timestamp", "activity:timestamp"),
]

# Seven made-up customers with one activity each.
GOLDEN = [
    ("R-11", "Maple", "Turin", "Lantern", "VIEW", "2026-08-20 09:58:30"),
    ("R-12", "Willow", "Quito", "Rain coat", "PURCHASE", "2026-08-20 10:20:00"),
    ("R-15", "Aspen", "Cork", "Notebook", "ADD_TO_CART", "2026-08-21 07:05:10"),
    ("R-17", "Poplar", "Osaka", "Violin", "VIEW", "2026-08-19 23:41:00"),
    ("R-20", "Rowan", "Tunis", "Teapot", "RETURN", "2026-08-22 12:00:45"),
    ("R-23", "Linden", "Malmo", "Skis", "PURCHASE", "2026-08-20 10:19:59"),
    ("R-31", "Juniper", "Porto", "Compass", "CLICK", "2026-08-23 18:30:00"),
]
CELLS = [("profile", "name"), ("profile", "city"), ("activity", "product"),
         ("activity", "type"), ("activity", "timestamp")]


def golden_puts(spark):
    puts, seq = [], 0
    for record in GOLDEN:
        for (family, qualifier), value in zip(CELLS, record[1:]):
            seq += 1
            puts.append((seq, 0, record[0], family, qualifier, value, None))
    return spark.createDataFrame(puts, PUT_SCHEMA)


def golden_deletes(spark):
    return spark.createDataFrame(
        [(100 + i, 1, "R-20", "activity", q, ) for i, q in enumerate(["product", "type", "timestamp"])],
        DELETE_SCHEMA,
    )


def empty_deletes(spark):
    return spark.createDataFrame([], DELETE_SCHEMA)


@pytest.fixture(scope="module")
def before(spark):
    return C.family_rows(C.apply_events(golden_puts(spark), empty_deletes(spark), FAMILIES), FAMILIES)


@pytest.fixture(scope="module")
def after(spark):
    return C.family_rows(C.apply_events(golden_puts(spark), golden_deletes(spark), FAMILIES), FAMILIES)


def keys(df, column="row_key"):
    return sorted({r[column] for r in df.select(column).collect()})


def test_scan_counts(before, after):
    assert C.rows_to_cells(before, FAMILIES).count() == 35
    assert C.rows_to_cells(after, FAMILIES).count() == 32
    assert before.count() == after.count() == 7


def test_gets(spark, after):
    one = spark.createDataFrame([("R-11",)], "row_key STRING")
    deleted = spark.createDataFrame([("R-20",)], "row_key STRING")
    assert C.get_rows(after, one, FAMILIES).count() == 5
    assert C.get_rows(after, one, FAMILIES, ["profile"]).count() == 2
    assert C.get_rows(after, one, FAMILIES, ["activity"]).count() == 3
    assert C.get_rows(after, deleted, FAMILIES).count() == 2
    assert C.get_rows(after, deleted, FAMILIES, ["activity"]).count() == 0
    missing = spark.createDataFrame([("C999",)], "row_key STRING")
    assert C.get_rows(after, missing, FAMILIES).count() == 0


def test_value_filters_keep_rows_without_the_cell(before, after):
    purchase = lambda t, **kw: keys(C.filter_rows_by_cell(t, "activity", "type", "=", "PURCHASE", **kw))
    assert purchase(before) == ["R-12", "R-23"]
    assert purchase(after) == ["R-12", "R-20", "R-23"]
    assert purchase(after, keep_missing=False) == ["R-12", "R-23"]
    view = lambda t: keys(C.filter_rows_by_cell(t, "activity", "type", "=", "VIEW"))
    assert view(before) == ["R-11", "R-17"]
    assert view(after) == ["R-11", "R-17", "R-20"]
    since = lambda t: keys(C.filter_rows_by_cell(t, "activity", "timestamp", ">=", "2026-08-20 10:20:00"))
    assert since(before) == ["R-12", "R-15", "R-20", "R-31"]
    assert since(after) == ["R-12", "R-15", "R-20", "R-31"]


def test_filtered_rows_are_whole(after):
    kept = C.filter_rows_by_cell(after, "activity", "type", "=", "PURCHASE")
    assert C.rows_to_cells(kept, FAMILIES).count() == 5 + 5 + 2


def test_view_and_reports(before, after):
    view = V.map_columns(after, MAPPING, FAMILIES)
    assert view.count() == 7
    row = view.filter("customer_id = 'R-20'").first()
    assert (row["name"], row["product"], row["activity_type"], row["activity_timestamp"]) == (
        "Rowan", None, None, None)
    assert rows(V.count_by(view, "activity_type")) == [
        ("ADD_TO_CART", 1), ("CLICK", 1), ("PURCHASE", 2), ("VIEW", 2), (None, 1)]
    before_view = V.map_columns(before, MAPPING, FAMILIES)
    assert rows(V.count_by(before_view, "activity_type")) == [
        ("ADD_TO_CART", 1), ("CLICK", 1), ("PURCHASE", 2), ("RETURN", 1), ("VIEW", 2)]
    assert sorted(r[1] for r in V.count_by(view, "city").collect()) == [1] * 7
    assert keys(V.purchasers(view), "customer_id") == ["R-12", "R-23"]
    pairs = V.product_activity(view)
    assert pairs.count() == 7 and pairs.filter("product IS NULL AND activity_type IS NULL").count() == 1


def test_highest_seq_wins_whatever_the_time(spark):
    puts = spark.createDataFrame(
        [(2, 0, "C1", "profile", "city", "Old", None), (1, 0, "C1", "profile", "city", "Older", None),
         (7, 0, "C1", "activity", "timestamp", "2026-01-01 00:00:00", None),
         (3, 0, "C1", "activity", "timestamp", "2026-09-01 00:00:00", None)],
        PUT_SCHEMA,
    )
    got = rows(C.apply_puts(puts, FAMILIES))
    assert got == [("C1", "activity", "timestamp", "2026-01-01 00:00:00"), ("C1", "profile", "city", "Old")]


def test_put_touches_only_its_cell_and_keeps_empty_string(spark):
    puts = golden_puts(spark).unionByName(spark.createDataFrame(
        [(50, 1, "R-11", "profile", "city", "", None), (51, 1, "R-11", "profile", "email", "a@b", None)],
        PUT_SCHEMA))
    cells = C.apply_puts(puts, FAMILIES)
    own = {(r["family"], r["qualifier"]): r["value"] for r in cells.filter("row_key = 'R-11'").collect()}
    assert own[("profile", "city")] == "" and own[("profile", "email")] == "a@b"
    assert own[("profile", "name")] == "Maple" and len(own) == 6
    view = V.map_columns(C.family_rows(cells, FAMILIES), MAPPING, FAMILIES)
    assert view.columns == [name for name, _ in MAPPING]
    assert view.filter("customer_id = 'R-11'").first()["city"] == ""


def test_invalid_puts_are_rejected_with_reason(spark):
    puts = spark.createDataFrame(
        [(1, 0, None, "profile", "name", "x", None), (2, 0, "C1", "Profile", "name", "x", None),
         (3, 0, "C1", "profile", "name", None, None), (4, 0, "C1", "profile", "name", "", None),
         (4, 0, "C1", "profile", "name", "", None)],
        PUT_SCHEMA,
    )
    assert rows(C.put_rejects(puts, FAMILIES).select("seq", "reason")) == [
        (1, "null_key"), (2, "unknown_family"), (3, "null_value")]
    assert rows(C.apply_puts(puts, FAMILIES)) == [("C1", "profile", "name", "")]


def test_delete_absent_cell_and_row_is_a_no_op(spark):
    deletes = spark.createDataFrame(
        [(90, 1, "R-11", "activity", "nickname"), (91, 1, "C999", "profile", "name"),
         (92, 1, "R-11", "ACTIVITY", "type")], DELETE_SCHEMA)
    assert C.apply_events(golden_puts(spark), deletes, FAMILIES).count() == 35


def test_row_disappears_then_returns(spark):
    puts = spark.createDataFrame(
        [(1, 0, "C9", "profile", "name", "A", None), (2, 0, "C9", "activity", "type", "VIEW", None),
         (5, 1, "C9", "profile", "city", "Rome", None)], PUT_SCHEMA)
    deletes = spark.createDataFrame(
        [(3, 0, "C9", "profile", "name"), (4, 0, "C9", "activity", "type")], DELETE_SCHEMA)
    assert C.state_as_of(puts, deletes, FAMILIES, 0).count() == 0
    assert rows(C.apply_events(puts, deletes, FAMILIES)) == [("C9", "profile", "city", "Rome")]
    # The older name never comes back.
    assert C.apply_events(puts, deletes, FAMILIES).filter("qualifier = 'name'").count() == 0


def test_byte_order_of_keys(spark):
    puts = spark.createDataFrame(
        [(1, 0, "C999", "profile", "name", "a", None), (2, 0, "C1000", "profile", "name", "b", None),
         (3, 0, "c1", "profile", "name", "c", None)], PUT_SCHEMA)
    ordered = C.apply_puts(puts, FAMILIES).orderBy("row_key", "family", "qualifier")
    assert [r["row_key"] for r in ordered.collect()] == ["C1000", "C999", "c1"]


def test_empty_inputs_keep_the_schema(spark):
    empty = spark.createDataFrame([], PUT_SCHEMA)
    cells = C.apply_events(empty, empty_deletes(spark), FAMILIES)
    assert cells.columns == ["row_key", "family", "qualifier", "value"] and cells.count() == 0
    table = C.family_rows(cells, FAMILIES)
    assert table.columns == ["row_key"] + FAMILIES and table.count() == 0


def test_purge_keeps_profile_cells(after):
    purged, removed = C.purge_family_before(after, "activity", "timestamp", "2026-08-20 10:00:00", FAMILIES)
    assert rows(removed.select("row_key").distinct()) == [("R-11",), ("R-17",)]
    assert removed.count() == 6
    kept = C.rows_to_cells(purged, FAMILIES)
    assert kept.count() == 32 - 6
    assert kept.filter("row_key = 'R-11' AND family = 'profile'").count() == 2


# ---------------------------------------------------------------- batch splits

event = st.tuples(
    st.sampled_from(["K1", "K2", "k1", "K1 "]),
    st.sampled_from(["profile", "activity", "Profile"]),
    st.sampled_from(["name", "type"]),
    st.one_of(st.none(), st.sampled_from(["", "A", "B"])),
    st.booleans(),
)


def model(events):
    """Apply events one by one in seq order with a dict (the plain definition)."""
    table = {}
    for seq, (key, family, qualifier, value, is_delete) in enumerate(events):
        cell = (key, family, qualifier)
        if family not in FAMILIES:
            continue
        if is_delete:
            table.pop(cell, None)
        elif value is not None:
            table[cell] = value
    return sorted((k + (v,)) for k, v in table.items())


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, max_size=25), st.integers(1, 4), st.integers(0, 10**6))
def test_batches_in_any_split_match_the_model(spark, events, n_batches, seed):
    rng = random.Random(seed)
    cuts = sorted(rng.sample(range(len(events) + 1), min(n_batches - 1, len(events) + 1)))
    batch_of = [sum(1 for c in cuts if i >= c) for i in range(len(events))]
    puts = [(i, batch_of[i], k, f, q, v, None) for i, (k, f, q, v, d) in enumerate(events) if not d]
    deletes = [(i, batch_of[i], k, f, q) for i, (k, f, q, v, d) in enumerate(events) if d]
    puts_df = spark.createDataFrame(puts, PUT_SCHEMA)
    deletes_df = spark.createDataFrame(deletes, DELETE_SCHEMA)
    expected = model(events)
    assert rows(C.apply_events(puts_df, deletes_df, FAMILIES)) == expected
    # Batch by batch, each merged into the previous state, with one batch replayed.
    state = None
    for b in sorted(set(batch_of)) + sorted(set(batch_of))[:1]:
        ev = C.cell_events(puts_df.filter(f"batch_id = {b}"), deletes_df.filter(f"batch_id = {b}"), FAMILIES)
        state = C.cell_state(ev) if state is None else C.merge_state(state, ev)
    if state is not None:
        assert rows(C.present_cells(state)) == expected


def test_batch_job_restarts_where_it_stopped(spark, scratch):
    from cellar.plans.cell_batches import STATE_DATABASE, last_applied_batch, quarantined_puts, run_cell_batches

    puts = spark.createDataFrame(
        [(1, 0, "K", "profile", "name", "A", None), (2, 0, None, "profile", "name", "x", None),
         (3, 1, "K", "profile", "name", "B", None), (5, 2, "K", "activity", "type", "VIEW", None),
         (6, 2, "K", "Profile", "name", "x", None)], PUT_SCHEMA)
    deletes = spark.createDataFrame([(4, 1, "K", "profile", "name")], DELETE_SCHEMA)
    first = run_cell_batches(spark, puts, deletes, FAMILIES, scratch, up_to=1)
    assert first.count() == 0 and last_applied_batch(spark, scratch) == 1
    # A new session knows none of the stored versions; dropping their catalog
    # entries (the files stay) makes this session look like one.
    dropped = 0
    for t in spark.catalog.listTables(STATE_DATABASE):
        if t.name.startswith("cell_state_"):
            spark.sql(f"DROP TABLE `{STATE_DATABASE}`.`{t.name}`")
            dropped += 1
    assert dropped > 0
    final = run_cell_batches(spark, puts, deletes, FAMILIES, scratch)
    assert rows(final) == [("K", "activity", "type", "VIEW")]
    assert last_applied_batch(spark, scratch) == 2
    again = run_cell_batches(spark, puts, deletes, FAMILIES, scratch)
    assert rows(again) == rows(final)
    assert rows(quarantined_puts(spark, scratch).select("seq", "reason")) == [
        (2, "null_key"), (6, "unknown_family")]


def test_batch_change_feed(spark):
    from cellar.operators.history import batch_cell_changes

    puts = golden_puts(spark).unionByName(spark.createDataFrame(
        [(60, 1, "R-11", "profile", "city", "Bergen", None), (61, 1, "R-12", "profile", "city", "Quito", None),
         (200, 2, "R-20", "activity", "type", "CLICK", None)], PUT_SCHEMA))
    feed = batch_cell_changes(puts, golden_deletes(spark), FAMILIES)
    by_batch = {b: sorted((r["row_key"], r["qualifier"], r["change"], r["old_value"], r["new_value"])
                          for r in feed.filter(f"batch_id = {b}").collect()) for b in (0, 1, 2)}
    assert len(by_batch[0]) == 35 and {c[2] for c in by_batch[0]} == {"added"}
    assert by_batch[1] == [
        ("R-11", "city", "changed", "Turin", "Bergen"),
        ("R-20", "product", "removed", "Teapot", None),
        ("R-20", "timestamp", "removed", "2026-08-22 12:00:45", None),
        ("R-20", "type", "removed", "RETURN", None),
    ]
    assert by_batch[2] == [("R-20", "type", "added", None, "CLICK")]


def test_any_number_of_families_can_be_declared(spark):
    names = [f"f{i:04d}" for i in range(1001)]
    defs = spark.createDataFrame([("t", n) for n in names] * 2 + [("other", "x")], "table_name STRING, family STRING")
    found = declared_families(defs, "t")
    assert found == names
    puts = spark.createDataFrame([(1, 0, "K", "f1000", "q", "v", None)], PUT_SCHEMA)
    assert rows(C.apply_puts(puts, found)) == [("K", "f1000", "q", "v")]
