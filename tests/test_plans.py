"""Physical plans: filters reach the scans, unused families are pruned, no Python runs per row."""

from __future__ import annotations

import pytest

from cellar.operators import cells as C
from cellar.plans.catalog import create_family_table
from cellar.queries import cells, history, users, views

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_bound_is_pushed_into_both_scans(spark, small):
    text = plan(cells.family_state_as_of(spark, small))
    assert text.count("LessThanOrEqual(batch_id,12)") == 2


def test_family_read_prunes_the_other_family(spark, small, scratch):
    fams = ["activity", "profile"]
    rows = C.family_rows(C.apply_events(
        spark.read.parquet(f"{small}/cell_puts.parquet"),
        spark.read.parquet(f"{small}/cell_deletes.parquet"), fams), fams)
    stored = create_family_table(spark, "plan_test_db", "t", rows, scratch, buckets=4)
    keys = spark.createDataFrame([("C000007",)], "row_key STRING")
    text = plan(C.get_rows(stored, keys, fams, ["profile"]))
    assert "ReadSchema: struct<row_key:string,profile:map<string,string>>" in text


def test_key_filter_is_pushed_to_the_stored_table(spark, small, scratch):
    fams = ["activity", "profile"]
    rows = C.family_rows(C.apply_events(
        spark.read.parquet(f"{small}/cell_puts.parquet"),
        spark.read.parquet(f"{small}/cell_deletes.parquet"), fams), fams)
    stored = create_family_table(spark, "plan_test_db", "t2", rows, scratch, buckets=4)
    text = plan(stored.filter("row_key = 'C000007'"))
    assert "EqualTo(row_key,C000007)" in text


@pytest.mark.parametrize("query", [
    cells.cell_put, cells.cell_batches_apply, cells.value_filter_since, views.mapped_view,
    views.activity_count_by_city, users.users_validate, users.users_change_outcomes,
    history.city_moves, history.delete_effects,
])
def test_no_python_in_the_plan(spark, small, query):
    text = plan(query(spark, small))
    assert not any(node in text for node in PYTHON_NODES)


def test_batch_merge_shuffles_only_the_batch(spark, small, scratch):
    from cellar.plans.cell_batches import STATE_DATABASE, merge_into_state, run_cell_batches

    fams = ["activity", "profile"]
    puts = spark.read.parquet(f"{small}/cell_puts.parquet")
    deletes = spark.read.parquet(f"{small}/cell_deletes.parquet")
    run_cell_batches(spark, puts, deletes, fams, scratch, up_to=1)
    stored = [t for t in spark.catalog.listTables(STATE_DATABASE) if t.name.startswith("cell_state_")][-1]
    previous = spark.table(f"`{stored.database}`.`{stored.name}`")
    events = C.cell_events(puts.filter("batch_id = 2"), deletes.filter("batch_id = 2"), fams)
    text = plan(merge_into_state(previous, events))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1
    assert "Bucketed: true" in text


def test_cell_state_is_reduced_before_the_shuffle(spark, small):
    text = plan(cells.cell_put(spark, small))
    lines = text.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("partial_max" in line for line in lines[exchange:])
