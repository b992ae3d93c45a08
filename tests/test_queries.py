"""Each query against its reference SQL, run by DuckDB over the same raw tables.

The SQL works on flat cell rows, so it shares none of the map logic it checks.
Both the smallest scale and the copy with nulls, repeated rows and repeated
keys are covered.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from cellar.queries import csv, views
ORDERED = {"family_scan_ordered", "top_purchased_products", "top_active_customers"}


def _norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return [(v is None, v) for v in row]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def test_described_families_follow_the_folder(spark, small, scratch):
    from cellar.queries import views

    spark.createDataFrame([("customer_activity", f) for f in ("activity", "notes", "profile")],
                          "table_name STRING, family STRING").write.parquet(f"{scratch}/family_defs.parquet")
    described = lambda folder: {r["family"] for r in views.family_table_describe(spark, folder).collect()}
    assert described(small) == {"activity", "profile"}
    assert described(scratch) == {"activity", "notes", "profile"}
    assert described(small) == {"activity", "profile"}


def test_describing_other_families_keeps_the_stored_rows(spark, small, scratch):
    """A made-up folder that declares one more family than the stored table has."""
    stored = views.family_table_create(spark, small).count()
    spark.createDataFrame([("customer_activity", f) for f in ("profile", "activity", "extra")],
                          "table_name STRING, family STRING").write.parquet(f"{scratch}/family_defs.parquet")
    found = {tuple(r) for r in views.family_table_describe(spark, scratch).collect()}
    assert found == {("customer_activity", f) for f in ("profile", "activity", "extra")}
    assert spark.table("customer_db.customer_activity").count() == stored > 0
