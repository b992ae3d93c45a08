"""Estimates against exact answers computed with pandas from the same tables."""

from __future__ import annotations

import pandas as pd
import pytest

from cellar.queries import estimates as E

FAMILIES = {"profile", "activity"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = f"{data_root}/{request.param}"
    puts = pd.read_parquet(f"{folder}/cell_puts.parquet")
    valid = puts[puts.row_key.notna() & puts.value.notna() & puts.family.isin(FAMILIES)]
    return folder, valid


def test_customers_per_city(spark, case):
    folder, valid = case
    city = valid[(valid.family == "profile") & (valid.qualifier == "city")]
    exact = city.groupby("value").row_key.nunique()
    got = {r["city"]: r["customers"] for r in E.approx_customers_per_city(spark, folder).collect()}
    assert set(got) == set(exact.index)
    for name, true in exact.items():
        assert abs(got[name] - true) <= (2 if true < 40 else 0.05 * true), name


def test_top_products(spark, case):
    folder, valid = case
    product = valid[(valid.family == "activity") & (valid.qualifier == "product")].drop_duplicates("seq")
    n = len(product)
    exact = product.groupby("value").size()
    got = {r["product"]: r["events_estimate"] for r in E.approx_top_products(spark, folder).collect()}
    assert set(exact[exact >= 0.01 * n].index) <= set(got)
    assert not set(got) & set(exact[exact < 0.005 * n].index)
    for name, estimate in got.items():
        assert abs(estimate - exact[name]) <= 0.0025 * n


def test_time_quantiles(spark, case):
    folder, valid = case
    times = valid.drop_duplicates("seq").client_ts.dropna().sort_values().reset_index(drop=True)
    got = E.approx_activity_time_quantiles(spark, folder).collect()
    assert [r["q"] for r in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    values = set(times)
    for r in got:
        ts = pd.Timestamp(r["client_ts"])
        assert ts in values
        rank = (times <= ts).sum() / len(times)
        assert abs(rank - r["q"]) <= 0.01, r


def test_view_sample_is_reproducible_and_sized(spark, data_root):
    import math

    from cellar.queries import views

    folder = f"{data_root}/sf0.1"
    view = {tuple(r) for r in views.activity_all(spark, folder).collect()}
    first = [tuple(r) for r in views.activity_view_sample(spark, folder).collect()]
    second = [tuple(r) for r in views.activity_view_sample(spark, folder).collect()]
    assert sorted(first, key=str) == sorted(second, key=str)
    assert set(first) <= view and len(set(first)) == len(first)
    n, p = len(view), views.SAMPLE_FRACTION
    assert abs(len(first) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
