"""Estimates over the recorded writes of ``customer_activity``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import sketches as K
from cellar.queries.common import families
from cellar.sources.tables import read_table

# A product is reported once it holds this share of all recorded product writes.
PRODUCT_SUPPORT = 0.01


def approx_customers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers that were ever recorded in each city."""
    return K.customers_per_value(
        read_table(spark, folder, "cell_puts"), families(spark, folder), "profile", "city", "city"
    ).filter("city IS NOT NULL")


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least one percent of the recorded product writes, with counts."""
    return K.frequent_values(
        read_table(spark, folder, "cell_puts"), families(spark, folder), "activity", "product",
        "product", PRODUCT_SUPPORT,
    )


def approx_activity_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Device-time quantiles of all distinct valid writes."""
    return K.time_quantiles(read_table(spark, folder, "cell_puts"), families(spark, folder))
