"""Queries on the relational view ``customer_activity_hive`` and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.cells import readable_type
from cellar.operators import views as V
from cellar.plans.catalog import create_family_table, register_view, table_families, use_database
from cellar.plans.reports_job import grouped_long_form, run_reports
from cellar.queries.common import (
    ACTIVITY_DB, ACTIVITY_TABLE, ACTIVITY_VIEW, ACTIVITY_VIEW_SQL, PRESENT_CELLS_SQL, activity_view,
    current_rows, families, mapping,
)
from cellar.session import checkpoint_root, new_run_dir
from cellar.sources.tables import read_table

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20260301


def family_table_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create ``customer_db.customer_activity`` with its families and store its rows."""
    root = new_run_dir(spark, "family_table_create")
    fams = families(spark, folder)
    table = create_family_table(spark, ACTIVITY_DB, ACTIVITY_TABLE, current_rows(spark, folder, fams), root)
    return table.select("row_key", *_declared_order(fams))


# The families of customer_activity in the order the table declares them.
FAMILY_ORDER = ["profile", "activity"]


def _declared_order(fams: list[str]) -> list[str]:
    return [f for f in FAMILY_ORDER if f in fams] + [f for f in fams if f not in FAMILY_ORDER]


FAMILY_TABLE_CREATE_SQL = f"""
SELECT row_key,
       coalesce(map_from_entries(list({{'key': qualifier, 'value': value}}) FILTER (WHERE family = 'profile')),
                MAP {{}}::MAP(VARCHAR, VARCHAR)) AS profile,
       coalesce(map_from_entries(list({{'key': qualifier, 'value': value}}) FILTER (WHERE family = 'activity')),
                MAP {{}}::MAP(VARCHAR, VARCHAR)) AS activity
FROM ({PRESENT_CELLS_SQL}) GROUP BY row_key
"""


def family_table_describe(spark: SparkSession, folder: str) -> DataFrame:
    """The families of the table ``customer_activity``, read from the catalog.

    Where the catalog has no such table, or one with other families than ``folder``
    declares, the declared table is defined without rows under a name of its own and
    described instead.  A stored table is never touched.
    """
    fams = families(spark, folder)
    if spark.catalog.tableExists(f"{ACTIVITY_DB}.{ACTIVITY_TABLE}"):
        found = table_families(spark, ACTIVITY_DB, ACTIVITY_TABLE)
        if sorted(r["family"] for r in found.collect()) == fams:
            return found
    columns = ", ".join(["row_key STRING", *[f"`{f}` MAP<STRING, STRING>" for f in fams]])
    declared = f"{ACTIVITY_TABLE}_declared"
    create_family_table(spark, ACTIVITY_DB, declared, spark.createDataFrame([], columns), new_run_dir(spark, "family_table_describe"))
    return table_families(spark, ACTIVITY_DB, declared).withColumn("table_name", F.lit(ACTIVITY_TABLE))


FAMILY_TABLE_DESCRIBE_SQL = """
SELECT table_name, family FROM family_defs WHERE table_name = 'customer_activity'
"""


def mapped_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``customer_db.customer_activity_hive`` over the stored table and read it."""
    root = new_run_dir(spark, "mapped_view")
    use_database(spark, ACTIVITY_DB, f"{checkpoint_root(spark)}/cellar/{ACTIVITY_DB}.db")
    fams = families(spark, folder)
    create_family_table(spark, ACTIVITY_DB, ACTIVITY_TABLE, current_rows(spark, folder, fams), root)
    return register_view(spark, ACTIVITY_DB, ACTIVITY_VIEW, ACTIVITY_TABLE, mapping(spark, folder), fams)


MAPPED_VIEW_SQL = ACTIVITY_VIEW_SQL


def activity_all(spark: SparkSession, folder: str) -> DataFrame:
    """All six columns of every customer in the view."""
    return activity_view(spark, folder)


ACTIVITY_ALL_SQL = ACTIVITY_VIEW_SQL


def activity_product_type(spark: SparkSession, folder: str) -> DataFrame:
    """Product and activity type of every view row, duplicates kept."""
    return V.product_activity(activity_view(spark, folder))


ACTIVITY_PRODUCT_TYPE_SQL = f"SELECT product, activity_type FROM ({ACTIVITY_VIEW_SQL})"


def activity_purchasers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose current activity is exactly PURCHASE."""
    return V.purchasers(activity_view(spark, folder))


ACTIVITY_PURCHASERS_SQL = f"""
SELECT customer_id, name, city, product FROM ({ACTIVITY_VIEW_SQL}) WHERE activity_type = 'PURCHASE'
"""


def activity_count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """View rows per exact activity type (NULL is one group)."""
    return V.count_by(activity_view(spark, folder), "activity_type")


ACTIVITY_COUNT_BY_TYPE_SQL = f"""
SELECT activity_type, count(*)::BIGINT AS activity_count FROM ({ACTIVITY_VIEW_SQL}) GROUP BY activity_type
"""


def activity_count_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """View rows per exact city, customers without activity included."""
    return V.count_by(activity_view(spark, folder), "city")


ACTIVITY_COUNT_BY_CITY_SQL = f"""
SELECT city, count(*)::BIGINT AS activity_count FROM ({ACTIVITY_VIEW_SQL}) GROUP BY city
"""


def activity_count_by_city_type(spark: SparkSession, folder: str) -> DataFrame:
    """View rows per (city, activity type) pair."""
    return V.count_by(activity_view(spark, folder), "city", "activity_type")


ACTIVITY_COUNT_BY_CITY_TYPE_SQL = f"""
SELECT city, activity_type, count(*)::BIGINT AS activity_count
FROM ({ACTIVITY_VIEW_SQL}) GROUP BY city, activity_type
"""


def purchases_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Purchasing customers per city."""
    return V.purchases_by_city(activity_view(spark, folder))


PURCHASES_BY_CITY_SQL = f"""
SELECT city, count(*)::BIGINT AS purchasers FROM ({ACTIVITY_VIEW_SQL})
WHERE activity_type = 'PURCHASE' GROUP BY city
"""


def top_purchased_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often in current purchases."""
    return V.top_purchased_products(activity_view(spark, folder), 10)


TOP_PURCHASED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchasers DESC, product) AS INTEGER) AS rank, product, purchasers
FROM (SELECT product, count(*)::BIGINT AS purchasers FROM ({ACTIVITY_VIEW_SQL})
      WHERE activity_type = 'PURCHASE' AND product IS NOT NULL GROUP BY product)
ORDER BY purchasers DESC, product LIMIT 10
"""


def activity_count_by_readable_type(spark: SparkSession, folder: str) -> DataFrame:
    """View rows per activity type trimmed and upper-cased; unknown types form the group OTHER.

    Rows without an activity type form the NULL group, as in the exact count.
    """
    view = activity_view(spark, folder)
    canon = F.when(F.col("activity_type").isNotNull(),
                   F.coalesce(readable_type(F.col("activity_type")), F.lit("OTHER")))
    return V.count_by(view.select(canon.alias("activity_type")), "activity_type")


ACTIVITY_COUNT_BY_READABLE_TYPE_SQL = f"""
SELECT CASE WHEN activity_type IS NULL THEN NULL
            WHEN upper(trim(activity_type)) IN ('VIEW', 'CLICK', 'PURCHASE', 'ADD_TO_CART', 'RETURN')
              THEN upper(trim(activity_type))
            ELSE 'OTHER' END AS activity_type,
       count(*)::BIGINT AS activity_count
FROM ({ACTIVITY_VIEW_SQL}) GROUP BY 1
"""


def activity_view_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of the view rows."""
    return V.seeded_sample(activity_view(spark, folder), "customer_id", SAMPLE_FRACTION, SAMPLE_SEED)


def activity_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Register the view, run the analytics script in one job and return its grouped reports."""
    mapped_view(spark, folder)
    out = new_run_dir(spark, "activity_reports_job")
    return grouped_long_form(run_reports(spark, ACTIVITY_DB, ACTIVITY_VIEW, out))


ACTIVITY_REPORTS_JOB_SQL = f"""
SELECT 'by_type' AS report, activity_type AS group_value, count(*)::BIGINT AS activity_count
FROM ({ACTIVITY_VIEW_SQL}) GROUP BY activity_type
UNION ALL
SELECT 'by_city', city, count(*)::BIGINT FROM ({ACTIVITY_VIEW_SQL}) GROUP BY city
"""
