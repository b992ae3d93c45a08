"""Queries on how customers stay, return and come to purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import journeys as J
from cellar.operators.history import activity_history, daily_type_counts
from cellar.operators.rates import rate_changes
from cellar.queries.common import families
from cellar.queries.history import ACTIVITY_EVENTS_SQL
from cellar.session import new_run_dir
from cellar.sources.tables import read_table


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers stay active in the months after their first activity."""
    return J.retention(read_table(spark, folder, "cell_puts"), families(spark, folder))


CUSTOMER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT row_key, date_trunc('month', client_ts)::DATE AS month
  FROM ({ACTIVITY_EVENTS_SQL}) WHERE client_ts IS NOT NULL
), cohorts AS (SELECT row_key, min(month) AS cohort_month FROM active GROUP BY row_key),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_later, cohort_size, count(*) AS active_customers
FROM active JOIN cohorts USING (row_key) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
"""


def customers_by_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of any period of days, estimated from one stored summary per day."""
    path = f"{new_run_dir(spark, 'customers_by_any_period')}/daily"
    J.daily_customer_sketches(read_table(spark, folder, "cell_puts"), families(spark, folder)).write.parquet(path)
    return J.customers_in_periods(spark.read.schema("activity_date date, customers binary").parquet(path))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """How much each kind of activity contributes to purchases."""
    return J.purchase_attribution(read_table(spark, folder, "cell_puts"), families(spark, folder))


def purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Products that customers commonly purchase one after another."""
    return J.purchase_paths(activity_history(
        read_table(spark, folder, "cell_puts"), read_table(spark, folder, "cell_deletes"), families(spark, folder)))


def activity_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of constant daily rate per activity type; a new one begins where the rate changed lastingly."""
    return rate_changes(daily_type_counts(read_table(spark, folder, "cell_puts"), families(spark, folder)))


CUSTOMER_SESSIONS_SQL = f"""
WITH gaps AS (
  SELECT row_key, client_ts, value,
         coalesce(client_ts - lag(client_ts) OVER w > INTERVAL 30 MINUTE, TRUE)::INT AS begins, seq
  FROM ({ACTIVITY_EVENTS_SQL}) WHERE client_ts IS NOT NULL WINDOW w AS (PARTITION BY row_key ORDER BY client_ts, seq)
), numbered AS (SELECT *, sum(begins) OVER (PARTITION BY row_key ORDER BY client_ts, seq) AS session FROM gaps)
SELECT row_key AS customer_id, min(client_ts) AS session_start, max(client_ts) AS session_end,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE value = 'PURCHASE')::BIGINT AS purchases
FROM numbered GROUP BY row_key, session
"""
