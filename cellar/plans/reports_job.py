"""The activity analytics script: five reports over the relational view, one job.

The script is plain Spark SQL against ``<database>.<view>``; the job runs
every statement and writes each result to its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.plans.catalog import use_database

# The five reports, in script order: name -> SQL over the view (``{view}``).
REPORT_SCRIPT = {
    "all_activity": "SELECT * FROM {view}",
    "count_by_type": (
        "SELECT activity_type, COUNT(*) AS activity_count FROM {view} GROUP BY activity_type"
    ),
    "count_by_city": "SELECT city, COUNT(*) AS activity_count FROM {view} GROUP BY city",
    "product_type": "SELECT product, activity_type FROM {view}",
    "purchasers": (
        "SELECT customer_id, name, city, product FROM {view} WHERE activity_type = 'PURCHASE'"
    ),
}


def run_reports(spark: SparkSession, database: str, view: str, out_dir: str) -> dict[str, DataFrame]:
    """Run the whole script in ``database`` and write every result; returns them read back."""
    use_database(spark, database)
    results = {}
    for name, sql in REPORT_SCRIPT.items():
        path = f"{out_dir}/{name}"
        spark.sql(sql.format(view=f"`{view}`")).write.parquet(path)
        results[name] = spark.read.parquet(path)
    return results


def grouped_long_form(results: dict[str, DataFrame]) -> DataFrame:
    """The two grouped reports as ``report, group_value, activity_count``."""
    by_type = results["count_by_type"].select(
        F.lit("by_type").alias("report"), F.col("activity_type").alias("group_value"),
        F.col("activity_count").cast("long").alias("activity_count"),
    )
    by_city = results["count_by_city"].select(
        F.lit("by_city").alias("report"), F.col("city").alias("group_value"),
        F.col("activity_count").cast("long").alias("activity_count"),
    )
    return by_type.unionByName(by_city)
