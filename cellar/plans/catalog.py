"""Catalog steps: databases, the stored family table and its relational view.

The family table is written once, bucketed and sorted by row key, to a new
folder and registered as an external table; the view is a catalog view over
it, so it copies no data.  Re-running repoints the table at the new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellar.operators.views import mapping_select_sql


def use_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if absent and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    spark.catalog.setCurrentDatabase(name)


def create_family_table(spark: SparkSession, database: str, name: str, rows: DataFrame,
                        root: str, buckets: int | None = None) -> DataFrame:
    """Store family rows as ``database.name``, one map column per family.

    Rows are bucketed and sorted by ``row_key`` so key reads touch one bucket
    and joins on the key can skip the shuffle on this side.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root.rstrip('/')}/{database}.db'")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    (
        rows.repartition(n, "row_key")
        .write.format("parquet")
        .bucketBy(n, "row_key")
        .sortBy("row_key")
        .option("path", path)
        .saveAsTable(f"`{database}`.`{name}`")
    )
    return spark.table(f"`{database}`.`{name}`")


def save_table(spark: SparkSession, database: str, name: str, rows: DataFrame, root: str) -> DataFrame:
    """Store ``rows`` as ``database.name`` in a new folder under ``root``; the name then points there."""
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:8]}"
    rows.write.parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root.rstrip('/')}/{database}.db'")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    return spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=rows.schema)


def table_families(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Families of a stored family table: its map-typed columns."""
    schema = spark.table(f"`{database}`.`{name}`").schema
    fams = [f.name for f in schema.fields if isinstance(f.dataType, T.MapType)]
    return spark.createDataFrame([(name, f) for f in fams], "table_name STRING, family STRING")


def register_view(spark: SparkSession, database: str, view: str, table: str,
                  mapping: list[tuple[str, str]], families: list[str]) -> DataFrame:
    """Define ``database.view`` over ``database.table`` through a column mapping."""
    select = mapping_select_sql(mapping, families)
    spark.sql(
        f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS "
        f"SELECT {select} FROM `{database}`.`{table}`"
    )
    return spark.table(f"`{database}`.`{view}`")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    return spark.sql(f"SHOW TABLES IN `{database}`")
