"""Readers for the store's raw tables, each with its fixed schema.

Every table lives as ``<folder>/<name>.parquet``.  Reading with an explicit
schema keeps a job independent of whatever a writer inferred, and lets the
scan prune columns and push filters down to the Parquet footer statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the raw inputs, as DDL.
SCHEMAS = {
    "user_base": "id BIGINT, name STRING, age INT",
    "user_changes": "seq BIGINT, op STRING, id BIGINT, name STRING, age INT",
    "user_requests": "seq BIGINT, received_at TIMESTAMP_NTZ, method STRING, path STRING, body STRING",
    "activity_files": "file_name STRING, line_no BIGINT, line STRING",
    "cell_puts": (
        "seq BIGINT, batch_id BIGINT, row_key STRING, family STRING, qualifier STRING, "
        "value STRING, client_ts TIMESTAMP_NTZ"
    ),
    "cell_deletes": "seq BIGINT, batch_id BIGINT, row_key STRING, family STRING, qualifier STRING",
    "family_defs": "table_name STRING, family STRING",
    "column_mappings": (
        "view_name STRING, col_pos INT, column_name STRING, cell_ref STRING, source_table STRING"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table of the store from ``folder`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Store:
    """The raw tables of one store folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
