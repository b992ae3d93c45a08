"""Streaming sources: landed Parquet files read with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.sources.tables import SCHEMAS


def landed_files(spark: SparkSession, path: str, table: str, max_files: int | None = 1,
                 max_bytes: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``path``, ``max_files`` per micro-batch.

    With ``max_bytes``, a micro-batch takes files up to that size together instead,
    however many they are.  With neither (``max_files=None``), it takes all files that
    wait.  Every micro-batch writes a new version of the stored table, so a backlog in
    pieces of a fixed size costs their number times the size of the table.

    Files are taken oldest first; the schema is the raw table's, never inferred.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    elif max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)
