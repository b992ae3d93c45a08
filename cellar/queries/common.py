"""Shared loading steps for the store's queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.functions.cells import declared_families
from cellar.operators.cells import apply_events, family_rows
from cellar.operators.views import map_columns, view_mapping
from cellar.sources.tables import read_table

ACTIVITY_TABLE = "customer_activity"
ACTIVITY_VIEW = "customer_activity_hive"
ACTIVITY_DB = "customer_db"


def families(spark: SparkSession, folder: str) -> list[str]:
    return declared_families(read_table(spark, folder, "family_defs"), ACTIVITY_TABLE)


def current_cells(spark: SparkSession, folder: str, fams: list[str] | None = None) -> DataFrame:
    """Present cells of ``customer_activity`` after every put and delete.

    ``fams``, when the caller already read them, saves reading the families again.
    """
    fams = families(spark, folder) if fams is None else fams
    return apply_events(
        read_table(spark, folder, "cell_puts"), read_table(spark, folder, "cell_deletes"), fams
    )


def current_rows(spark: SparkSession, folder: str, fams: list[str] | None = None) -> DataFrame:
    """``customer_activity`` as family rows (one map per family)."""
    fams = families(spark, folder) if fams is None else fams
    return family_rows(current_cells(spark, folder, fams), fams)


def mapping(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    return view_mapping(read_table(spark, folder, "column_mappings"), ACTIVITY_VIEW)


def activity_view(spark: SparkSession, folder: str) -> DataFrame:
    """The six-column activity view over the current family rows."""
    fams = families(spark, folder)
    return map_columns(current_rows(spark, folder, fams), mapping(spark, folder), fams)


# Reference SQL shared by the queries (DuckDB dialect, tables as views by name).


def valid_puts_sql(puts: str = "cell_puts") -> str:
    """Valid puts of ``puts`` (a table name or a parenthesised subquery)."""
    return f"""
SELECT * FROM {puts} AS p
WHERE row_key IS NOT NULL AND value IS NOT NULL
  AND family IN (SELECT family FROM family_defs WHERE table_name = 'customer_activity')
"""


def present_cells_sql(puts: str = "cell_puts", deletes: str = "cell_deletes") -> str:
    """Present cells after every valid put and delete, the highest seq deciding."""
    return f"""
SELECT row_key, family, qualifier, value FROM (
  SELECT row_key, family, qualifier, value, present,
         row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) AS rn
  FROM (
    SELECT row_key, family, qualifier, seq, TRUE AS present, value FROM ({valid_puts_sql(puts)})
    UNION ALL
    SELECT row_key, family, qualifier, seq, FALSE AS present, NULL AS value FROM {deletes} AS d
  )
) WHERE rn = 1 AND present
"""


VALID_PUTS_SQL = valid_puts_sql()

UNIQUE_VALID_PUTS_SQL = f"""
SELECT * FROM ({VALID_PUTS_SQL}) QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
"""

PRESENT_CELLS_SQL = present_cells_sql()

ACTIVITY_VIEW_SQL = f"""
SELECT row_key AS customer_id,
       max(value) FILTER (WHERE family = 'profile' AND qualifier = 'name') AS name,
       max(value) FILTER (WHERE family = 'profile' AND qualifier = 'city') AS city,
       max(value) FILTER (WHERE family = 'activity' AND qualifier = 'product') AS product,
       max(value) FILTER (WHERE family = 'activity' AND qualifier = 'type') AS activity_type,
       max(value) FILTER (WHERE family = 'activity' AND qualifier = 'timestamp') AS activity_timestamp
FROM ({PRESENT_CELLS_SQL})
GROUP BY row_key
"""
