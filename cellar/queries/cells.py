"""Queries on the column-family table ``customer_activity``.

Each function takes a session and the folder holding the raw tables and
returns a DataFrame; the ``*_SQL`` constants state the same results in
DuckDB SQL over the raw tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.cells import CELL_KEY
from cellar.operators import cells as C
from cellar.plans.catalog import create_family_table
from cellar.plans.cell_batches import run_cell_batches
from cellar.queries.common import (
    ACTIVITY_DB, ACTIVITY_TABLE, PRESENT_CELLS_SQL, VALID_PUTS_SQL, current_cells, current_rows, families, present_cells_sql,
)
from cellar.session import new_run_dir
from cellar.sources.tables import read_table

FAMILY_STATE_BATCH = 12
SINCE_BOUND = "2026-08-20 10:20:00"
PURGE_CUTOFF = "2026-06-01 00:00:00"


def cell_put(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid put applied to an empty table, the highest seq winning per cell.

    Invalid puts are quarantined with their reason in a new run folder.
    """
    puts = read_table(spark, folder, "cell_puts")
    fams = families(spark, folder)
    C.put_rejects(puts, fams).write.parquet(f"{new_run_dir(spark, 'cell_put')}/rejects")
    return C.apply_puts(puts, fams)


CELL_PUT_SQL = f"""
SELECT row_key, family, qualifier, value FROM ({VALID_PUTS_SQL})
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) = 1
"""


def cell_put_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Puts that cannot be applied, with the first failing rule as reason."""
    return C.put_rejects(read_table(spark, folder, "cell_puts"), families(spark, folder))


CELL_PUT_REJECTS_SQL = """
SELECT DISTINCT seq, batch_id, row_key, family, qualifier,
  CASE WHEN row_key IS NULL THEN 'null_key'
       WHEN family NOT IN (SELECT family FROM family_defs WHERE table_name = 'customer_activity')
         THEN 'unknown_family'
       ELSE 'null_value' END AS reason
FROM cell_puts
WHERE row_key IS NULL OR value IS NULL
   OR family NOT IN (SELECT family FROM family_defs WHERE table_name = 'customer_activity')
"""


def cell_delete(spark: SparkSession, folder: str) -> DataFrame:
    """All puts applied, then every cell a delete names removed."""
    return C.apply_puts_then_deletes(
        read_table(spark, folder, "cell_puts"), read_table(spark, folder, "cell_deletes"),
        families(spark, folder),
    )


CELL_DELETE_SQL = f"""
SELECT p.* FROM ({CELL_PUT_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM cell_deletes d
                  WHERE d.row_key = p.row_key AND d.family = p.family AND d.qualifier = p.qualifier)
"""


def cell_batches_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply puts and deletes batch by batch into a fresh versioned table."""
    out = new_run_dir(spark, "cell_batches_apply")
    return run_cell_batches(
        spark, read_table(spark, folder, "cell_puts"), read_table(spark, folder, "cell_deletes"),
        families(spark, folder), out,
    )


CELL_BATCHES_APPLY_SQL = PRESENT_CELLS_SQL


def family_table_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Store the latest state without deleted cells as ``customer_activity``; count cells kept and dropped."""
    out, fams = new_run_dir(spark, "family_table_compact"), families(spark, folder)
    deletes = read_table(spark, folder, "cell_deletes")
    cells = run_cell_batches(spark, read_table(spark, folder, "cell_puts"), deletes, fams, out)
    table = create_family_table(spark, ACTIVITY_DB, ACTIVITY_TABLE, C.family_rows(cells, fams), out)
    kept = C.rows_to_cells(table, fams)
    # A cell that a delete names and that is not there was decided by a delete.
    dropped = deletes.select(*CELL_KEY).distinct().join(kept, CELL_KEY, "left_anti")
    marked = kept.select(F.lit(True).alias("is_kept")).unionByName(dropped.select(F.lit(False).alias("is_kept")))
    return marked.agg(F.count_if("is_kept").alias("cells_kept"), F.count_if(~F.col("is_kept")).alias("cells_dropped"))


FAMILY_TABLE_COMPACT_SQL = f"""
WITH kept AS ({PRESENT_CELLS_SQL})
SELECT (SELECT count(*) FROM kept)::BIGINT AS cells_kept,
       (SELECT count(*) FROM (SELECT DISTINCT row_key, family, qualifier FROM cell_deletes
                              EXCEPT SELECT row_key, family, qualifier FROM kept))::BIGINT AS cells_dropped
"""


def family_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every present cell of the current table."""
    return current_cells(spark, folder)


FAMILY_SCAN_SQL = PRESENT_CELLS_SQL


def family_scan_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Every present cell in row key, family, qualifier byte order."""
    return current_cells(spark, folder).orderBy(*CELL_KEY)


FAMILY_SCAN_ORDERED_SQL = PRESENT_CELLS_SQL + " ORDER BY row_key, family, qualifier"


def _delete_keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_deletes").select("row_key")


def _rows_for_keys(spark: SparkSession, folder: str, keys: DataFrame, fams: list[str]) -> DataFrame:
    """Family rows of just the requested keys.

    Both logs are semi-joined with the keys before the state is built, so
    the work grows with the rows asked for, not with the whole table; Spark
    broadcasts the key set or shuffles it according to its measured size.
    The keys are not de-duplicated and the matches are dealt out by cell, so
    that Spark can split the join of a row key with very many writes.
    """
    puts = read_table(spark, folder, "cell_puts").join(keys, "row_key", "left_semi").repartition(*CELL_KEY)
    deletes = read_table(spark, folder, "cell_deletes").join(keys, "row_key", "left_semi").repartition(*CELL_KEY)
    return C.family_rows(C.apply_events(puts, deletes, fams), fams)


def _get(spark: SparkSession, folder: str, only: list[str] | None = None) -> DataFrame:
    fams = families(spark, folder)
    keys = _delete_keys(spark, folder)
    return C.get_rows(_rows_for_keys(spark, folder, keys, fams), keys, fams, only)


def row_get(spark: SparkSession, folder: str) -> DataFrame:
    """Whole rows for the batch of keys named by the deletes."""
    return _get(spark, folder)


def row_get_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Only the profile family of the requested rows."""
    return _get(spark, folder, ["profile"])


def row_get_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Only the activity family of the requested rows."""
    return _get(spark, folder, ["activity"])


ROW_GET_SQL = f"""
SELECT * FROM ({PRESENT_CELLS_SQL}) WHERE row_key IN (SELECT row_key FROM cell_deletes)
"""
ROW_GET_PROFILE_SQL = ROW_GET_SQL + " AND family = 'profile'"
ROW_GET_ACTIVITY_SQL = ROW_GET_SQL + " AND family = 'activity'"


def family_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The table as it stood after batch 12."""
    return C.state_as_of(
        read_table(spark, folder, "cell_puts"), read_table(spark, folder, "cell_deletes"),
        families(spark, folder), FAMILY_STATE_BATCH,
    )


FAMILY_STATE_AS_OF_SQL = present_cells_sql(
    f"(SELECT * FROM cell_puts WHERE batch_id <= {FAMILY_STATE_BATCH})",
    f"(SELECT * FROM cell_deletes WHERE batch_id <= {FAMILY_STATE_BATCH})",
)


def _filtered(spark: SparkSession, folder: str, qualifier: str, op: str, value: str) -> DataFrame:
    fams = families(spark, folder)
    rows = C.filter_rows_by_cell(current_rows(spark, folder, fams), "activity", qualifier, op, value)
    return C.rows_to_cells(rows, fams)


def value_filter_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Whole rows whose activity:type is PURCHASE or absent."""
    return _filtered(spark, folder, "type", "=", "PURCHASE")


def value_filter_view(spark: SparkSession, folder: str) -> DataFrame:
    """Whole rows whose activity:type is VIEW or absent."""
    return _filtered(spark, folder, "type", "=", "VIEW")


def value_filter_since(spark: SparkSession, folder: str) -> DataFrame:
    """Whole rows whose activity:timestamp is at or after the bound, or absent."""
    return _filtered(spark, folder, "timestamp", ">=", SINCE_BOUND)


def _value_filter_sql(qualifier: str, predicate: str) -> str:
    return f"""
WITH cells AS ({PRESENT_CELLS_SQL})
SELECT * FROM cells c
WHERE NOT EXISTS (SELECT 1 FROM cells t WHERE t.row_key = c.row_key AND t.family = 'activity'
                  AND t.qualifier = '{qualifier}' AND NOT ({predicate}))
"""


VALUE_FILTER_PURCHASE_SQL = _value_filter_sql("type", "t.value = 'PURCHASE'")
VALUE_FILTER_VIEW_SQL = _value_filter_sql("type", "t.value = 'VIEW'")
VALUE_FILTER_SINCE_SQL = _value_filter_sql("timestamp", f"t.value >= '{SINCE_BOUND}'")


def customers_without_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with profile cells but no activity cell."""
    return C.rows_without_family(current_rows(spark, folder), "profile", "activity", ["name", "city"])


CUSTOMERS_WITHOUT_ACTIVITY_SQL = f"""
SELECT row_key AS customer_id,
       max(value) FILTER (WHERE family = 'profile' AND qualifier = 'name') AS name,
       max(value) FILTER (WHERE family = 'profile' AND qualifier = 'city') AS city
FROM ({PRESENT_CELLS_SQL}) GROUP BY row_key
HAVING count(*) FILTER (WHERE family = 'profile') > 0 AND count(*) FILTER (WHERE family = 'activity') = 0
"""


def family_qualifier_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Which qualifiers each family holds, in how many rows, with how many values."""
    return C.qualifier_stats(current_cells(spark, folder))


FAMILY_QUALIFIER_STATS_SQL = f"""
SELECT family, qualifier, count(*)::BIGINT AS row_count, count(DISTINCT value)::BIGINT AS distinct_values
FROM ({PRESENT_CELLS_SQL}) GROUP BY family, qualifier
"""


def obsolete_activity_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the activity cells of rows last active before the cutoff.

    Writes the purged table to a new folder and returns the removed cells.
    """
    fams = families(spark, folder)
    rows = current_rows(spark, folder, fams).checkpoint()
    purged, removed = C.purge_family_before(rows, "activity", "timestamp", PURGE_CUTOFF, fams)
    out = new_run_dir(spark, "obsolete_activity_purge")
    purged.write.parquet(f"{out}/table")
    removed.write.parquet(f"{out}/removed")
    return spark.read.parquet(f"{out}/removed")


OBSOLETE_ACTIVITY_PURGE_SQL = f"""
WITH cells AS ({PRESENT_CELLS_SQL})
SELECT * FROM cells c WHERE family = 'activity' AND row_key IN (
  SELECT row_key FROM cells WHERE family = 'activity' AND qualifier = 'timestamp'
    AND value < '{PURGE_CUTOFF}')
"""
