"""Load activity exports into an empty ``customer_activity`` table and expose the view.

Records become cell puts ordered by ``(file_name, line_no)``; per cell the
latest record wins.  The job quarantines rejected lines with their reason,
writes the family table and registers the relational view over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.cells import CELL_KEY
from cellar.operators.cells import family_rows
from cellar.plans.catalog import create_family_table, register_view
from cellar.sources.csv_lines import activity_rejects, parse_lines, records_to_cells


def latest_cells_by_line(cells: DataFrame) -> DataFrame:
    """Per cell, the value of the record latest in ``(file_name, line_no)`` order.

    Keeps the winning position so that later loads can merge with it.
    """
    winner = F.max(F.struct("file_name", "line_no", "value")).alias("w")
    return cells.groupBy(*CELL_KEY).agg(winner).select(
        *CELL_KEY, "w.file_name", "w.line_no", "w.value"
    )


def ingest_activity_lines(spark: SparkSession, lines: DataFrame, families: list[str],
                          mapping: list[tuple[str, str]], out_dir: str,
                          database: str, table: str, view: str) -> DataFrame:
    """Parse, quarantine, convert, store and expose; returns the view."""
    parsed = parse_lines(lines).checkpoint()
    parsed.filter(F.col("status") == "rejected").select(
        "file_name", "line_no", "line", "reason"
    ).write.parquet(f"{out_dir}/rejects")
    records = parsed.filter(F.col("status") == "record").drop("status", "reason", "line")
    cells = latest_cells_by_line(records_to_cells(records)).filter(F.col("family").isin(families))
    rows = family_rows(cells.select(*CELL_KEY, "value"), families)
    create_family_table(spark, database, table, rows, out_dir)
    return register_view(spark, database, view, table, mapping, families)


__all__ = ["activity_rejects", "ingest_activity_lines", "latest_cells_by_line"]
