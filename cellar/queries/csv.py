"""Queries on the landed CSV activity exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators.views import view_differences
from cellar.plans.csv_ingest import ingest_activity_lines
from cellar.queries.common import ACTIVITY_DB, ACTIVITY_TABLE, ACTIVITY_VIEW, ACTIVITY_VIEW_SQL, families, mapping
from cellar.queries.views import mapped_view
from cellar.session import new_run_dir
from cellar.sources import csv_lines as L
from cellar.sources.tables import read_table


def activity_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines of the exports as typed six-field records."""
    return L.activity_records(read_table(spark, folder, "activity_files"))


def activity_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be loaded, with the reason."""
    return L.activity_rejects(read_table(spark, folder, "activity_files"))


def records_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One cell put per non-null field of each loaded record."""
    return L.records_to_cells(L.activity_records(read_table(spark, folder, "activity_files")))


def activity_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into an empty table and read the view over it."""
    out = new_run_dir(spark, "activity_csv_ingest")
    return ingest_activity_lines(
        spark, read_table(spark, folder, "activity_files"), families(spark, folder),
        mapping(spark, folder), out, ACTIVITY_DB, f"{ACTIVITY_TABLE}_csv", f"{ACTIVITY_VIEW}_csv",
    )


def activity_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the activity view as CSV exports that can be loaded again; returns its records."""
    view = mapped_view(spark, folder)
    records = view.select("customer_id", L.csv_line(view.columns).alias("line"))
    L.write_export(records, f"{new_run_dir(spark, 'activity_csv_export')}/exports")
    return records


def activity_export_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field in which the loaded exports and the stored table disagree."""
    return view_differences(activity_csv_ingest(spark, folder), mapped_view(spark, folder), "customer_id",
                            ("export_value", "table_value"))


# Reference SQL (DuckDB dialect, raw tables as views by name).  Line shapes use
# RE2 patterns equivalent to the loader's: a quoted field runs to its closing
# quote, with doubled quotes inside, and must end at a comma or the line end.

_SQL_FIELD = '(?:"(?:[^"]|"")*"|[^,"][^,]*|)'

PARSED_LINES_SQL = f"""
WITH cleaned AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM activity_files
), headed AS (
  SELECT c.*, coalesce(h.ok, FALSE) AS has_header
  FROM cleaned c LEFT JOIN (SELECT file_name, text = '{L.HEADER}' AS ok FROM cleaned WHERE line_no = 1) h
  USING (file_name)
), split AS (
  SELECT *, CASE WHEN regexp_full_match(text, '{_SQL_FIELD}(?:,{_SQL_FIELD})*')
                 THEN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) END AS f
  FROM headed
), fields AS (
  SELECT *, list_transform(f, lambda x: nullif(CASE WHEN starts_with(x, '"')
                                                THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                                ELSE x END, '')) AS v
  FROM split
)
SELECT file_name, line_no, line,
       CASE WHEN text = '' OR text = '{L.HEADER}' THEN 'skipped'
            WHEN NOT has_header OR coalesce(len(f), 0) <> 6 OR v[1] IS NULL THEN 'rejected'
            ELSE 'record' END AS status,
       CASE WHEN text = '' OR text = '{L.HEADER}' THEN NULL
            WHEN NOT has_header THEN 'no_header'
            WHEN coalesce(len(f), 0) <> 6 THEN 'field_count'
            WHEN v[1] IS NULL THEN 'empty_key' END AS reason,
       v[1] AS customer_id, v[2] AS name, v[3] AS city, v[4] AS product, v[5] AS activity_type,
       v[6] AS activity_timestamp
FROM fields
"""

ACTIVITY_CSV_LOAD_SQL = f"""
SELECT file_name, line_no, customer_id, name, city, product, activity_type, activity_timestamp
FROM ({PARSED_LINES_SQL}) WHERE status = 'record'
"""

ACTIVITY_CSV_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({PARSED_LINES_SQL}) WHERE status = 'rejected'
"""

RECORDS_TO_CELLS_SQL = f"""
SELECT * FROM (
  SELECT file_name, line_no, customer_id AS row_key, 'profile' AS family, 'name' AS qualifier, name AS value
  FROM ({ACTIVITY_CSV_LOAD_SQL})
  UNION ALL SELECT file_name, line_no, customer_id, 'profile', 'city', city FROM ({ACTIVITY_CSV_LOAD_SQL})
  UNION ALL SELECT file_name, line_no, customer_id, 'activity', 'product', product FROM ({ACTIVITY_CSV_LOAD_SQL})
  UNION ALL SELECT file_name, line_no, customer_id, 'activity', 'type', activity_type FROM ({ACTIVITY_CSV_LOAD_SQL})
  UNION ALL SELECT file_name, line_no, customer_id, 'activity', 'timestamp', activity_timestamp
  FROM ({ACTIVITY_CSV_LOAD_SQL})
) WHERE value IS NOT NULL
"""

ACTIVITY_CSV_INGEST_SQL = f"""
WITH latest AS (
  SELECT row_key, family, qualifier, value FROM ({RECORDS_TO_CELLS_SQL})
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier
                             ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT row_key AS customer_id,
       max(value) FILTER (WHERE family = 'profile' AND qualifier = 'name') AS name,
       max(value) FILTER (WHERE family = 'profile' AND qualifier = 'city') AS city,
       max(value) FILTER (WHERE family = 'activity' AND qualifier = 'product') AS product,
       max(value) FILTER (WHERE family = 'activity' AND qualifier = 'type') AS activity_type,
       max(value) FILTER (WHERE family = 'activity' AND qualifier = 'timestamp') AS activity_timestamp
FROM latest GROUP BY row_key
"""

_VIEW_COLUMNS = ["customer_id", "name", "city", "product", "activity_type", "activity_timestamp"]

ACTIVITY_CSV_EXPORT_SQL = "SELECT customer_id, " + " || ',' || ".join(
    f"""CASE WHEN {c} IS NULL THEN ''
             WHEN regexp_matches({c}, '[,"\r\n]') THEN '"' || replace({c}, '"', '""') || '"' ELSE {c} END"""
    for c in _VIEW_COLUMNS) + f" AS line FROM ({ACTIVITY_VIEW_SQL})"

ACTIVITY_EXPORT_RECONCILE_SQL = f"""
WITH e AS ({ACTIVITY_CSV_INGEST_SQL}), t AS ({ACTIVITY_VIEW_SQL})
""" + " UNION ALL ".join(
    f"""SELECT coalesce(e.customer_id, t.customer_id) AS customer_id, '{c}' AS column_name,
               e.{c} AS export_value, t.{c} AS table_value
        FROM e FULL JOIN t ON e.customer_id = t.customer_id WHERE e.{c} IS DISTINCT FROM t.{c}"""
    for c in _VIEW_COLUMNS)
