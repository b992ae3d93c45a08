"""Queries that write a repaired or typed copy of ``customer_activity``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import repair as R
from cellar.operators.cells import cell_events, cell_state
from cellar.plans.catalog import save_table
from cellar.queries.common import ACTIVITY_DB, ACTIVITY_VIEW_SQL, activity_view, families
from cellar.session import checkpoint_root, new_run_dir
from cellar.sources.tables import read_table


def row_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Store the table with misspelt row keys repaired, so that each customer has one row."""
    state = cell_state(cell_events(
        read_table(spark, folder, "cell_puts"), read_table(spark, folder, "cell_deletes"), families(spark, folder)))
    return save_table(spark, ACTIVITY_DB, "repaired_activity", R.repaired_cells(state), new_run_dir(spark, "row_key_repair"))


ROW_KEY_REPAIR_SQL = """
WITH events AS (
  SELECT row_key, family, qualifier, seq, value FROM cell_puts WHERE row_key IS NOT NULL AND value IS NOT NULL
    AND family IN (SELECT family FROM family_defs WHERE table_name = 'customer_activity')
  UNION ALL SELECT row_key, family, qualifier, seq, NULL FROM cell_deletes
), last AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC) = 1
)
SELECT upper(regexp_replace(row_key, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS row_key, family, qualifier, value
FROM last WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY 1, upper(regexp_replace(row_key, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')),
                           family, qualifier ORDER BY seq DESC) = 1
"""


def activity_typed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the activity view with real types; rows with unreadable times also go to a table of their own."""
    checkpoint_root(spark)
    out = new_run_dir(spark, "activity_typed_load")
    rows = R.typed_activities(activity_view(spark, folder).checkpoint()).checkpoint()
    unreadable = rows.filter("activity_time IS NULL AND activity_timestamp IS NOT NULL")
    save_table(spark, ACTIVITY_DB, "unreadable_times", unreadable.select("customer_id", "activity_timestamp"), out)
    return save_table(spark, ACTIVITY_DB, "typed_activity", rows.drop("activity_timestamp"), out)


ACTIVITY_TYPED_LOAD_SQL = f"""
WITH v AS (
  SELECT *, regexp_replace(city, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS spelling,
         upper(regexp_replace(activity_type, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS kind,
         regexp_replace(activity_timestamp, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS t
  FROM ({ACTIVITY_VIEW_SQL})
), spellings AS (
  SELECT lower(spelling) AS city_key, spelling AS city FROM v WHERE spelling <> '' GROUP BY spelling
  QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, encode(spelling)) = 1
)
SELECT customer_id, name, s.city, product, nullif(kind, '') AS activity_type,
       CASE WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
              THEN try_cast(replace(t, 'T', ' ') AS TIMESTAMP)
            WHEN regexp_full_match(t, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(t, '%d/%m/%Y %H:%M') END AS activity_time
FROM v LEFT JOIN spellings s ON s.city_key = lower(v.spelling)
"""
