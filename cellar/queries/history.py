"""Queries over the write history of ``customer_activity``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellar.operators import history as H
from cellar.plans.catalog import save_table
from cellar.queries.common import ACTIVITY_DB, UNIQUE_VALID_PUTS_SQL, VALID_PUTS_SQL, families
from cellar.session import new_run_dir
from cellar.sources.tables import read_table


def _puts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cell_puts")


def activity_event_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Every activity ever recorded, per exact type."""
    return H.event_counts_by_type(_puts(spark, folder), families(spark, folder))


ACTIVITY_EVENTS_SQL = f"""
SELECT * FROM ({UNIQUE_VALID_PUTS_SQL}) WHERE family = 'activity' AND qualifier = 'type'
"""

ACTIVITY_EVENT_COUNTS_BY_TYPE_SQL = f"""
SELECT value AS activity_type, count(*)::BIGINT AS events FROM ({ACTIVITY_EVENTS_SQL}) GROUP BY value
"""


def activity_daily_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded activities per device-clock day and type."""
    return H.daily_type_counts(_puts(spark, folder), families(spark, folder))


ACTIVITY_DAILY_TYPE_COUNTS_SQL = f"""
SELECT CAST(client_ts AS DATE) AS activity_date, value AS activity_type, count(*)::BIGINT AS events
FROM ({ACTIVITY_EVENTS_SQL}) WHERE client_ts IS NOT NULL GROUP BY 1, 2
"""


def customer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's writes, activities, first and last seen."""
    return H.write_summary(_puts(spark, folder), families(spark, folder))


CUSTOMER_ACTIVITY_SUMMARY_SQL = f"""
SELECT row_key, count(*)::BIGINT AS puts,
       count(*) FILTER (WHERE family = 'activity' AND qualifier = 'type')::BIGINT AS activities,
       min(client_ts) AS first_seen, max(client_ts) AS last_seen
FROM ({UNIQUE_VALID_PUTS_SQL}) GROUP BY row_key
"""


def city_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose recorded city changed."""
    return H.city_moves(_puts(spark, folder), families(spark, folder))


CITY_MOVES_SQL = f"""
WITH c AS (
  SELECT row_key, seq, value, lag(value) OVER (PARTITION BY row_key ORDER BY seq) AS prev
  FROM ({UNIQUE_VALID_PUTS_SQL}) WHERE family = 'profile' AND qualifier = 'city'
)
SELECT row_key, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> value)::BIGINT AS moves,
       arg_min(value, seq) AS first_city, arg_max(value, seq) AS last_city
FROM c GROUP BY row_key HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> value) > 0
"""


def activity_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """Store every activity with the product and profile of its customer at that moment."""
    history = H.activity_history(_puts(spark, folder), read_table(spark, folder, "cell_deletes"), families(spark, folder))
    return save_table(spark, ACTIVITY_DB, "activity_history", history, new_run_dir(spark, "activity_history_build"))


ACTIVITY_HISTORY_BUILD_SQL = f"""
WITH events AS (
  SELECT row_key, family || ':' || qualifier AS cell, seq, value FROM ({UNIQUE_VALID_PUTS_SQL})
  UNION ALL
  SELECT DISTINCT row_key, family || ':' || qualifier, seq, NULL FROM cell_deletes
)
SELECT a.seq, a.row_key AS customer_id, a.value AS activity_type, p.value AS product, n.value AS name,
       c.value AS city, a.client_ts
FROM ({ACTIVITY_EVENTS_SQL}) a
ASOF LEFT JOIN (SELECT * FROM events WHERE cell = 'activity:product') p ON a.row_key = p.row_key AND a.seq >= p.seq
ASOF LEFT JOIN (SELECT * FROM events WHERE cell = 'profile:name') n ON a.row_key = n.row_key AND a.seq >= n.seq
ASOF LEFT JOIN (SELECT * FROM events WHERE cell = 'profile:city') c ON a.row_key = c.row_key AND a.seq >= c.seq
"""


def product_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the customers who viewed it, then clicked it, then purchased it."""
    return H.product_funnel(activity_history_build(spark, folder))


PRODUCT_PURCHASE_FUNNEL_SQL = f"""
WITH h AS (SELECT * FROM ({ACTIVITY_HISTORY_BUILD_SQL}) WHERE product IS NOT NULL),
v AS (SELECT product, customer_id, min(seq) AS at FROM h WHERE activity_type = 'VIEW' GROUP BY ALL),
c AS (SELECT h.product, h.customer_id, min(h.seq) AS at
      FROM h JOIN v ON v.product = h.product AND v.customer_id = h.customer_id AND h.seq > v.at
      WHERE h.activity_type = 'CLICK' GROUP BY ALL),
b AS (SELECT DISTINCT h.product, h.customer_id
      FROM h JOIN c ON c.product = h.product AND c.customer_id = h.customer_id AND h.seq > c.at
      WHERE h.activity_type = 'PURCHASE')
SELECT v.product, count(*)::BIGINT AS viewers, count(c.at)::BIGINT AS clickers, count(b.customer_id)::BIGINT AS buyers
FROM v LEFT JOIN c ON c.product = v.product AND c.customer_id = v.customer_id
LEFT JOIN b ON b.product = v.product AND b.customer_id = v.customer_id
GROUP BY v.product
"""


def top_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty row keys with the most valid writes."""
    return H.top_writers(_puts(spark, folder), families(spark, folder), 20)


TOP_ACTIVE_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY puts DESC, row_key) AS INTEGER) AS rank, row_key, puts
FROM (SELECT row_key, count(*)::BIGINT AS puts FROM ({UNIQUE_VALID_PUTS_SQL}) GROUP BY row_key)
ORDER BY puts DESC, row_key LIMIT 20
"""


def late_winning_puts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose winning write carries an older device time than another write."""
    return H.late_winning_puts(_puts(spark, folder), families(spark, folder))


LATE_WINNING_PUTS_SQL = f"""
SELECT row_key, family, qualifier, arg_max(seq, seq) AS winner_seq,
       arg_max(client_ts, seq) AS winner_client_ts, max(client_ts) AS latest_client_ts
FROM ({VALID_PUTS_SQL}) GROUP BY row_key, family, qualifier
HAVING arg_max(client_ts, seq) IS NOT NULL AND max(client_ts) > arg_max(client_ts, seq)
"""


def repeated_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct seq and repeats in each change log."""
    logs = {name: read_table(spark, folder, name).select("seq")
            for name in ("cell_puts", "cell_deletes", "user_changes", "user_requests")}
    return H.repeated_deliveries(logs)


REPEATED_DELIVERY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, count(DISTINCT seq)::BIGINT AS distinct_seq, "
    f"(count(*) - count(DISTINCT seq))::BIGINT AS repeated_rows FROM {t}"
    for t in ("cell_puts", "cell_deletes", "user_changes", "user_requests")
)


def batch_state_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and cells of the table after each arrival batch."""
    return H.batch_state_summary(
        _puts(spark, folder), read_table(spark, folder, "cell_deletes"), families(spark, folder)
    )


BATCH_STATE_SUMMARY_SQL = f"""
WITH b AS (SELECT DISTINCT batch_id FROM cell_puts UNION SELECT DISTINCT batch_id FROM cell_deletes),
ev AS (
  SELECT row_key, family, qualifier, batch_id, seq, TRUE AS present FROM ({VALID_PUTS_SQL})
  UNION ALL SELECT row_key, family, qualifier, batch_id, seq, FALSE FROM cell_deletes
),
state AS (
  SELECT b.batch_id, ev.row_key, arg_max(ev.present, ev.seq) AS present
  FROM b JOIN ev ON ev.batch_id <= b.batch_id
  GROUP BY b.batch_id, ev.row_key, ev.family, ev.qualifier
)
SELECT b.batch_id,
  (SELECT count(DISTINCT row_key) FROM state s WHERE s.batch_id = b.batch_id AND present)::BIGINT AS live_rows,
  (SELECT count(*) FROM state s WHERE s.batch_id = b.batch_id AND present)::BIGINT AS live_cells,
  (SELECT count(DISTINCT seq) FROM ({VALID_PUTS_SQL}) p WHERE p.batch_id = b.batch_id)::BIGINT AS puts_applied,
  (SELECT count(DISTINCT seq) FROM cell_deletes d WHERE d.batch_id = b.batch_id)::BIGINT AS deletes_applied
FROM b
"""


def delete_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What each delete removed, if anything."""
    return H.delete_effects(
        _puts(spark, folder), read_table(spark, folder, "cell_deletes"), families(spark, folder)
    )


DELETE_EFFECTS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (seq) * FROM cell_deletes ORDER BY seq),
ev AS (
  SELECT row_key, family, qualifier, seq, TRUE AS is_put, value FROM ({UNIQUE_VALID_PUTS_SQL})
  UNION ALL SELECT row_key, family, qualifier, seq, FALSE, NULL FROM d
),
p AS (
  SELECT *, lag(is_put) OVER w AS prev_put, lag(value) OVER w AS prev_value FROM ev
  WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY seq)
)
SELECT d.seq, d.batch_id, d.row_key, d.family, d.qualifier, coalesce(p.prev_put, FALSE) AS removed,
       CASE WHEN p.prev_put THEN p.prev_value END AS removed_value
FROM d JOIN p ON p.seq = d.seq AND NOT p.is_put
"""


HOURLY_ACTIVITY_EVENTS_SQL = f"""
SELECT date_trunc('hour', client_ts) AS window_start, value AS activity_type, count(*)::BIGINT AS events
FROM ({ACTIVITY_EVENTS_SQL}) WHERE client_ts IS NOT NULL GROUP BY 1, 2
"""


def batch_cell_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cells each arrival batch added, changed or removed, with old and new values."""
    return H.batch_cell_changes(_puts(spark, folder), read_table(spark, folder, "cell_deletes"),
                                families(spark, folder))


BATCH_CELL_CHANGES_SQL = f"""
WITH events AS (
  SELECT row_key, family, qualifier, batch_id, seq, TRUE AS present, value FROM ({VALID_PUTS_SQL})
  UNION ALL
  SELECT row_key, family, qualifier, batch_id, seq, FALSE, NULL FROM cell_deletes
  WHERE family IN (SELECT family FROM family_defs WHERE table_name = 'customer_activity')
), per_batch AS (
  SELECT row_key, family, qualifier, batch_id, present, value FROM events
  QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, batch_id ORDER BY seq DESC) = 1
), was AS (
  SELECT *, coalesce(lag(present) OVER w, FALSE) AS was_present, lag(value) OVER w AS old_value
  FROM per_batch WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY batch_id)
)
SELECT batch_id, row_key, family, qualifier,
       CASE WHEN NOT was_present AND present THEN 'added'
            WHEN was_present AND NOT present THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN was_present THEN old_value END AS old_value,
       CASE WHEN present THEN value END AS new_value
FROM was
WHERE (was_present <> present) OR (was_present AND present AND old_value <> value)
"""
