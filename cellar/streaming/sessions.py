"""Keep each customer's activity sessions current while writes stream in.

A late event may extend a session or join two into one, however old they are,
so sessions are never closed.  Each micro-batch merges its events into the
sessions of the customers it names and commits a new version of the table; all
other sessions pass unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.plans.versioned import VersionedTable
from cellar.streaming.cells import new_activity_events

SESSIONS_SCHEMA = (
    "customer_id STRING, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, events BIGINT, purchases BIGINT")
#: A longer pause between two events begins a new session.
PAUSE_MINUTES = 30


def _totals(parts: DataFrame, *keys: str) -> DataFrame:
    return parts.groupBy("customer_id", *keys).agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))


def event_parts(events: DataFrame) -> DataFrame:
    """Events reduced to parts of sessions: those of a customer in the same half hour belong together.

    Tasks add them up before the shuffle, so even a customer with a third of
    all events has no more than 48 parts a day.
    """
    slot = F.window("client_ts", f"{PAUSE_MINUTES} minutes").getField("start").alias("slot")
    return _totals(events.filter("client_ts IS NOT NULL").select(
        F.col("row_key").alias("customer_id"), slot, F.col("client_ts").alias("session_start"),
        F.col("client_ts").alias("session_end"), F.lit(1).alias("events"),
        (F.col("value") == "PURCHASE").cast("int").alias("purchases")), "slot").drop("slot")


def joined_sessions(parts: DataFrame) -> DataFrame:
    """Join parts of a customer's sessions that lie no more than the pause apart."""
    in_order = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    marked = parts.withColumn("_reached", F.max("session_end").over(before))
    begins = F.coalesce(F.col("session_start") > F.col("_reached") + F.expr(f"INTERVAL {PAUSE_MINUTES} MINUTES"), F.lit(True))
    numbered = marked.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(in_order))
    return _totals(numbered, "_session").drop("_session")


def session_handler(spark: SparkSession, families: list[str], out_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler that merges activity events into the sessions; a replay changes nothing."""
    table = VersionedTable(spark, f"{out_dir}/sessions")

    def handle(batch: DataFrame, epoch: int) -> None:
        if table.committed(epoch):
            return
        parts = event_parts(new_activity_events(spark, batch, families, f"{out_dir}/seen", epoch)).checkpoint()
        current = table.read(SESSIONS_SCHEMA)
        if current is None:
            table.commit(epoch, joined_sessions(parts))
            return
        named = parts.select("customer_id").distinct()
        changed = joined_sessions(current.join(named, "customer_id", "left_semi").unionByName(parts))
        table.commit(epoch, current.join(named, "customer_id", "left_anti").unionByName(changed))

    return handle


def run_session_stream(spark: SparkSession, puts: DataFrame, families: list[str], out_dir: str,
                       checkpoint: str) -> DataFrame:
    """Drain the stream of puts into ``out_dir`` and return all sessions."""
    writer = puts.writeStream.foreachBatch(session_handler(spark, families, out_dir))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    sessions = VersionedTable(spark, f"{out_dir}/sessions").read(SESSIONS_SCHEMA)
    return sessions if sessions is not None else spark.createDataFrame([], SESSIONS_SCHEMA)
