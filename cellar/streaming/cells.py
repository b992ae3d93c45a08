"""Keep ``customer_activity`` and derived counts current from streams of changes.

Each stream runs ``foreachBatch`` into versioned tables whose version is the
micro-batch id:

* a micro-batch whose version is already committed is skipped, so a replay
  after a failure or restart changes nothing;
* the state keeps the winning seq of every cell (and delete tombstones), so
  arrival order never overrides seq and nothing is dropped as late;
* invalid puts go to ``rejects/epoch=<id>/attempt=<token>``.

The streaming query's own checkpoint records which input files were read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.cells import CELL_KEY
from cellar.operators.cells import cell_events, cell_state, family_rows, present_cells, put_rejects, valid_puts
from cellar.operators.views import map_columns
from cellar.plans.cell_batches import commit_state, merge_into_state, stored_state
from cellar.plans.versioned import appended, attempt_path, VersionedTable

PUT_COLUMNS = ["seq", "batch_id", "row_key", "family", "qualifier", "value", "client_ts"]
COUNTS_SCHEMA = "activity_type STRING, activity_count BIGINT"
HOURLY_SCHEMA = "window_start TIMESTAMP_NTZ, activity_type STRING, events BIGINT"


def change_stream(puts: DataFrame, deletes: DataFrame | None) -> DataFrame:
    """One stream of puts and deletes: put columns plus ``is_delete``."""
    p = puts.select(*PUT_COLUMNS, F.lit(False).alias("is_delete"))
    if deletes is None:
        return p
    d = deletes.select(
        "seq", "batch_id", "row_key", "family", "qualifier",
        F.lit(None).cast("string").alias("value"), F.lit(None).cast("timestamp_ntz").alias("client_ts"),
        F.lit(True).alias("is_delete"),
    )
    return p.unionByName(d)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    puts = batch.filter(~F.col("is_delete")).drop("is_delete")
    deletes = batch.filter(F.col("is_delete")).select("seq", "batch_id", *CELL_KEY)
    return puts, deletes


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cell_change_handler(spark: SparkSession, families: list[str], out_dir: str,
                        mapping: list[tuple[str, str]] | None = None
                        ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler applying a micro-batch of puts and deletes.

    With a view ``mapping``, it also keeps ``counts/``: view rows per activity
    type, updated from the rows the micro-batch touched.
    """
    state_table = VersionedTable(spark, f"{out_dir}/state")
    counts_table = VersionedTable(spark, f"{out_dir}/counts")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    token = uuid.uuid4().hex[:12]

    def handle(batch: DataFrame, epoch: int) -> None:
        if state_table.committed(epoch):
            return
        puts, deletes = _split(batch)
        put_rejects(puts, families).write.parquet(attempt_path(f"{out_dir}/rejects", epoch))
        events = cell_events(puts, deletes, families)
        if mapping is not None:  # the events are read several times then: only the last one of each cell matters
            events = cell_state(events).checkpoint()
        previous = stored_state(spark, state_table)
        state = merge_into_state(previous, events)
        if mapping is not None:
            state = state.checkpoint()
            if not counts_table.committed(epoch):  # it is, after a stop between the two commits
                _commit_counts(spark, counts_table, epoch, previous, state, events, families, mapping)
        commit_state(spark, state_table, epoch, state, buckets, token)

    return handle


def _type_by_row(state: DataFrame | None, keys: DataFrame, families: list[str],
                 mapping: list[tuple[str, str]], sign: int) -> DataFrame | None:
    if state is None:
        return None
    touched = present_cells(state).join(keys, "row_key", "left_semi")
    view = map_columns(family_rows(touched, families), mapping, families)
    return view.select("activity_type", F.lit(sign).cast("long").alias("activity_count"))


def _commit_counts(spark: SparkSession, table: VersionedTable, epoch: int, previous: DataFrame | None,
                   state: DataFrame, events: DataFrame, families: list[str],
                   mapping: list[tuple[str, str]]) -> None:
    keys = events.select("row_key").dropDuplicates()
    parts = [_type_by_row(state, keys, families, mapping, 1)]
    old = _type_by_row(previous, keys, families, mapping, -1)
    if old is not None:
        parts.append(old)
    current = table.read(COUNTS_SCHEMA)
    if current is not None:
        parts.append(current)
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    counts = merged.groupBy("activity_type").agg(F.sum("activity_count").cast("long").alias("activity_count"))
    table.commit(epoch, counts.filter(F.col("activity_count") != 0))


def run_cell_stream(spark: SparkSession, puts: DataFrame, deletes: DataFrame | None,
                    families: list[str], out_dir: str, checkpoint: str,
                    mapping: list[tuple[str, str]] | None = None) -> DataFrame:
    """Drain the stream(s) into ``out_dir`` and return the present cells."""
    query = _run(change_stream(puts, deletes),
                 cell_change_handler(spark, families, out_dir, mapping), checkpoint)
    query.awaitTermination()
    return current_cells(spark, out_dir)


def current_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    state = stored_state(spark, VersionedTable(spark, f"{out_dir}/state"))
    if state is None:
        return spark.createDataFrame([], "row_key STRING, family STRING, qualifier STRING, value STRING")
    return present_cells(state)


def current_type_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = VersionedTable(spark, f"{out_dir}/counts").read(COUNTS_SCHEMA)
    if counts is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return counts


# ---------------------------------------------------------------- hourly events


def new_activity_events(spark: SparkSession, batch: DataFrame, families: list[str], seen_root: str,
                        epoch: int) -> DataFrame:
    """The activity events of a micro-batch that no earlier one brought, each once.

    Repeated deliveries are recognised by seq.  Copies of a put carry the same
    arrival batch, so the seqs already counted are kept per arrival batch
    (``<seen_root>/epoch=<e>/batch_id=<b>``) and a micro-batch reads only the
    arrival batches it carries.
    """
    events = (
        valid_puts(batch, families)
        .filter((F.col("family") == "activity") & (F.col("qualifier") == "type"))
        .select("seq", "batch_id", "row_key", "value", "client_ts")
    )
    fresh = events.dropDuplicates(["seq"])
    seen = appended(spark, seen_root, "seq BIGINT, batch_id BIGINT", epoch)
    if seen is not None:
        arrival = [r["batch_id"] for r in events.select("batch_id").distinct().collect()]
        # A broadcast would gather the seqs in Spark's driver; the events are dealt out by seq already.
        counted = seen.filter(F.col("batch_id").isin(arrival)).select("seq").hint("merge")
        fresh = fresh.join(counted, "seq", "left_anti")
    fresh = fresh.checkpoint()
    fresh.select("seq", "batch_id").write.partitionBy("batch_id").parquet(attempt_path(seen_root, epoch))
    return fresh


def hourly_event_handler(spark: SparkSession, families: list[str], out_dir: str
                         ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` handler counting activity events per device-clock hour and type.

    Late events simply add to their (re-opened) window.
    """
    counts_table = VersionedTable(spark, f"{out_dir}/hourly")

    def handle(batch: DataFrame, epoch: int) -> None:
        if counts_table.committed(epoch):
            return
        fresh = new_activity_events(spark, batch, families, f"{out_dir}/seen", epoch)
        add = (
            fresh.filter(F.col("client_ts").isNotNull())
            .groupBy(F.window("client_ts", "1 hour").getField("start").alias("window_start"),
                     F.col("value").alias("activity_type"))
            .agg(F.count(F.lit(1)).cast("long").alias("events"))
        )
        current = counts_table.read(HOURLY_SCHEMA)
        merged = add if current is None else current.unionByName(add)
        totals = merged.groupBy("window_start", "activity_type").agg(
            F.sum("events").cast("long").alias("events")
        )
        counts_table.commit(epoch, totals)

    return handle


def run_hourly_stream(spark: SparkSession, puts: DataFrame, families: list[str], out_dir: str,
                      checkpoint: str) -> DataFrame:
    query = _run(puts, hourly_event_handler(spark, families, out_dir), checkpoint)
    query.awaitTermination()
    counts = VersionedTable(spark, f"{out_dir}/hourly").read(HOURLY_SCHEMA)
    return counts if counts is not None else spark.createDataFrame([], HOURLY_SCHEMA)
