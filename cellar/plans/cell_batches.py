"""Apply cell puts and deletes to ``customer_activity`` one arrival batch at a time.

A run first stages the batches it still has to apply: one scan of each log
writes the events (valid puts and all deletes) partitioned by ``batch_id``,
and the invalid puts with their reason go to this run's quarantine folder.
Each batch then reads only its own partition, merges it into the stored
state (one row per cell, last event by seq, tombstones kept), writes the new
state to a new folder as a table bucketed by cell, and records the batch id
as the version.  Because the stored state is bucketed by cell, the merge
shuffles only the batch's events, never the whole table.

A restart reads the last recorded batch and stages only the later ones.
Because a state merge is idempotent, re-applying a batch that was written but
not recorded gives the same state again.  Quarantine folders of several runs
may repeat a reject; :func:`quarantined_puts` reads them with each seq once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.cells import CELL_KEY, put_reject_reason
from cellar.operators.cells import cell_state, present_cells
from cellar.plans.versioned import VersionedTable
from cellar.session import checkpoint_root

STATE_SCHEMA = "row_key STRING, family STRING, qualifier STRING, seq BIGINT, present BOOLEAN, value STRING"
STAGED_SCHEMA = (
    "row_key STRING, family STRING, qualifier STRING, seq BIGINT, present BOOLEAN, value STRING, "
    "batch_id BIGINT"
)
REJECT_SCHEMA = "seq BIGINT, batch_id BIGINT, row_key STRING, family STRING, qualifier STRING, reason STRING"


def batch_ids(puts: DataFrame, deletes: DataFrame) -> list[int]:
    """The arrival batches present in either log (one small row per batch)."""
    ids = puts.select("batch_id").union(deletes.select("batch_id")).distinct()
    return sorted(int(r["batch_id"]) for r in ids.collect() if r["batch_id"] is not None)


def stage_batches(puts: DataFrame, deletes: DataFrame, families: list[str], after: int | None,
                  staged_dir: str, rejects_dir: str) -> None:
    """Write the events of batches after ``after`` by batch, and quarantine their invalid puts."""
    if after is not None:
        puts = puts.filter(F.col("batch_id") > after)
        deletes = deletes.filter(F.col("batch_id") > after)
    reason = put_reject_reason(families)
    (
        puts.filter(reason.isNotNull())
        .select("seq", "batch_id", "row_key", "family", "qualifier", reason.alias("reason"))
        .write.parquet(rejects_dir)
    )
    family_ok = F.col("family").isin(families) if families else F.lit(False)
    events = puts.filter(reason.isNull()).select(
        *CELL_KEY, "seq", F.lit(True).alias("present"), "value", "batch_id"
    ).unionByName(
        deletes.filter(family_ok & F.col("row_key").isNotNull()).select(
            *CELL_KEY, "seq", F.lit(False).alias("present"),
            F.lit(None).cast("string").alias("value"), "batch_id",
        )
    )
    # No shuffle by batch: each task writes its rows into the batch folders it
    # touches, so a batch is never gathered into one task.
    events.write.partitionBy("batch_id").parquet(staged_dir)


# The catalog database holding the stored state versions, apart from the user's tables.
STATE_DATABASE = "cellar_state"


def _state_database(spark: SparkSession) -> str:
    """Create the state database (its folder under the checkpoint root) if absent; return its name."""
    location = f"{checkpoint_root(spark)}/cellar/{STATE_DATABASE}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{STATE_DATABASE}` LOCATION '{location}'")
    return STATE_DATABASE


def _state_table(spark: SparkSession, name: str, path: str, buckets: int) -> DataFrame:
    """A stored state version as a bucketed table, registered again if this session lacks it."""
    if not spark.catalog.tableExists(name):
        keys = ", ".join(CELL_KEY)
        spark.sql(
            f"CREATE TABLE {name} ({STATE_SCHEMA}) USING parquet CLUSTERED BY ({keys}) "
            f"SORTED BY ({keys}) INTO {int(buckets)} BUCKETS LOCATION '{path}'"
        )
    return spark.table(name)


def merge_into_state(previous: DataFrame | None, events: DataFrame) -> DataFrame:
    """The state after ``events``: per cell, the later of the stored winner and the batch's winner.

    The batch is reduced to one winner per cell first (partial aggregation,
    then a shuffle of the batch only).  A state stored bucketed by cell joins
    it without being shuffled itself, so each batch moves its own events,
    not the whole table.  Equal seqs are the same event, so a replayed batch
    changes nothing.
    """
    batch = cell_state(events)
    if previous is None:
        return batch
    joined = previous.alias("s").join(batch.alias("b"), CELL_KEY, "full_outer")
    take = F.col("b.seq").isNotNull() & (F.col("s.seq").isNull() | (F.col("b.seq") > F.col("s.seq")))
    return joined.select(
        *CELL_KEY,
        *[F.when(take, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ("seq", "present", "value")],
    )


def stored_state(spark: SparkSession, table: VersionedTable) -> DataFrame | None:
    """The newest committed state version as a bucketed table, or None."""
    head = table.latest()
    if head is None:
        return None
    meta = head[2]
    if not meta.get("table"):
        return spark.read.schema(STATE_SCHEMA).parquet(head[1])
    database = _state_database(spark)
    return _state_table(spark, f"`{database}`.`{meta['table']}`", head[1], int(meta["buckets"]))


def commit_state(spark: SparkSession, table: VersionedTable, version: int, state: DataFrame,
                 buckets: int, token: str, meta: dict | None = None) -> DataFrame:
    """Write ``state`` as ``version``, bucketed by cell, record it and return the stored table."""
    database = _state_database(spark)
    name = f"cell_state_{token}_v{int(version)}"
    qualified = f"`{database}`.`{name}`"

    def write(path: str) -> None:
        state.write.bucketBy(buckets, *CELL_KEY).sortBy(*CELL_KEY).option("path", path).saveAsTable(qualified)

    table.commit(version, None, meta={**(meta or {}), "table": name, "buckets": buckets}, write=write)
    return spark.table(qualified)


def run_cell_batches(spark: SparkSession, puts: DataFrame, deletes: DataFrame,
                     families: list[str], out_dir: str,
                     up_to: int | None = None, buckets: int | None = None) -> DataFrame:
    """Apply every batch not yet recorded under ``out_dir``; return the present cells.

    ``out_dir`` holds the versioned state (``state/``), this run's staged
    events (``staged/<run>``) and quarantined puts (``rejects/<run>``).
    Each state version is a table bucketed by cell into ``buckets`` buckets
    (default: the shuffle partition count), kept for the whole history of
    ``out_dir``.  ``up_to`` stops after that batch.
    """
    table = VersionedTable(spark, f"{out_dir}/state")
    head = table.latest()
    done = head[0] if head else None
    pending = [b for b in batch_ids(puts, deletes)
               if (done is None or b > done) and (up_to is None or b <= up_to)]
    n = int(head[2].get("buckets")) if head and head[2].get("buckets") else (
        buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    state = stored_state(spark, table)
    if pending:
        run = uuid.uuid4().hex[:12]
        staged_dir = f"{out_dir}/staged/run={run}"
        stage_batches(puts.filter(F.col("batch_id") <= pending[-1]),
                      deletes.filter(F.col("batch_id") <= pending[-1]),
                      families, done, staged_dir, f"{out_dir}/rejects/run={run}")
        staged = spark.read.schema(STAGED_SCHEMA).parquet(staged_dir)
        for b in pending:
            events = staged.filter(F.col("batch_id") == b).drop("batch_id")
            state = commit_state(spark, table, b, merge_into_state(state, events), n, run,
                                 meta={"batch_id": b})
    if state is None:
        return spark.createDataFrame([], "row_key STRING, family STRING, qualifier STRING, value STRING")
    return present_cells(state)


def quarantined_puts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every quarantined put of every run under ``out_dir``, each seq once."""
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{out_dir}/rejects/*").dropDuplicates(["seq"])


def last_applied_batch(spark: SparkSession, out_dir: str) -> int | None:
    head = VersionedTable(spark, f"{out_dir}/state").latest()
    return head[0] if head else None
