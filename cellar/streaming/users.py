"""Keep the users table current while service requests arrive as a stream.

Requests take effect in seq order whatever order they arrive in.  Each
micro-batch keeps its new distinct requests in a log (``log/epoch=<e>/attempt=<token>``):

* when every new request is later than all applied ones, the micro-batch is
  applied to the current table, continuing from the stored id high-water mark;
* when an earlier request arrives late, the table is rebuilt from the base
  table and the whole log, since a late insert shifts the ids of later ones.

Every version of the table records the high-water mark and the highest seq
applied.  Outcomes of each micro-batch go to ``outcomes/epoch=<e>/attempt=<token>`` and
its rejected requests, with their reason, to ``rejects/epoch=<e>/attempt=<token>``; a
rebuild rewrites all outcomes and the log entry notes from which micro-batch
the outcomes are current.  A replayed micro-batch finds its version committed
and is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.users import evaluate_changes, last_id, request_kinds
from cellar.plans.users_job import USERS_SCHEMA, request_outcomes
from cellar.plans.versioned import VersionedTable, attempt_path

REQUEST_COLUMNS = ["seq", "received_at", "method", "path", "body"]


def request_handler(spark: SparkSession, base: DataFrame, out_dir: str):
    table = VersionedTable(spark, f"{out_dir}/users")
    log_root = f"{out_dir}/log"

    def handle(batch: DataFrame, epoch: int) -> None:
        if table.committed(epoch):
            return
        head = table.latest()
        meta = dict(head[2]) if head else {"last_id": last_id(base), "max_seq": None, "outcomes_from": 0}
        incoming = batch.select(*REQUEST_COLUMNS).dropDuplicates(["seq"]).checkpoint()
        applied_to = meta.get("max_seq")
        if applied_to is not None:
            # Only a request at or below the highest applied seq can be a repeat,
            # so the log is read only when such requests arrive.
            older = incoming.filter(F.col("seq") <= applied_to)
            if older.limit(1).count() > 0:
                seen = (
                    spark.read.parquet(log_root)
                    .filter((F.col("epoch") < epoch) & (F.col("seq") <= applied_to))
                    .select("seq")
                )
                incoming = incoming.filter(F.col("seq") > applied_to).unionByName(
                    older.join(seen, "seq", "left_anti")
                ).checkpoint()
        incoming.write.parquet(attempt_path(log_root, epoch))
        stats = incoming.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if stats["lo"] is None:
            table.commit(epoch, table.read(USERS_SCHEMA) if head else base.select("id", "name", "age"),
                         meta=meta)
            return
        in_order = head is None or meta["max_seq"] is None or stats["lo"] > meta["max_seq"]
        if in_order:
            current = table.read(USERS_SCHEMA) if head else base.select("id", "name", "age")
            kinds = request_kinds(incoming).checkpoint()
            result = evaluate_changes(current, kinds, int(meta["last_id"]))
            outcomes_from = meta.get("outcomes_from", 0)
        else:
            log = spark.read.parquet(log_root).filter(F.col("epoch") <= epoch).drop("epoch", "attempt")
            kinds = request_kinds(log).checkpoint()
            meta["last_id"] = last_id(base)
            result = evaluate_changes(base.select("id", "name", "age"), kinds, int(meta["last_id"]))
            outcomes_from = epoch
        kinds.filter(F.col("kind") == "rejected").select("seq", "method", "id", "reason").write.parquet(
            attempt_path(f"{out_dir}/rejects", epoch)
        )
        request_outcomes(kinds, result["outcomes"]).write.parquet(
            attempt_path(f"{out_dir}/outcomes", epoch)
        )
        inserts = kinds.filter(F.col("kind") == "insert").count()
        max_seq = stats["hi"] if meta["max_seq"] is None else max(meta["max_seq"], stats["hi"])
        table.commit(epoch, result["table"], meta={
            "last_id": int(meta["last_id"]) + inserts, "max_seq": int(max_seq),
            "outcomes_from": outcomes_from,
        })

    return handle


def run_request_stream(spark: SparkSession, requests: DataFrame, base: DataFrame, out_dir: str,
                       checkpoint: str) -> DataFrame:
    """Drain the request stream and return the users table."""
    query = (
        requests.writeStream.foreachBatch(request_handler(spark, base, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = VersionedTable(spark, f"{out_dir}/users").read(USERS_SCHEMA)
    return current if current is not None else base.select("id", "name", "age")


def stream_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Outcome of every request applied so far."""
    head = VersionedTable(spark, f"{out_dir}/users").latest()
    start = head[2].get("outcomes_from", 0) if head else 0
    outcomes = spark.read.parquet(f"{out_dir}/outcomes").filter(F.col("epoch") >= start)
    return outcomes.drop("epoch", "attempt").dropDuplicates(["seq"])
