"""Jobs that apply ordered changes to the users table and write the results.

A run writes, under its output folder:

* ``users/``: the new table as a committed version whose log entry carries
  the id high-water mark (``last_id``), so later inserts never reuse an id
  even when the largest ids were deleted;
* ``outcomes/``: one row per distinct change or request with its outcome;
* ``rejects/``: the rejected changes or requests with a reason.

The starting high-water mark is taken from the base table's previous
version when one is given, else from its largest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators.users import change_kinds, checkpointed, evaluate_changes, last_id, request_kinds
from cellar.plans.versioned import VersionedTable

USERS_SCHEMA = "id BIGINT, name STRING, age INT"


def stored_high_water(spark: SparkSession, users_dir: str) -> int | None:
    head = VersionedTable(spark, users_dir).latest()
    return None if head is None else int(head[2].get("last_id", 0))


def _write_run(spark: SparkSession, out_dir: str, table: DataFrame, outcomes: DataFrame,
               rejects: DataFrame, high_water: int) -> None:
    outcomes.write.parquet(f"{out_dir}/outcomes")
    rejects.write.parquet(f"{out_dir}/rejects")
    users = VersionedTable(spark, f"{out_dir}/users")
    head = users.latest()
    version = 0 if head is None else head[0] + 1
    users.commit(version, table, meta={"last_id": high_water})


def apply_change_log(spark: SparkSession, base: DataFrame, changes: DataFrame, out_dir: str,
                     start_id: int | None = None) -> dict[str, DataFrame]:
    """Apply a typed change log to ``base`` and write table, outcomes and rejects."""
    start = last_id(base) if start_id is None else start_id
    kinds = checkpointed(change_kinds(changes))
    result = evaluate_changes(base, kinds, start)
    outcomes = result["outcomes"].join(kinds.select("seq", "op"), "seq").select(
        "seq", "op", "id", "outcome"
    )
    rejects = kinds.filter(F.col("kind") == "rejected").select(
        "seq", "op", "id", "name", "age",
        F.when(~F.coalesce(F.col("op").isin("insert", "update", "delete"), F.lit(False)),
               F.lit("unknown_op"))
        .when(F.col("op") == "delete", F.lit("missing_id"))
        .when(F.col("name").isNull() | F.col("age").isNull(), F.lit("missing_field"))
        .otherwise(F.lit("missing_id")).alias("reason"),
    )
    inserts = kinds.filter(F.col("kind") == "insert").count()
    _write_run(spark, out_dir, result["table"], outcomes, rejects, start + inserts)
    return read_run(spark, out_dir)


def apply_request_log(spark: SparkSession, base: DataFrame, requests: DataFrame, out_dir: str,
                      start_id: int | None = None) -> dict[str, DataFrame]:
    """Replay a request log against ``base``: validate, apply, answer reads, write."""
    start = last_id(base) if start_id is None else start_id
    kinds = checkpointed(request_kinds(requests))
    result = evaluate_changes(base, kinds, start)
    outcomes = request_outcomes(kinds, result["outcomes"])
    rejects = kinds.filter(F.col("kind") == "rejected").select("seq", "method", "id", "reason")
    inserts = kinds.filter(F.col("kind") == "insert").count()
    _write_run(spark, out_dir, result["table"], outcomes, rejects, start + inserts)
    return read_run(spark, out_dir)


def request_outcomes(kinds: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``seq, method, user_id, outcome``: user_id is the new id or the path id."""
    return outcomes.join(kinds.select("seq", "method"), "seq").select(
        "seq", "method", F.col("id").alias("user_id"), "outcome"
    )


def read_run(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    return {
        "table": VersionedTable(spark, f"{out_dir}/users").read(USERS_SCHEMA),
        "outcomes": spark.read.parquet(f"{out_dir}/outcomes"),
        "rejects": spark.read.parquet(f"{out_dir}/rejects"),
    }
