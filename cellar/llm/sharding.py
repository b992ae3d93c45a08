"""Reproducible shuffle of all rows into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.permutation import permuted
from cellar.llm.storage import staged


def row_numbers(rows: DataFrame, order: list[str], name: str = "row_number") -> tuple[DataFrame, int]:
    """Number all rows from 0 without a gap in the order of ``order``; also their count.

    The rows are range-sorted once; a number is the count of rows in earlier
    partitions plus the place within the partition.  Rows that are equal in
    every ordering column are told apart by where they are stored, so that one
    value held by many rows still spreads over partitions.
    """
    at = "__at"
    ordered = rows.withColumn(at, F.monotonically_increasing_id()).sort(*order, at).drop(at)
    placed = staged(
        ordered.select("*", F.spark_partition_id().alias("__part"),
                       F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("__place")),
        "row-numbers",
    )
    counts = placed.groupBy("__part").agg(F.count("*").alias("__rows"))  # a row per partition
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    total = placed.count()
    numbered = placed.join(F.broadcast(starts), "__part").withColumn(name, F.col("__start") + F.col("__place"))
    return numbered.drop("__part", "__place", "__start"), total


def shard_documents(docs: DataFrame, shards: int = 40, key: int = 20260801) -> DataFrame:
    """Assign every document a shard and a gapless slot in it.

    Row numbers (in the order of doc_id, then text checksum) are shuffled by a
    keyed permutation; the shuffled number modulo ``shards`` is the shard and the
    quotient the slot, so shards differ by at most one row.  The same rows, key
    and shard count give the same result on any cluster.

    Returns doc_id, size (UTF-8 bytes plus 16 for the record header),
    text_crc32, law ('rows'), shard, slot and grown_shard (always NULL: another
    shard count is another shuffle).  A NULL text counts as empty, a NULL doc_id
    is a value like any other, repeated rows each get a slot, and an empty
    table gives no rows.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    numbered, total = row_numbers(rows, ["doc_id", "text_crc32", "size"])
    place = permuted(F.col("row_number"), total, key)
    return numbered.withColumn("__at", place).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        F.pmod("__at", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"__at div {int(shards)}").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
