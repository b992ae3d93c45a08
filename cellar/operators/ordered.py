"""Ordered per-key operations that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task.  When a single key holds a large share of the data, that task holds it
all.  The helpers here split each key's rows into sequence ranges
(``key, bucket``), work inside each range in parallel, and then stitch the
ranges together through a small per-range summary whose size per key is at
most the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.session import checkpoint_root

DEFAULT_BUCKETS = 4096


def hot_values(df: DataFrame, key: str, share: float = 0.01) -> list:
    """The values of ``key`` that more than ``share`` of the rows have: fewer than 1 / share."""
    least = df.count() * share
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[key] for r in counts.filter(F.col("n") > least).select(key).collect()]


def join_unique(rows: DataFrame, table: DataFrame, key: str, hot: list) -> DataFrame:
    """Left join with a ``table`` that has one row per ``key``, however many ``rows`` share one.

    The rows of the ``hot`` values (see :func:`hot_values`) stay where they are:
    the few rows of ``table`` that they need are broadcast.
    """
    if not hot:
        return rows.join(table, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    rest = rows.filter(~is_hot).join(table, key, "left")
    return rest.unionByName(rows.filter(is_hot).join(F.broadcast(table.filter(is_hot)), key, "left"))


def seq_span(*frames: DataFrame, order: str = "seq") -> tuple[int | None, int | None]:
    """Smallest and largest ``order`` over ``frames``: one scan of that column each."""
    lows, highs = [], []
    for df in frames:
        row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
        if row["lo"] is not None:
            lows.append(int(row["lo"]))
            highs.append(int(row["hi"]))
    return (min(lows), max(highs)) if lows else (None, None)


def _bucketed(df: DataFrame, order: str, buckets: int,
              span: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Add ``_bucket``: equal-width ranges of ``order`` over its whole span.

    ``span`` may be any range covering the values (for example the range of
    the raw log the frame was derived from); without it one pass finds it.
    """
    lo, hi = span if span is not None else seq_span(df, order=order)
    if lo is None:
        return df.withColumn("_bucket", F.lit(0).cast("long"))
    width = max(1, (int(hi) - int(lo)) // buckets + 1)
    return df.withColumn("_bucket", F.floor((F.col(order) - F.lit(int(lo))) / F.lit(width)).cast("long"))


def previous_in_order(df: DataFrame, keys: list[str], order: str, columns: list[str],
                      prefix: str = "prev_", buckets: int = DEFAULT_BUCKETS,
                      span: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each column: the value on the previous row of the
    same key in ``order`` (NULL on a key's first row), plus ``has_prev``.

    ``order`` must be unique within a key.  Equivalent to ``lag`` over
    ``partitionBy(keys).orderBy(order)``, computed without a per-key task.
    """
    work = _bucketed(df, order, buckets, span)
    part = keys + ["_bucket"]
    w_in = Window.partitionBy(*part).orderBy(order)
    packed = F.struct(F.lit(True).alias("_has"), *[F.col(c) for c in columns])
    work = work.withColumn("_prev_in", F.lag(packed).over(w_in))

    # Last row of every (key, bucket), then the previous non-empty bucket's last row.
    summary = work.groupBy(*part).agg(F.max_by(packed, F.col(order)).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.withColumn("_prev_bucket", F.lag("_last").over(w_b)).select(
        *part, "_prev_bucket"
    )
    joined = work.join(summary, part, "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    out = joined.withColumn("_prev", prev)
    out = out.select(
        *[c for c in df.columns],
        F.coalesce(F.col("_prev._has"), F.lit(False)).alias("has_prev"),
        *[F.col(f"_prev.{c}").alias(f"{prefix}{c}") for c in columns],
    )
    return out


def last_known(df: DataFrame, keys: list[str], order: str, columns: list[str], prefix: str = "last_",
               buckets: int = DEFAULT_BUCKETS, span: tuple[int | None, int | None] | None = None,
               hot: tuple[str, list] | None = None, once: str | None = None) -> DataFrame:
    """Add ``last_<c>`` for each column: its latest non-NULL value of the same key,
    up to and including the row, in ``order``.

    Split into ranges like :func:`previous_in_order`, so that no key has a task of its own.
    ``hot`` names one of the keys and its values with very many rows (see :func:`hot_values`):
    then only their rows are split, and those of all other keys are dealt out just once.
    ``once`` names a flag: rows that have it and are equal in key and ``order`` are copies, of
    which one is kept.
    """
    is_hot = F.lit(True) if hot is None else F.coalesce(F.col(hot[0]).isin(hot[1]), F.lit(False))
    work = _bucketed(df, order, buckets, span).withColumn("_bucket", F.when(is_hot, F.col("_bucket")).otherwise(-1))
    part = keys + ["_bucket"]
    in_order = Window.partitionBy(*part).orderBy(order)
    up_to = in_order.rowsBetween(Window.unboundedPreceding, 0)
    inside = work.select("*", *[F.last(c, ignorenulls=True).over(up_to).alias(f"_in_{c}") for c in columns])
    if once:
        flagged = F.max(F.when(F.col(once), F.col(order))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        inside = inside.withColumn("_flagged", flagged).filter(
            ~F.col(once) | F.col("_flagged").isNull() | (F.col("_flagged") < F.col(order)))
    if hot is not None and not hot[1]:
        return inside.select(*df.columns, *[F.col(f"_in_{c}").alias(f"{prefix}{c}") for c in columns])

    ends = work.filter(is_hot).groupBy(*part).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_end_{c}") for c in columns])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ends.select(*part, *[
        F.last(f"_end_{c}", ignorenulls=True).over(before).alias(f"_before_{c}") for c in columns])
    return inside.join(earlier, part, "left").select(
        *df.columns, *[F.coalesce(f"_in_{c}", f"_before_{c}").alias(f"{prefix}{c}") for c in columns])


def dense_positions(df: DataFrame, order: str, start: int, out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` (unique) and add ``start``.

    Range-partitions on ``order`` and sorts each range, so a row's place in
    its range is the low 33 bits of ``monotonically_increasing_id`` and the
    range is the high bits.  The numbered rows are checkpointed once: range
    bounds come from a sample, so the counts and the rows must be read from
    the same materialised ranges.  Counts per range become offsets (one small
    row per range, broadcast), which are added to each row's place.  One
    shuffle; no step gathers the rows into one task.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    ranged = (
        df.repartitionByRange(n, order)
        .sortWithinPartitions(order)
        .withColumn("_mid", mid)
        .withColumn("_range", F.shiftrightunsigned(F.col("_mid"), 33))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint()
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    # One row per range partition: bounded by the partition count.
    numbered = ranged.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(
        out, (F.lit(start) + F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_range", "_local", "_offset", "_mid")
