"""The column-family table: cell events, last-write-wins state and row reads.

Representation
--------------
* **Events**: ``row_key, family, qualifier, seq, present, value``.  A valid
  put is ``present = true`` with its value; a delete is ``present = false``.
* **State**: one row per cell holding the event with the highest ``seq``
  (a delete leaves a tombstone).  Because the winner is a maximum, merging a
  state with more events is associative, commutative and idempotent: applying
  batches one by one, all at once, twice, or out of order gives one answer.
* **Family rows**: one row per row key with one ``MAP<STRING,STRING>`` column
  per family, holding the present cells.  Reads by key, value filters and the
  relational view work on these rows without a shuffle.

Scale notes: the state is one partial-then-final aggregation keyed by cell,
so a hot row key is reduced map-side before the shuffle; family rows group
the (much smaller) state by row key, where each group holds at most one
entry per qualifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.functions.cells import CELL_KEY, put_reject_reason, valid_put

CELL_COLUMNS = CELL_KEY + ["value"]


# ---------------------------------------------------------------- events


def put_rejects(puts: DataFrame, families: list[str]) -> DataFrame:
    """Cell puts that cannot be applied, one row per distinct seq, with a reason."""
    return (
        puts.withColumn("reason", put_reject_reason(families))
        .filter(F.col("reason").isNotNull())
        .select("seq", "batch_id", "row_key", "family", "qualifier", "reason")
        .dropDuplicates(["seq"])
    )


def valid_puts(puts: DataFrame, families: list[str]) -> DataFrame:
    """The puts that change the table (repeated deliveries are kept)."""
    return puts.filter(valid_put(families))


def unique_valid_puts(puts: DataFrame, families: list[str]) -> DataFrame:
    """Valid puts with each repeated delivery counted once (copies share a seq)."""
    return valid_puts(puts, families).dropDuplicates(["seq"])


def cell_events(puts: DataFrame, deletes: DataFrame | None, families: list[str]) -> DataFrame:
    """Valid puts and deletes as one event frame.

    Repeated deliveries need no removal here: a copy has the same seq, so it
    cannot change which event is the latest.  Deletes of undeclared families
    can never match a put and are dropped early.
    """
    put_events = valid_puts(puts, families).select(
        *CELL_KEY, "seq", F.lit(True).alias("present"), "value"
    )
    if deletes is None:
        return put_events
    family_ok = F.col("family").isin(families) if families else F.lit(False)
    delete_events = deletes.filter(family_ok & F.col("row_key").isNotNull()).select(
        *CELL_KEY, "seq", F.lit(False).alias("present"), F.lit(None).cast("string").alias("value")
    )
    return put_events.unionByName(delete_events)


def cell_state(events: DataFrame) -> DataFrame:
    """Latest event per cell: ``row_key, family, qualifier, seq, present, value``.

    ``events`` may also be a previous state: its rows are events too.
    """
    winner = F.max(F.struct("seq", "present", "value")).alias("w")
    return events.groupBy(*CELL_KEY).agg(winner).select(
        *CELL_KEY, "w.seq", "w.present", "w.value"
    )


def merge_state(state: DataFrame, events: DataFrame) -> DataFrame:
    """Apply more events to a state; replaying events already applied is a no-op."""
    return cell_state(state.select(*CELL_KEY, "seq", "present", "value").unionByName(events))


def present_cells(state: DataFrame) -> DataFrame:
    """The cells that hold a value: ``row_key, family, qualifier, value``."""
    return state.filter(F.col("present")).select(*CELL_COLUMNS)


def apply_puts(puts: DataFrame, families: list[str]) -> DataFrame:
    """Every valid put applied to an empty table; the highest seq wins per cell."""
    return present_cells(cell_state(cell_events(puts, None, families)))


def apply_puts_then_deletes(puts: DataFrame, deletes: DataFrame, families: list[str]) -> DataFrame:
    """All puts applied, then every named cell removed whatever its seq."""
    cells = apply_puts(puts, families)
    named = deletes.select(*CELL_KEY).dropDuplicates()
    return cells.join(named, CELL_KEY, "left_anti")


def apply_events(puts: DataFrame, deletes: DataFrame, families: list[str]) -> DataFrame:
    """Present cells after every put and delete, the highest seq deciding per cell."""
    return present_cells(cell_state(cell_events(puts, deletes, families)))


def state_as_of(puts: DataFrame, deletes: DataFrame, families: list[str], batch_id: int) -> DataFrame:
    """Present cells once the batches up to ``batch_id`` are applied.

    The batch filter is pushed into both scans.
    """
    return apply_events(
        puts.filter(F.col("batch_id") <= batch_id),
        deletes.filter(F.col("batch_id") <= batch_id),
        families,
    )


# ---------------------------------------------------------------- family rows


def family_rows(cells: DataFrame, families: list[str]) -> DataFrame:
    """Pivot present cells into one row per row key with a map per family.

    A family without cells gives an empty map; only rows with a cell exist.
    """
    maps = [
        F.map_from_entries(
            F.collect_list(F.when(F.col("family") == f, F.struct("qualifier", "value")))
        ).alias(f)
        for f in families
    ]
    return cells.groupBy("row_key").agg(*maps)


def rows_to_cells(rows: DataFrame, families: list[str]) -> DataFrame:
    """Flatten family rows back to ``row_key, family, qualifier, value``."""
    if not families:
        return rows.sparkSession.createDataFrame(
            [], "row_key STRING, family STRING, qualifier STRING, value STRING"
        )
    per_family = rows.unpivot(["row_key"], families, "family", "cells")
    return per_family.select(
        "row_key", "family", F.explode("cells").alias("qualifier", "value")
    )


def get_rows(rows: DataFrame, keys: DataFrame, families: list[str],
             only: list[str] | None = None) -> DataFrame:
    """Cells of the rows named in ``keys`` (a frame with ``row_key``).

    ``only`` limits the families returned; a key whose row has no cell in
    them gives nothing.  The keys, which may repeat, are semi-joined, so a
    large batch of them shuffles once instead of being shipped to the driver.
    """
    wanted = [f for f in (only or families) if f in families]
    matched = rows.select("row_key", *wanted).join(keys.select("row_key"), "row_key", "left_semi")
    return rows_to_cells(matched, wanted)


def filter_rows_by_cell(rows: DataFrame, family: str, qualifier: str, op: str, value: str,
                        keep_missing: bool = True) -> DataFrame:
    """Keep whole rows whose ``family:qualifier`` cell passes ``op value``.

    Values compare as text in byte order.  A row without the tested cell
    passes when ``keep_missing`` is true, as a single-column value filter
    does by default.
    """
    cell = F.col(family).getItem(qualifier)
    ops = {
        "=": cell == F.lit(value),
        "!=": cell != F.lit(value),
        ">": cell > F.lit(value),
        ">=": cell >= F.lit(value),
        "<": cell < F.lit(value),
        "<=": cell <= F.lit(value),
    }
    return rows.filter(F.coalesce(ops[op], F.lit(keep_missing)))


def rows_without_family(rows: DataFrame, has: str, lacks: str, fields: list[str]) -> DataFrame:
    """Rows with a cell in family ``has`` and none in family ``lacks``."""
    picked = [F.col(has).getItem(q).alias(q) for q in fields]
    return rows.filter((F.size(has) > 0) & (F.size(lacks) == 0)).select(
        F.col("row_key").alias("customer_id"), *picked
    )


def purge_family_before(rows: DataFrame, family: str, qualifier: str, cutoff: str,
                        families: list[str]) -> tuple[DataFrame, DataFrame]:
    """Empty ``family`` in rows whose ``family:qualifier`` is below ``cutoff``.

    Returns ``(purged_rows, removed_cells)``.  Other families stay; a row
    left with no cell disappears.
    """
    obsolete = F.coalesce(F.col(family).getItem(qualifier) < F.lit(cutoff), F.lit(False))
    flagged = rows.withColumn("_obsolete", obsolete)
    removed = rows_to_cells(
        flagged.filter("_obsolete").select("row_key", *families), [family]
    )
    kept = flagged.withColumn(
        family, F.when(F.col("_obsolete"), F.create_map().cast(f"map<string,string>")).otherwise(F.col(family))
    ).drop("_obsolete")
    non_empty = None
    for f in families:
        cond = F.size(f) > 0
        non_empty = cond if non_empty is None else (non_empty | cond)
    return kept.filter(non_empty), removed


def qualifier_stats(cells: DataFrame) -> DataFrame:
    """Per family and qualifier: rows holding it and distinct values."""
    return cells.groupBy("family", "qualifier").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.countDistinct("value").cast("long").alias("distinct_values"),
    )
