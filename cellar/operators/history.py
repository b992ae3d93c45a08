"""Analytics over the write history of the column-family table.

These read the put and delete logs themselves rather than the current state:
how many activities were ever recorded, how customers moved between cities,
which writes won despite an older device clock, how the table grew batch by
batch, and what each delete actually removed.

Counting queries treat a repeated delivery (rows sharing a seq) once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.functions.cells import CELL_KEY
from cellar.operators.cells import unique_valid_puts, valid_puts
from cellar.operators.ordered import hot_values, last_known, previous_in_order, seq_span
from cellar.operators.views import top_counts
from cellar.session import checkpoint_root


# What an activity is shown with: cells of the same row as they stood at that moment.
CONTEXT_CELLS = {"product": ("activity", "product"), "name": ("profile", "name"), "city": ("profile", "city")}


def activity_events(puts: DataFrame, families: list[str]) -> DataFrame:
    """Every distinct valid put to ``activity:type``: one recorded activity each."""
    return unique_valid_puts(
        puts.filter((F.col("family") == "activity") & (F.col("qualifier") == "type")), families
    )


def event_counts_by_type(puts: DataFrame, families: list[str]) -> DataFrame:
    return activity_events(puts, families).groupBy(F.col("value").alias("activity_type")).agg(
        F.count(F.lit(1)).cast("long").alias("events")
    )


def daily_type_counts(puts: DataFrame, families: list[str]) -> DataFrame:
    """Activities per calendar day of the device clock (as stored) and type."""
    return (
        activity_events(puts, families)
        .filter(F.col("client_ts").isNotNull())
        .groupBy(F.to_date("client_ts").alias("activity_date"), F.col("value").alias("activity_type"))
        .agg(F.count(F.lit(1)).cast("long").alias("events"))
    )


def write_summary(puts: DataFrame, families: list[str]) -> DataFrame:
    """Per row key: valid puts, activities, first and last device time."""
    is_activity = (F.col("family") == "activity") & (F.col("qualifier") == "type")
    return unique_valid_puts(puts, families).groupBy("row_key").agg(
        F.count(F.lit(1)).cast("long").alias("puts"),
        F.count(F.when(is_activity, F.lit(1))).cast("long").alias("activities"),
        F.min("client_ts").alias("first_seen"),
        F.max("client_ts").alias("last_seen"),
    )


def city_moves(puts: DataFrame, families: list[str]) -> DataFrame:
    """Customers whose recorded city changed: moves, first and last city.

    A move is a city put whose value differs from the previous city put of the
    same row key.  The previous put is found per seq range, so a row key with
    a huge history does not land in one task.
    """
    cities = unique_valid_puts(
        puts.filter((F.col("family") == "profile") & (F.col("qualifier") == "city")), families
    ).select("row_key", "seq", "value")
    with_prev = previous_in_order(cities, ["row_key"], "seq", ["value"], span=seq_span(puts.select("seq")))
    moved = F.col("has_prev") & ~F.col("prev_value").eqNullSafe(F.col("value"))
    summary = with_prev.groupBy("row_key").agg(
        F.count(F.when(moved, F.lit(1))).cast("long").alias("moves"),
        F.min_by("value", "seq").alias("first_city"),
        F.max_by("value", "seq").alias("last_city"),
    )
    return summary.filter(F.col("moves") > 0)


def _is_cell(family: str, qualifier: str) -> Column:
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def activity_history(puts: DataFrame, deletes: DataFrame, families: list[str]) -> DataFrame:
    """Every recorded activity with the product, name and city of its customer at that moment.

    Output: ``seq, customer_id, activity_type, product, name, city, client_ts``.
    Later puts and deletes never change a row.  The latest value of each cell is
    carried forward in order of seq; a customer with a huge history is spread by seq range.
    """
    activity = _is_cell("activity", "type")
    context = reduce(lambda a, b: a | b, [_is_cell(*cell) for cell in CONTEXT_CELLS.values()])
    columns = ["row_key", "family", "qualifier", "seq", "value", "client_ts"]
    removed = deletes.filter(context & F.col("row_key").isNotNull()).select(
        *columns[:4], F.lit(None).cast("string").alias("value"),
        F.lit(None).cast(puts.schema["client_ts"].dataType).alias("client_ts"))
    # Repeated deliveries leave the values as they are, so only copies of an activity are dropped, once in order.
    events = valid_puts(puts.filter(activity | context), families).select(*columns).unionByName(removed)
    # A delete is a struct holding NULL: known to be absent, unlike a cell not named by the event.
    cells = events.select(
        "row_key", "seq", "value", "client_ts", activity.alias("is_activity"),
        *[F.when(_is_cell(*cell), F.struct("value")).alias(name) for name, cell in CONTEXT_CELLS.items()])
    span = seq_span(puts.select("seq"), deletes.select("seq"))
    known = last_known(cells, ["row_key"], "seq", list(CONTEXT_CELLS), span=span,
                       hot=("row_key", hot_values(puts, "row_key")), once="is_activity")
    return known.filter("is_activity").select(
        "seq", F.col("row_key").alias("customer_id"), F.col("value").alias("activity_type"),
        *[F.col(f"last_{name}.value").alias(name) for name in CONTEXT_CELLS], "client_ts")


def product_funnel(history: DataFrame) -> DataFrame:
    """Per product: customers who viewed it, of those who then clicked it, of those who then bought it.

    ``history`` is what :func:`activity_history` returns; steps follow each other by seq.
    """
    checkpoint_root(history.sparkSession)
    kind, pair = F.col("activity_type"), ["product", "customer_id"]
    steps = history.filter(F.col("product").isNotNull() & kind.isin("VIEW", "CLICK", "PURCHASE")).select(
        *pair, "seq", "activity_type")
    span, hot = seq_span(steps), ("customer_id", hot_values(steps, "customer_id"))
    viewed = last_known(steps.withColumn("view", F.when(kind == "VIEW", True)), pair, "seq", ["view"], span=span, hot=hot)
    viewed = viewed.filter("last_view").select(*pair, "seq", "activity_type").checkpoint()
    clicked = last_known(viewed.withColumn("click", F.when(kind == "CLICK", True)), pair, "seq", ["click"], span=span, hot=hot)
    customers = clicked.groupBy(*pair).agg(
        F.max(kind == "CLICK").alias("clicked"),
        F.max((kind == "PURCHASE") & F.col("last_click").isNotNull()).alias("bought"))
    return customers.groupBy("product").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if("clicked").alias("clickers"), F.count_if("bought").alias("buyers"))


def top_writers(puts: DataFrame, families: list[str], k: int = 20) -> DataFrame:
    counts = unique_valid_puts(puts, families).groupBy("row_key").agg(
        F.count(F.lit(1)).cast("long").alias("puts")
    )
    return top_counts(counts, "row_key", "puts", k)


def late_winning_puts(puts: DataFrame, families: list[str]) -> DataFrame:
    """Cells whose winning (highest seq) put carries an older device time than
    another put to the same cell."""
    per_cell = valid_puts_per_cell(puts, families)
    return per_cell.filter(
        F.col("winner_client_ts").isNotNull() & (F.col("latest_client_ts") > F.col("winner_client_ts"))
    )


def valid_puts_per_cell(puts: DataFrame, families: list[str]) -> DataFrame:
    """Per cell: the winning put's seq and device time, and the latest device time."""
    # Copies of a put share its seq and device time, so they cannot change
    # either maximum; no de-duplication pass is needed.
    return valid_puts(puts, families).groupBy(*CELL_KEY).agg(
        F.max(F.struct("seq", "client_ts")).alias("w"),
        F.max("client_ts").alias("latest_client_ts"),
    ).select(
        *CELL_KEY,
        F.col("w.seq").alias("winner_seq"),
        F.col("w.client_ts").alias("winner_client_ts"),
        "latest_client_ts",
    )


def repeated_deliveries(logs: dict[str, DataFrame]) -> DataFrame:
    """Per change log: rows stored, distinct seq and the difference."""
    frames = [
        df.agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.countDistinct("seq").cast("long").alias("distinct_seq"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_seq")
        for name, df in logs.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumn("repeated_rows", F.col("row_count") - F.col("distinct_seq"))


def batch_state_summary(puts: DataFrame, deletes: DataFrame, families: list[str]) -> DataFrame:
    """Size of the table after each arrival batch, without rebuilding it per batch.

    Per cell and batch, the batch's last event decides the cell's presence
    until the cell's next batch with an event.  Changes in presence are summed
    per batch and accumulated over batches; a row counts as live while its
    number of present cells is above zero.  Windows here run per cell or per
    row over at most one row per batch.
    """
    checkpoint_root(puts.sparkSession)
    # A repeated delivery cannot change which event of a cell is the latest, so
    # only the counts of puts and deletes look at distinct seqs.  The cell and
    # the row totals both read the cell changes, which are checkpointed once.
    valid = valid_puts(puts, families)
    family_ok = F.col("family").isin(families) if families else F.lit(False)
    events = valid.select(*CELL_KEY, "batch_id", "seq", F.lit(1).alias("present")).unionByName(
        deletes.filter(family_ok).select(*CELL_KEY, "batch_id", "seq", F.lit(0).alias("present"))
    )
    per_batch = events.groupBy(*CELL_KEY, "batch_id").agg(
        F.max(F.struct("seq", "present")).getField("present").alias("present")
    )
    w_cell = Window.partitionBy(*CELL_KEY).orderBy("batch_id")
    cell_delta = per_batch.withColumn(
        "delta", F.col("present") - F.coalesce(F.lag("present").over(w_cell), F.lit(0))
    ).filter(F.col("delta") != 0).checkpoint()

    row_delta = cell_delta.groupBy("row_key", "batch_id").agg(F.sum("delta").alias("d"))
    w_row = Window.partitionBy("row_key").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    row_counts = row_delta.withColumn("n", F.sum("d").over(w_row)).withColumn(
        "was", F.col("n") - F.col("d")
    )
    row_change = row_counts.select(
        "batch_id",
        (F.when((F.col("n") > 0) & (F.col("was") == 0), 1)
         .when((F.col("n") == 0) & (F.col("was") > 0), -1)
         .otherwise(0)).alias("rows_delta"),
    )

    batches = puts.select("batch_id").union(deletes.select("batch_id")).distinct()
    cells_by_batch = cell_delta.groupBy("batch_id").agg(F.sum("delta").alias("cells_delta"))
    rows_by_batch = row_change.groupBy("batch_id").agg(F.sum("rows_delta").alias("rows_delta"))
    puts_by_batch = valid.select("batch_id", "seq").distinct().groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("long").alias("puts_applied"))
    deletes_by_batch = deletes.groupBy("batch_id").agg(
        F.countDistinct("seq").cast("long").alias("deletes_applied")
    )
    # One row per batch from here on: the running totals are over the batch list.
    per = (
        batches.join(cells_by_batch, "batch_id", "left")
        .join(rows_by_batch, "batch_id", "left")
        .join(puts_by_batch, "batch_id", "left")
        .join(deletes_by_batch, "batch_id", "left")
        .fillna(0, ["cells_delta", "rows_delta", "puts_applied", "deletes_applied"])
    )
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "batch_id",
        F.sum("rows_delta").over(running).cast("long").alias("live_rows"),
        F.sum("cells_delta").over(running).cast("long").alias("live_cells"),
        "puts_applied",
        "deletes_applied",
    )


def delete_effects(puts: DataFrame, deletes: DataFrame, families: list[str]) -> DataFrame:
    """For each distinct delete: did the cell hold a value just before it, and which.

    Only cells that some delete names can answer, so the puts are first
    semi-joined with those cells; the ordered step then sees only their history.
    """
    dels = deletes.dropDuplicates(["seq"]).select(
        *CELL_KEY, "seq", "batch_id", F.lit(False).alias("is_put"), F.lit(None).cast("string").alias("value")
    )
    deleted_puts = puts.join(deletes.select(*CELL_KEY), CELL_KEY, "left_semi")
    valid = unique_valid_puts(deleted_puts, families).select(
        *CELL_KEY, "seq", F.lit(None).cast("long").alias("batch_id"),
        F.lit(True).alias("is_put"), "value",
    )
    events = valid.unionByName(dels)
    span = seq_span(puts.select("seq"), deletes.select("seq"))
    with_prev = previous_in_order(events, CELL_KEY, "seq", ["is_put", "value"], span=span)
    removed = F.coalesce(F.col("prev_is_put"), F.lit(False))
    return with_prev.filter(~F.col("is_put")).select(
        "seq", "batch_id", *CELL_KEY,
        removed.alias("removed"),
        F.when(removed, F.col("prev_value")).alias("removed_value"),
    )


def batch_cell_changes(puts: DataFrame, deletes: DataFrame, families: list[str]) -> DataFrame:
    """The change feed of the table: per arrival batch, the cells it added, changed or removed.

    A cell's state after a batch is decided by its last event in that batch
    (events applied as the batch job applies them); a batch without events
    for the cell leaves it as it was.  Output: ``batch_id, row_key, family,
    qualifier, change`` (``added``, ``changed`` or ``removed``), ``old_value``
    and ``new_value``.  A put repeating the current value, or a delete of an
    absent cell, is no change.  The ordering window runs per cell over at
    most one row per batch.
    """
    family_ok = F.col("family").isin(families) if families else F.lit(False)
    events = valid_puts(puts, families).select(
        *CELL_KEY, "batch_id", "seq", F.lit(True).alias("present"), "value"
    ).unionByName(
        deletes.filter(family_ok & F.col("row_key").isNotNull()).select(
            *CELL_KEY, "batch_id", "seq", F.lit(False).alias("present"),
            F.lit(None).cast("string").alias("value"),
        )
    )
    per_batch = events.groupBy(*CELL_KEY, "batch_id").agg(
        F.max(F.struct("seq", "present", "value")).alias("w")
    ).select(*CELL_KEY, "batch_id", F.col("w.present").alias("present"), F.col("w.value").alias("value"))
    by_batch = Window.partitionBy(*CELL_KEY).orderBy("batch_id")
    was = per_batch.select(
        "*",
        F.coalesce(F.lag("present").over(by_batch), F.lit(False)).alias("was_present"),
        F.lag("value").over(by_batch).alias("old_value"),
    )
    change = (
        F.when(~F.col("was_present") & F.col("present"), F.lit("added"))
        .when(F.col("was_present") & ~F.col("present"), F.lit("removed"))
        .when(F.col("was_present") & F.col("present") & (F.col("old_value") != F.col("value")), F.lit("changed"))
    )
    return was.select(
        "batch_id", *CELL_KEY, change.alias("change"),
        F.when(F.col("was_present"), F.col("old_value")).alias("old_value"),
        F.when(F.col("present"), F.col("value")).alias("new_value"),
    ).filter(F.col("change").isNotNull())
