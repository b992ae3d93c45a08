"""Repair stored customer rows: one row key per customer, typed values, one spelling per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.functions.cells import CELL_KEY
from cellar.functions.text import trimmed

_CLOCK = r"([01][0-9]|2[0-3]):([0-5][0-9])"
ISO_TIME = rf"^([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})[ T]{_CLOCK}:([0-5][0-9](?:\.[0-9]{{1,6}})?)$"
DAY_FIRST_TIME = rf"^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) {_CLOCK}$"


def repaired_cells(state: DataFrame) -> DataFrame:
    """The present cells with each row under its key in upper case, without white space around it.

    ``state`` is what :func:`cellar.operators.cells.cell_state` returns.  Where rows
    with different spellings of a key hold the same cell, the latest value stays.
    """
    cells = state.filter("present").select(
        F.upper(trimmed(F.col("row_key"))).alias("row_key"), *CELL_KEY[1:], "seq", "value")
    return cells.groupBy(*CELL_KEY).agg(F.max_by("value", "seq").alias("value"))


def stated_time(text: Column) -> Column:
    """The time that a text states, as it stands there; NULL for other texts and times that do not exist."""
    def part(pattern: str, i: int, kind: str = "int") -> Column:
        return F.regexp_extract(text, pattern, i).cast(kind)

    iso = F.try_make_timestamp_ntz(*[part(ISO_TIME, i) for i in range(1, 6)], part(ISO_TIME, 6, "decimal(16,6)"))
    day_first = F.try_make_timestamp_ntz(
        *[part(DAY_FIRST_TIME, i) for i in (3, 2, 1, 4, 5)], F.lit(0).cast("decimal(16,6)"))
    return F.when(text.rlike(ISO_TIME), iso).when(text.rlike(DAY_FIRST_TIME), day_first)


def typed_activities(view: DataFrame) -> DataFrame:
    """The activity view with real times, upper-case types and the most common spelling of each city.

    Keeps every row and adds ``activity_timestamp`` as it was, so that unreadable
    times can be set aside.  Cities are one when they differ in case or in white
    space around them; of equally common spellings the first in byte order stays.
    """
    city = trimmed(F.col("city"))
    counts = view.groupBy(city.alias("spelling")).count().filter("spelling <> ''")
    spellings = counts.groupBy(F.lower("spelling").alias("city_key")).agg(
        F.min(F.struct((-F.col("count")).alias("less"), "spelling"))["spelling"].alias("city"))
    kind = F.upper(trimmed(F.col("activity_type")))
    rows = view.select(
        "customer_id", "name", F.lower(city).alias("city_key"), "product", F.nullif(kind, F.lit("")).alias("activity_type"),
        stated_time(trimmed(F.col("activity_timestamp"))).alias("activity_time"), "activity_timestamp")
    return rows.join(spellings, "city_key", "left").select(
        "customer_id", "name", "city", "product", "activity_type", "activity_time", "activity_timestamp")
