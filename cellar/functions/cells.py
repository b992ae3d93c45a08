"""Column expressions for cells and column-family metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]


def declared_families(family_defs: DataFrame, table_name: str) -> list[str]:
    """Families that ``family_defs`` declares for ``table_name``, in a stable order.

    Families are columns of the stored table, so this reads its schema.
    """
    rows = family_defs.filter(F.col("table_name") == table_name).select("family").distinct().collect()
    return sorted(r["family"] for r in rows if r["family"] is not None)


def put_reject_reason(families: list[str]) -> Column:
    """Why a cell put cannot be applied, or NULL for a valid put.

    A put needs a row key, one of the declared families (exact text) and a
    value; the empty string is a value.
    """
    family_ok = F.col("family").isin(families) if families else F.lit(False)
    return (
        F.when(F.col("row_key").isNull(), F.lit("null_key"))
        .when(~family_ok, F.lit("unknown_family"))
        .when(F.col("value").isNull(), F.lit("null_value"))
    )


def valid_put(families: list[str]) -> Column:
    family_ok = F.col("family").isin(families) if families else F.lit(False)
    return F.col("row_key").isNotNull() & F.col("value").isNotNull() & family_ok


def cell_ref_column(cell_ref: str, families: list[str]) -> Column:
    """Column for a view mapping entry: ``:key`` or ``family:qualifier``.

    Reads a qualifier out of a family map; a family the table lacks reads as NULL.
    """
    if cell_ref == ":key":
        return F.col("row_key")
    family, _, qualifier = cell_ref.partition(":")
    if family not in families:
        return F.lit(None).cast("string")
    return F.col(family).getItem(qualifier)


# The activity types the store knows, in upper case.
ACTIVITY_TYPES = ["VIEW", "CLICK", "PURCHASE", "ADD_TO_CART", "RETURN"]


def readable_type(value: Column) -> Column:
    """The canonical type of a type cell, or NULL when it is not one of the known types."""
    canon = F.upper(F.trim(value))
    return F.when(canon.isin(ACTIVITY_TYPES), canon)
