"""The relational view over a family table, and the reports built on it.

The view reads the row key and chosen cells of each family row as named
STRING columns.  It is a projection of the family rows: no shuffle and no
copy, exactly like an external table mapped onto a column store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.functions.cells import cell_ref_column


def view_mapping(column_mappings: DataFrame, view_name: str) -> list[tuple[str, str]]:
    """``(column_name, cell_ref)`` pairs of a view in column order: the schema of the view."""
    rows = (
        column_mappings.filter(F.col("view_name") == view_name)
        .select("col_pos", "column_name", "cell_ref")
        .distinct()
        .collect()
    )
    # Rows sharing a position are copies; keep one per position.
    by_pos = {}
    for r in rows:
        by_pos.setdefault(r["col_pos"], (r["column_name"], r["cell_ref"]))
    return [by_pos[pos] for pos in sorted(by_pos)]


def map_columns(rows: DataFrame, mapping: list[tuple[str, str]], families: list[str]) -> DataFrame:
    """Project family rows through a mapping; an absent cell reads as NULL."""
    return rows.select(*[cell_ref_column(ref, families).alias(name) for name, ref in mapping])


def mapping_select_sql(mapping: list[tuple[str, str]], families: list[str]) -> str:
    """The SELECT list of the mapping, for a catalog view defined in SQL."""
    parts = []
    for name, ref in mapping:
        if ref == ":key":
            expr = "row_key"
        else:
            family, _, qualifier = ref.partition(":")
            if family in families:
                escaped = qualifier.replace("\\", "\\\\").replace("'", "\\'")
                expr = f"`{family}`['{escaped}']"
            else:
                expr = "CAST(NULL AS STRING)"
        parts.append(f"{expr} AS `{name}`")
    return ", ".join(parts)


def view_differences(left: DataFrame, right: DataFrame, key: str, names: tuple[str, str]) -> DataFrame:
    """Each field in which two views with one row per ``key`` disagree.

    Output: ``key``, ``column_name`` and the exact values of both sides under
    ``names``.  A key that one side lacks differs in every column that the other
    side fills, the key's own included.
    """
    both = left.alias("l").join(right.alias("r"), F.col(f"l.{key}") == F.col(f"r.{key}"), "full_outer")
    fields = [F.struct(F.lit(c).alias("column_name"), F.col(f"l.{c}").alias(names[0]), F.col(f"r.{c}").alias(names[1]))
              for c in left.columns]
    compared = both.select(F.coalesce(f"l.{key}", f"r.{key}").alias(key), F.inline(F.array(*fields)))
    return compared.filter(~F.col(names[0]).eqNullSafe(F.col(names[1])))


# ---------------------------------------------------------------- reports


def count_by(view: DataFrame, *columns: str, alias: str = "activity_count") -> DataFrame:
    """Rows per group of exact values; NULL is a group of its own."""
    return view.groupBy(*columns).agg(F.count(F.lit(1)).cast("long").alias(alias))


def purchasers(view: DataFrame, purchase: str = "PURCHASE") -> DataFrame:
    """Customers whose current activity type is exactly ``purchase``."""
    return view.filter(F.col("activity_type") == F.lit(purchase)).select(
        "customer_id", "name", "city", "product"
    )


def product_activity(view: DataFrame) -> DataFrame:
    """Product and activity type of every view row, duplicates kept."""
    return view.select("product", "activity_type")


def purchases_by_city(view: DataFrame, purchase: str = "PURCHASE") -> DataFrame:
    return count_by(
        view.filter(F.col("activity_type") == F.lit(purchase)), "city", alias="purchasers"
    )


def top_counts(frame: DataFrame, key: str, count_alias: str, k: int) -> DataFrame:
    """The ``k`` keys with the highest counts, ties by key in byte order, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition keeps
    its best k), so only k rows per partition reach the final merge.
    """
    best = frame.orderBy(F.col(count_alias).desc(), F.col(key).asc()).limit(k)
    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col(count_alias).desc(), F.col(key).asc())).cast("int"),
    )
    return ranked.select("rank", key, count_alias)


def top_purchased_products(view: DataFrame, k: int = 10, purchase: str = "PURCHASE") -> DataFrame:
    counts = count_by(
        view.filter((F.col("activity_type") == F.lit(purchase)) & F.col("product").isNotNull()),
        "product",
        alias="purchasers",
    )
    return top_counts(counts, "product", "purchasers", k)


def seeded_sample(view: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's key, so the same seed and
    input give the same rows however the data is partitioned or re-run.
    """
    mask = (1 << 53) - 1
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(mask))).cast("double") / float(1 << 53)
    return view.filter(u < F.lit(fraction))
