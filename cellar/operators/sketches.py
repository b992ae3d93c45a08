"""Estimates over the write history: distinct customers, frequent products, time quantiles.

Each estimate is one partial-then-final aggregation, so a hot key (a city
or product holding a large share of the writes) is reduced map-side and
only fixed-size summaries cross the shuffle:

* distinct customers per city use HyperLogLog++ sketches
  (``approx_count_distinct``), a few kilobytes per group whatever the count;
* frequent products are counted by a grouped count (partial counts per
  task), then kept when their share of all events reaches a support;
* time quantiles use the Greenwald-Khanna summary of ``percentile_approx``,
  whose answers are always values of the input.

Repeated deliveries share a seq; where a count would see them twice they are
removed first with one shuffle on seq, which spreads evenly however skewed
the other keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.cells import unique_valid_puts, valid_puts

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _cell_puts(puts: DataFrame, families: list[str], family: str, qualifier: str,
               unique: bool) -> DataFrame:
    pick = valid_puts if not unique else unique_valid_puts
    return pick(puts.filter((F.col("family") == family) & (F.col("qualifier") == qualifier)), families)


def customers_per_value(puts: DataFrame, families: list[str], family: str, qualifier: str,
                        value_alias: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct row keys that ever held each exact value of a cell.

    A repeated delivery repeats its row key, so it cannot change a distinct
    count and needs no removal.  ``rsd`` is the sketch's relative standard
    deviation; small counts are exact (the sketch starts as a sparse list).
    """
    writes = _cell_puts(puts, families, family, qualifier, unique=False)
    return writes.groupBy(F.col("value").alias(value_alias)).agg(
        F.approx_count_distinct("row_key", rsd).cast("long").alias("customers")
    )


def frequent_values(puts: DataFrame, families: list[str], family: str, qualifier: str,
                    value_alias: str, support: float = 0.01) -> DataFrame:
    """Values holding at least ``support`` of the cell's distinct writes, with their counts.

    Counts are grouped counts of the distinct writes (partial counts per
    task), so each reported count is exact.  The per-value counts are cached
    and summed once on the driver as a single number, the threshold.
    """
    writes = _cell_puts(puts, families, family, qualifier, unique=True)
    counts = writes.groupBy(F.col("value").alias(value_alias)).agg(
        F.count(F.lit(1)).cast("long").alias("events_estimate")
    ).cache()
    total = counts.agg(F.sum("events_estimate").alias("n")).first()["n"] or 0
    return counts.filter(F.col("events_estimate") >= F.lit(float(total) * support))


def time_quantiles(puts: DataFrame, families: list[str], column: str = "client_ts",
                   quantiles: list[float] | None = None, accuracy: int = 10000) -> DataFrame:
    """``q`` and the estimated ``column`` value at each quantile of the distinct valid puts.

    The rank error is at most ``1 / accuracy``; each answer is an input value.
    """
    qs = quantiles or QUANTILES
    values = unique_valid_puts(puts, families).filter(F.col(column).isNotNull())
    estimate = values.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return estimate.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.v").alias(column)
    )
