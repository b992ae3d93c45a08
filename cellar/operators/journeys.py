"""How customers stay, return and come to purchase, from all their recorded activities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.operators.history import activity_events
from cellar.operators.ordered import previous_in_order, seq_span
from cellar.session import checkpoint_root

PURCHASE = "PURCHASE"
#: Sketches of 2^14 registers: 16 KB at most, with a standard error of 0.8%.
SKETCH_SIZE = 14


def retention(puts: DataFrame, families: list[str]) -> DataFrame:
    """Customers active in each month after the month of their first activity.

    Returns ``cohort_month, months_later, cohort_size, active_customers``.  Each
    customer is first reduced to the set of their active months, which tasks
    build before the shuffle, so a customer with a huge history is no burden.
    """
    events = activity_events(puts, families).filter("client_ts IS NOT NULL")
    months = events.groupBy("row_key").agg(
        F.collect_set(F.trunc(F.to_date("client_ts"), "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_later", size.alias("cohort_size"), "active_customers")


def daily_customer_sketches(puts: DataFrame, families: list[str]) -> DataFrame:
    """A distinct-count sketch of the customers active on each date: ``activity_date, customers``."""
    events = activity_events(puts, families).filter("client_ts IS NOT NULL")
    return events.groupBy(F.to_date("client_ts").alias("activity_date")).agg(
        F.hll_sketch_agg("row_key", F.lit(SKETCH_SIZE)).alias("customers"))


def customers_in_periods(sketches: DataFrame) -> DataFrame:
    """Estimated distinct customers of every period between two dates that have a sketch.

    Each sketch is dealt to the dates that a period ending on its own date can
    begin on; from each first date the sketches then merge one day at a time.
    The work depends on the number of dates alone, not on that of customers.
    """
    dates = sketches.agg(F.collect_set("activity_date").alias("dates"))
    # One row holding the calendar dates.
    dealt = sketches.join(F.broadcast(dates)).select(
        F.explode(F.filter("dates", lambda d: d <= F.col("activity_date"))).alias("from_date"),
        F.col("activity_date").alias("to_date"), "customers")
    so_far = Window.partitionBy("from_date").orderBy("to_date").rowsBetween(Window.unboundedPreceding, 0)
    merged = dealt.select("from_date", "to_date", F.hll_union_agg("customers").over(so_far).alias("merged"))
    return merged.select("from_date", "to_date", F.hll_sketch_estimate("merged").alias("customers"))


def journey_steps(puts: DataFrame, families: list[str]) -> DataFrame:
    """How often journeys step from one activity type to the next: ``origin, target, steps``.

    A journey begins anew after each purchase.  A NULL origin is the start of a
    journey, a NULL target its end without a purchase.
    """
    events = activity_events(puts, families).select("row_key", "seq", "value")
    steps = previous_in_order(events, ["row_key"], "seq", ["value"], span=seq_span(puts.select("seq")))
    steps = steps.select(F.when(F.col("prev_value") != PURCHASE, F.col("prev_value")).alias("origin"),
                         F.col("value").alias("target"))
    ends = events.groupBy("row_key").agg(F.max_by("value", "seq").alias("origin")).filter(F.col("origin") != PURCHASE)
    return steps.unionByName(ends.select("origin", F.lit(None).cast("string").alias("target"))).groupBy(
        "origin", "target").agg(F.count(F.lit(1)).alias("steps"))


def removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Per activity type, the part of all purchases that would be lost without it, and its share.

    A walk that avoids a type loses exactly the walks that reach it and then a
    purchase, so one inverse of the step matrix gives the effect of every type.
    """
    types = sorted((set(steps["origin"].dropna()) | set(steps["target"].dropna())) - {PURCHASE})
    place = {None: 0} | {t: i + 1 for i, t in enumerate(types)}
    among, buys = np.zeros((len(place), len(place))), np.zeros(len(place))
    total = np.zeros(len(place))
    for origin, target, n in steps[["origin", "target", "steps"]].itertuples(index=False):
        row = place[None if pd.isna(origin) else origin]
        total[row] += n
        if target == PURCHASE:
            buys[row] += n
        elif not pd.isna(target):
            among[row, place[target]] += n
    if not buys.sum():
        return pd.DataFrame({"activity_type": pd.Series(dtype=object), "effect": pd.Series(dtype=float),
                             "share": pd.Series(dtype=float)})
    visits = np.linalg.inv(np.eye(len(place)) - among / total[:, None])
    purchase = visits @ (buys / total)
    reached = visits[0] / np.diag(visits)
    effect = (reached * purchase / purchase[0])[1:]
    share = effect / effect.sum() if effect.sum() else effect
    return pd.DataFrame({"activity_type": types, "effect": effect, "share": share})


def purchase_attribution(puts: DataFrame, families: list[str]) -> DataFrame:
    """``activity_type, effect, share``: how much each type of activity contributes to purchases.

    The steps are counted in parallel; one task then solves the equations of the
    resulting graph, whose size is the square of the number of activity types.
    """
    return journey_steps(puts, families).groupBy().applyInPandas(
        removal_effects, "activity_type string, effect double, share double")


def purchase_paths(history: DataFrame, least_share: float = 0.005, least: int = 2) -> DataFrame:
    """Lists of two or more products that customers purchase in that order: ``products, customers``.

    ``history`` is what :func:`cellar.operators.history.activity_history` returns.
    A path counts when ``least`` customers, and ``least_share`` of all who
    purchased, follow it.  Products that fewer customers purchased cannot be on
    a path and are removed before the purchases of a customer are put in order.
    """
    checkpoint_root(history.sparkSession)
    bought = history.filter((F.col("activity_type") == PURCHASE) & F.col("product").isNotNull()).select(
        "customer_id", "seq", "product").checkpoint()
    customers = bought.select("customer_id").distinct().count()
    needed = max(least, int(np.ceil(round(customers * least_share, 6))))
    common = bought.select("product", "customer_id").distinct().groupBy("product").count().filter(
        F.col("count") >= needed).select("product")
    lists = bought.join(common, "product").groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "product"))).alias("bought"))
    lists = lists.select(F.transform("bought", lambda b: F.array(b["product"])).alias("sequence")).checkpoint()
    total = lists.count()
    if total < needed:
        return history.sparkSession.createDataFrame([], "products array<string>, customers bigint")
    # Half a customer less, so that rounding cannot raise the number needed.
    miner = PrefixSpan(minSupport=(needed - 0.5) / total, maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(lists).filter(F.size("sequence") > 1)
    return found.select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers"))
