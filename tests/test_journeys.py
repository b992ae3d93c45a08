"""Attribution, purchase paths, period estimates and rate changes against brute force."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cellar.operators import journeys as J
from cellar.operators.rates import best_periods, rate_changes
from tests.conftest import rows

PUTS = "seq long, batch_id long, row_key string, family string, qualifier string, value string, client_ts timestamp_ntz"
FAMILIES = ["profile", "activity"]


def activity_puts(spark, events):
    """Made-up puts to activity:type from (row key, type, time), each delivered twice."""
    puts = [(i, 0, key, "activity", "type", kind, at) for i, (key, kind, at) in enumerate(events)]
    return spark.createDataFrame(puts + puts, PUTS)


def solved(steps: dict, without=None) -> float:
    """The chance of a purchase from the start, by following the steps many times over."""
    leaving = Counter()
    for (origin, _), n in steps.items():
        leaving[origin] += n
    chance = dict.fromkeys(leaving, 0.0)
    for _ in range(3000):
        chance = {o: sum(n / leaving[o] * (1.0 if t == "PURCHASE" else 0.0 if t in (None, without) else chance[t])
                         for (x, t), n in steps.items() if x == o) for o in leaving}
    return chance[None]


def test_attribution_equals_walks_without_each_type(spark):
    random.seed(3)
    at = datetime(2026, 3, 1)
    events = [(f"C{random.randint(1, 40)}", random.choice(["VIEW", "VIEW", "CLICK", "RETURN", "view", "PURCHASE"]), at)
              for _ in range(600)]
    steps = Counter()
    for key in {e[0] for e in events}:
        origin = None
        for kind in [e[1] for e in events if e[0] == key]:
            steps[origin, kind] += 1
            origin = None if kind == "PURCHASE" else kind
        if origin:
            steps[origin, None] += 1
    c = solved(steps)
    effects = {x: 1 - solved(steps, x) / c for x in ("VIEW", "CLICK", "RETURN", "view")}
    got = {r["activity_type"]: r for r in J.purchase_attribution(activity_puts(spark, events), FAMILIES).collect()}
    assert set(got) == set(effects)
    for kind, effect in effects.items():
        assert got[kind]["effect"] == pytest.approx(effect)
        assert got[kind]["share"] == pytest.approx(effect / sum(effects.values()))


def test_attribution_of_a_case_solved_by_hand(spark):
    """One customer views and purchases, one clicks and leaves, one purchases at once: c = 2/3, without VIEW 1/3."""
    at = datetime(2026, 3, 1)
    events = [("A", "VIEW", at), ("A", "PURCHASE", at), ("B", "CLICK", at), ("C", "PURCHASE", at)]
    got = rows(J.purchase_attribution(activity_puts(spark, events), FAMILIES))
    assert got == [("CLICK", 0.0, 0.0), ("VIEW", pytest.approx(0.5), 1.0)]
    assert J.purchase_attribution(activity_puts(spark, [("A", "VIEW", at)]), FAMILIES).count() == 0
    assert J.purchase_attribution(activity_puts(spark, events).limit(0), FAMILIES).count() == 0


def test_purchase_paths_equal_all_ordered_selections(spark):
    random.seed(4)
    history, bought = [], {}
    for seq in range(160):
        key, product = f"C{random.randint(1, 30)}", random.choice("abcdefg")
        kind = random.choice(["PURCHASE", "PURCHASE", "VIEW"])
        history.append((seq, key, kind, product))
        if kind == "PURCHASE":
            bought.setdefault(key, []).append(product)
    history.append((999, "C1", "PURCHASE", None))
    paths = Counter()
    for products in bought.values():
        paths.update({p for n in range(2, len(products) + 1) for p in itertools.combinations(products, n)})
    random.shuffle(history)
    frame = spark.createDataFrame(history, "seq long, customer_id string, activity_type string, product string")
    for share in (0.005, 0.1):
        needed = max(2, math.ceil(round(len(bought) * share, 6)))
        got = {tuple(r["products"]): r["customers"] for r in J.purchase_paths(frame, least_share=share).collect()}
        assert got == {p: n for p, n in paths.items() if n >= needed}
    assert J.purchase_paths(frame.limit(0)).count() == 0


def test_estimates_of_every_period_are_close(spark):
    random.seed(6)
    days = [date(2026, 3, 1) + timedelta(days=d) for d in (0, 1, 2, 5, 6, 40)]
    events = [(f"C{random.randint(1, size)}", "VIEW", datetime.combine(day, datetime.min.time()))
              for day, size in zip(days, (10, 3000, 20000, 5, 9000, 40000)) for _ in range(size)]
    sketches = J.daily_customer_sketches(activity_puts(spark, events + [("C0", "VIEW", None)]), FAMILIES)
    got = {(r["from_date"], r["to_date"]): r["customers"] for r in J.customers_in_periods(sketches).collect()}
    assert set(got) == {(a, b) for a in days for b in days if a <= b}
    for (a, b), estimate in got.items():
        true = len({key for key, _, at in events if a <= at.date() <= b})
        assert abs(estimate - true) <= (2 if true < 40 else 0.05 * true)


def cost(counts, cuts) -> float:
    total = 0.0
    for a, b in zip(cuts, cuts[1:]):
        k, d = sum(counts[a:b]), b - a
        total += 3 * math.log(len(counts)) - (2 * k * math.log(k / d) if k else 0)
    return total


def test_periods_are_the_best_of_all_divisions():
    random.seed(7)
    for _ in range(40):
        n = random.randint(1, 10)
        counts = [random.choice([0, 1, 2, 30, 60]) for _ in range(n)]
        choices = [(0, *inner, n) for size in range(n) for inner in itertools.combinations(range(1, n), size)]
        best = min(choices, key=lambda cuts: (round(cost(counts, cuts), 7), len(cuts), cuts))
        assert best_periods(np.array(counts)) == list(zip(best, best[1:]))


def test_planted_rate_changes_are_found(spark):
    """Made-up daily counts: one type rises on its 31st day, one is rare and steady."""
    random.seed(8)
    first = date(2026, 3, 1)
    daily = [(first + timedelta(days=d), "VIEW", (20 if d < 30 else 60) + random.randint(-3, 3)) for d in range(80)]
    daily += [(first + timedelta(days=d), "RETURN", 1) for d in range(0, 80, 8)]
    frame = spark.createDataFrame(daily, "activity_date date, activity_type string, events long")
    got = rows(rate_changes(frame.repartition(7)))
    change, last = first + timedelta(days=30), first + timedelta(days=79)
    assert [r[:3] for r in got] == [("RETURN", first, last), ("VIEW", first, change - timedelta(days=1)), ("VIEW", change, last)]
    assert got[0][3:] == (10, 0.125)
    assert rate_changes(frame.limit(0)).count() == 0
