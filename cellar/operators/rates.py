"""Periods in which the daily rate of an activity type stayed the same."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_periods(counts: np.ndarray) -> list[tuple[int, int]]:
    """Divide daily ``counts`` into periods of constant rate: (first day, day after the last) each.

    Minimises the sum of 3 ln(D) - 2 k ln(k / d) over periods of d days and k
    events, D being all days.  Of equally good divisions it takes one with the
    fewest periods, then the one whose changes come first.
    """
    days = len(counts)
    before = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cost, periods, end = np.zeros(days + 1), np.zeros(days + 1, dtype=int), np.zeros(days, dtype=int)
    for first in range(days - 1, -1, -1):
        events = before[first + 1:] - before[first]
        length = np.arange(1, days - first + 1)
        fit = 2 * events * np.log(np.where(events > 0, events / length, 1.0))
        costs = 3 * np.log(days) - fit + cost[first + 1:]
        lowest = costs.min()
        ties = np.flatnonzero(costs <= lowest + 1e-9 * max(1.0, abs(lowest)))
        best = ties[np.argmin(periods[first + 1 + ties])]
        cost[first], periods[first], end[first] = costs[best], periods[first + 1 + best] + 1, first + 1 + best
    found, first = [], 0
    while first < days:
        found.append((first, int(end[first])))
        first = int(end[first])
    return found


def rate_changes(daily: DataFrame) -> DataFrame:
    """``activity_type, from_date, to_date, events, events_per_day`` from the daily counts of each type.

    ``daily`` has ``activity_date, activity_type, events``.  All types cover the
    same dates, from the first to the last that any of them has.  A task holds
    the counts of one type, a number per date.
    """
    # One row with the first and last date.
    span = daily.agg(F.min("activity_date").alias("first_date"), F.max("activity_date").alias("last_date"))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = pd.Timestamp(rows["first_date"].iloc[0]), pd.Timestamp(rows["last_date"].iloc[0])
        counts = np.zeros((last - first).days + 1, dtype=np.int64)
        counts[(pd.to_datetime(rows["activity_date"]) - first).dt.days] = rows["events"]
        periods = best_periods(counts)
        events = [int(counts[a:b].sum()) for a, b in periods]
        return pd.DataFrame({
            "activity_type": rows["activity_type"].iloc[0],
            "from_date": [(first + pd.Timedelta(days=a)).date() for a, _ in periods],
            "to_date": [(first + pd.Timedelta(days=b - 1)).date() for _, b in periods],
            "events": events, "events_per_day": [k / (b - a) for k, (a, b) in zip(events, periods)]})

    return daily.join(F.broadcast(span)).groupBy("activity_type").applyInPandas(
        divide, "activity_type string, from_date date, to_date date, events bigint, events_per_day double")
