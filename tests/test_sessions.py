"""Streamed sessions against one pass over all events, however the events are split."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cellar.streaming.sessions import SESSIONS_SCHEMA, run_session_stream, session_handler
from cellar.plans.versioned import VersionedTable
from cellar.streaming.sources import landed_files
from tests.conftest import rows
from tests.test_cells import FAMILIES, PUT_SCHEMA
from tests.test_streaming import land


def one_pass(puts) -> list[tuple]:
    events = {seq: (key, at, kind) for seq, _, key, _, _, kind, at in puts if at}
    found = []
    for key, at, kind in sorted(events.values()):
        if not found or found[-1][0] != key or at - found[-1][2] > timedelta(minutes=30):
            found.append([key, at, at, 0, 0])
        found[-1][2] = at
        found[-1][3] += 1
        found[-1][4] += kind == "PURCHASE"
    return sorted(map(tuple, found))


def made_up_puts(n: int) -> list[tuple]:
    """Events in random order of time: many late ones, some delivered again, some without a time."""
    random.seed(9)
    start = datetime(2026, 3, 1)
    puts = [(i, i * 4 // n, random.choice("AAAB"), "activity", "type", random.choice(["VIEW", "PURCHASE", "purchase"]),
             random.choice([None] + [start + timedelta(minutes=random.randint(0, 6000))] * 20)) for i in range(n)]
    exact = [(n, 3, "C", "activity", "type", "VIEW", start), (n + 1, 3, "C", "activity", "type", "VIEW", start + timedelta(minutes=30)),
             (n + 2, 3, "C", "activity", "type", "VIEW", start + timedelta(minutes=60, microseconds=1))]
    return puts + random.sample(puts, n // 10) + exact


def test_sessions_are_the_same_however_events_arrive(spark, scratch):
    puts = made_up_puts(300)
    for pieces in (1, 5):
        order = random.sample(puts, len(puts))
        handle = session_handler(spark, FAMILIES, f"{scratch}/{pieces}")
        for epoch in range(pieces):
            for _ in range(2):  # a replay changes nothing
                handle(spark.createDataFrame(order[epoch::pieces], PUT_SCHEMA), epoch)
        got = rows(VersionedTable(spark, f"{scratch}/{pieces}/sessions").read(SESSIONS_SCHEMA))
        assert got == one_pass(puts)


def test_sessions_stay_right_after_a_restart(spark, scratch):
    puts = made_up_puts(80)
    for batch in range(4):
        land(spark.createDataFrame([p for p in puts if p[1] == batch], PUT_SCHEMA), f"{scratch}/puts", f"p{batch}", 1000 + batch)
        if batch in (1, 3):
            got = run_session_stream(spark, landed_files(spark, f"{scratch}/puts", "cell_puts"), FAMILIES,
                                     f"{scratch}/out", f"{scratch}/checkpoint")
            assert rows(got) == one_pass([p for p in puts if p[1] <= batch])
