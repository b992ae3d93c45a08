"""Streams: micro-batches in any split equal the batch result; replays and restarts change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellar.operators import cells as C
from cellar.operators import users as U
from cellar.plans.csv_ingest import latest_cells_by_line
from cellar.plans.versioned import VersionedTable
from cellar.sources.csv_lines import HEADER, activity_records, records_to_cells
from cellar.streaming import cells as S
from cellar.streaming.csv import CSV_STATE_SCHEMA, csv_handler, run_csv_stream
from cellar.streaming.sessions import run_session_stream
from cellar.streaming.sources import landed_files
from cellar.streaming.users import request_handler, run_request_stream
from tests.conftest import rows
from tests.test_cells import DELETE_SCHEMA, FAMILIES, MAPPING, PUT_SCHEMA

REQUESTS = "seq BIGINT, received_at TIMESTAMP_NTZ, method STRING, path STRING, body STRING"


def land(df, folder: str, name: str, when: int) -> None:
    """Write ``df`` as one Parquet file in ``folder`` with modification time ``when``."""
    staging = f"{folder}/../staging-{name}"
    df.coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    part = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
    target = f"{folder}/{name}.parquet"
    os.rename(f"{staging}/{part}", target)
    os.utime(target, (when, when))


def test_cell_stream_in_pieces_with_replay_and_restart(spark, scratch):
    puts = spark.createDataFrame(
        [(1, 0, "K1", "profile", "name", "A", None), (2, 0, "K1", "activity", "type", "VIEW", None),
         (3, 0, None, "profile", "name", "x", None), (4, 1, "K1", "profile", "name", "B", None),
         (4, 1, "K1", "profile", "name", "B", None), (6, 1, "K2", "profile", "city", "", None),
         (8, 2, "K1", "profile", "name", "C", None), (7, 2, "K2", "activity", "type", "CLICK", None)],
        PUT_SCHEMA)
    deletes = spark.createDataFrame(
        [(5, 1, "K1", "activity", "type"), (9, 2, "K2", "profile", "city")], DELETE_SCHEMA)
    expected = rows(C.apply_events(puts, deletes, FAMILIES))
    landing, out, checkpoint = f"{scratch}/puts", f"{scratch}/out", f"{scratch}/checkpoint"
    landing_d = f"{scratch}/deletes"
    for b in (0, 1):
        land(puts.filter(f"batch_id = {b}"), landing, f"p{b}", 1000 + b)
        land(deletes.filter(f"batch_id = {b}"), landing_d, f"d{b}", 1000 + b)
    first = S.run_cell_stream(
        spark, landed_files(spark, landing, "cell_puts"), landed_files(spark, landing_d, "cell_deletes"),
        FAMILIES, out, checkpoint)
    assert rows(first) == rows(C.apply_events(puts.filter("batch_id <= 1"), deletes.filter("batch_id <= 1"),
                                              FAMILIES))
    # Replaying a committed micro-batch is a no-op.
    handler = S.cell_change_handler(spark, FAMILIES, out)
    versions = VersionedTable(spark, f"{out}/state").latest()[0]
    handler(S.change_stream(puts, deletes), 0)
    assert VersionedTable(spark, f"{out}/state").latest()[0] == versions
    # Restart from the checkpoint with the last batch landed.
    land(puts.filter("batch_id = 2"), landing, "p2", 1002)
    land(deletes.filter("batch_id = 2"), landing_d, "d2", 1002)
    final = S.run_cell_stream(
        spark, landed_files(spark, landing, "cell_puts"), landed_files(spark, landing_d, "cell_deletes"),
        FAMILIES, out, checkpoint)
    assert rows(final) == expected


def test_hourly_stream_counts_late_events_once(spark, scratch):
    puts = spark.createDataFrame(
        [(1, 0, "K", "activity", "type", "VIEW", "2026-03-01 10:15:00"),
         (1, 0, "K", "activity", "type", "VIEW", "2026-03-01 10:15:00"),
         (2, 0, "K", "activity", "type", "VIEW", "2026-03-01 11:00:00"),
         (3, 1, "K", "activity", "type", "VIEW", "2026-03-01 10:59:59"),
         (4, 1, "K", "activity", "type", "view", None),
         (5, 1, "K", "profile", "city", "Oslo", "2026-03-01 10:30:00")],
        PUT_SCHEMA.replace("client_ts TIMESTAMP_NTZ", "client_ts STRING"),
    ).withColumn("client_ts", F.col("client_ts").cast("timestamp_ntz"))
    landing = f"{scratch}/puts"
    land(puts.filter("batch_id = 0"), landing, "p0", 1000)
    land(puts.filter("batch_id = 1"), landing, "p1", 1001)
    got = S.run_hourly_stream(spark, landed_files(spark, landing, "cell_puts"), FAMILIES,
                              f"{scratch}/out", f"{scratch}/checkpoint")
    assert [(str(r[0]), r[1], r[2]) for r in rows(got)] == [
        ("2026-03-01 10:00:00", "VIEW", 2), ("2026-03-01 11:00:00", "VIEW", 1)]


def test_request_stream_matches_one_batch_replay(spark, scratch):
    base = spark.createDataFrame([(1, "A", 10), (2, "B", 20)], "id BIGINT, name STRING, age INT")
    reqs = spark.createDataFrame(
        [(1, None, "POST", "/users", '{"name":"C","age":30}'), (2, None, "PUT", "/users/1", '{"name":"A2","age":11}'),
         (3, None, "DELETE", "/users/2", None), (4, None, "GET", "/users/2", None),
         (5, None, "POST", "/users", '{"name":"D","age":"x"}'), (6, None, "POST", "/users", '{"name":"E","age":1}'),
         (2, None, "PUT", "/users/1", '{"name":"A2","age":11}')],
        REQUESTS)
    landing = f"{scratch}/requests"
    # The repeated request arrives again in the last file; seq 4 arrives after seq 5 and 6.
    land(reqs.filter("seq <= 3"), landing, "r0", 1000)
    land(reqs.filter("seq >= 5"), landing, "r1", 1001)
    land(reqs.filter("seq = 4 OR seq = 2").dropDuplicates(["seq"]), landing, "r2", 1002)
    out = f"{scratch}/out"
    table = run_request_stream(spark, landed_files(spark, landing, "user_requests"), base, out,
                               f"{scratch}/checkpoint")
    one_batch = U.evaluate_changes(base, U.request_kinds(reqs), 2)["table"]
    assert rows(table) == rows(one_batch) == [(1, "A2", 11), (3, "C", 30), (4, "E", 1)]
    rejected = spark.read.parquet(f"{out}/rejects").dropDuplicates(["seq"])
    assert rows(rejected.select("seq", "reason")) == [(5, "wrong_type_age")]
    # A replay of the first micro-batch leaves the table as it is.
    request_handler(spark, base, out)(reqs.filter("seq <= 3"), 0)
    assert rows(VersionedTable(spark, f"{out}/users").read("id BIGINT, name STRING, age INT")) == rows(table)


def test_csv_files_may_arrive_in_pieces_without_their_header(spark, scratch):
    schema = "file_name STRING, line_no BIGINT, line STRING"
    lines = [("a", 1, HEADER), ("a", 2, "K1,n1,c1,p1,VIEW,t1"), ("a", 3, "K2,n2,c2,p2,CLICK,t2"), ("a", 4, "K1,,c3,,,"),
             ("b", 1, "no header"), ("b", 2, "K9,n,c,p,VIEW,t")]
    handle = csv_handler(spark, FAMILIES, f"{scratch}/out")
    pieces = [lines[2:4], lines[5:], lines[:1], lines[1:2] + lines[4:5]]
    for epoch, piece in enumerate(pieces):
        handle(spark.createDataFrame(piece, schema), epoch)
        handle(spark.createDataFrame(piece, schema), epoch)  # a replay changes nothing
    state = VersionedTable(spark, f"{scratch}/out/state").read(CSV_STATE_SCHEMA)
    want = latest_cells_by_line(records_to_cells(activity_records(spark.createDataFrame(lines, schema))))
    columns = ["row_key", "family", "qualifier", "value"]
    assert rows(state.select(columns)) == rows(want.select(columns)) and state.count() == 10


def test_type_counts_survive_a_stop_between_the_two_commits(spark, scratch, monkeypatch):
    puts = spark.createDataFrame(
        [(1, 0, "K1", "activity", "type", "VIEW", None), (2, 0, "K2", "activity", "type", "VIEW", None)], PUT_SCHEMA)
    batch = S.change_stream(puts, spark.createDataFrame([], DELETE_SCHEMA))
    handle = S.cell_change_handler(spark, FAMILIES, f"{scratch}/out", MAPPING)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(S, "commit_state", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            handle(batch, 0)
    handle(batch, 0)
    assert rows(S.current_type_counts(spark, f"{scratch}/out")) == [("VIEW", 2)]
    assert S.current_cells(spark, f"{scratch}/out").count() == 2


LINES = [("a", 1, HEADER)] + [("a", i, f"K{i},n,c,p,VIEW,t") for i in range(2, 9)]
PUTS = [(i, i // 3, f"K{i}", "activity", "type", "VIEW", None) for i in range(8)]
#: Per stream: its landed table, and what keeps the stored table current in a folder.
STREAMS = {
    "csv": ("activity_files", lambda spark, lines, to: run_csv_stream(
        spark, lines, FAMILIES, MAPPING, f"{to}/out", f"{to}/checkpoint")),
    "type_counts": ("cell_puts", lambda spark, puts, to: S.run_cell_stream(
        spark, puts, None, FAMILIES, f"{to}/out", f"{to}/checkpoint", MAPPING)),
    "changes": ("cell_puts", lambda spark, puts, to: S.run_cell_stream(
        spark, puts, landed_files(spark, f"{to}/deletes", "cell_deletes", max_bytes=1 << 30), FAMILIES, f"{to}/out",
        f"{to}/checkpoint")),
    "puts": ("cell_puts", lambda spark, puts, to: S.run_cell_stream(
        spark, puts, None, FAMILIES, f"{to}/out", f"{to}/checkpoint")),
    "sessions": ("cell_puts", lambda spark, puts, to: run_session_stream(
        spark, puts, FAMILIES, f"{to}/out", f"{to}/checkpoint")),
    "hourly": ("cell_puts", lambda spark, puts, to: S.run_hourly_stream(
        spark, puts, FAMILIES, f"{to}/out", f"{to}/checkpoint")),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_many_small_files_share_a_micro_batch(spark, scratch, stream):
    table, run = STREAMS[stream]
    data = (LINES, "file_name STRING, line_no BIGINT, line STRING") if table == "activity_files" else (PUTS, PUT_SCHEMA)
    spark.createDataFrame(*data).repartition(6).write.parquet(f"{scratch}/landing")
    deletes = spark.createDataFrame([(20 + i, i, f"K{i}", "activity", "type") for i in range(4)], DELETE_SCHEMA)
    deletes.repartition(4).write.parquet(f"{scratch}/deletes")
    run(spark, landed_files(spark, f"{scratch}/landing", table, max_bytes=1 << 30), scratch)
    assert [name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()] == ["0"]


def test_all_waiting_files_share_a_micro_batch_whatever_their_size(spark, scratch):
    spark.createDataFrame(PUTS, PUT_SCHEMA).repartition(6).write.parquet(f"{scratch}/landing")
    spark.createDataFrame([(20, 0, "K0", "activity", "type")], DELETE_SCHEMA).write.parquet(f"{scratch}/deletes")
    puts = landed_files(spark, f"{scratch}/landing", "cell_puts", max_files=None)
    deletes = landed_files(spark, f"{scratch}/deletes", "cell_deletes", max_files=None)
    cells = S.run_cell_stream(spark, puts, deletes, FAMILIES, f"{scratch}/out", f"{scratch}/checkpoint")
    assert [name for name in os.listdir(f"{scratch}/checkpoint/commits") if name.isdigit()] == ["0"]
    assert cells.count() == 7


def test_counted_events_do_not_pass_through_the_driver(spark, scratch, monkeypatch):
    puts = spark.createDataFrame(PUTS, PUT_SCHEMA)
    S.new_activity_events(spark, puts.filter("seq < 5"), FAMILIES, f"{scratch}/seen", 0)
    monkeypatch.setattr(type(puts), "checkpoint", lambda df: df)  # keeps the plan
    fresh = S.new_activity_events(spark, puts, FAMILIES, f"{scratch}/seen", 1)
    assert sorted(r["seq"] for r in fresh.collect()) == [5, 6, 7]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
