"""CSV activity exports: the column-expression parser against a plain Python parser."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from cellar.plans.csv_ingest import ingest_activity_lines
from cellar.sources import csv_lines as L
from tests.conftest import rows

HEADER = "customer_id,name,city,product,activity_type,timestamp"
FAMILIES = ["activity", "profile"]
MAPPING = [
    ("customer_id", ":key"), ("name", "profile:name"), ("city", "profile:city"),
    ("product", "activity:product"), ("activity_type", "activity:type"),
    ("activity_timestamp", "activity:timestamp"),
]
LINES = "file_name STRING, line_no BIGINT, line STRING"


def split_fields(text: str):
    """Fields of one line, or None when a quote never closes or text follows it."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            out, j = [], i + 1
            while True:
                k = text.find('"', j)
                if k < 0:
                    return None
                out.append(text[j:k])
                if k + 1 < n and text[k + 1] == '"':
                    out.append('"')
                    j = k + 2
                    continue
                break
            fields.append("".join(out))
            i = k + 1
            if i < n and text[i] != ",":
                return None
        else:
            k = text.find(",", i)
            end = n if k < 0 else k
            fields.append(text[i:end])
            i = end
        if i >= n:
            return fields
        i += 1


def reference_parse(lines):
    """``(records, rejects)`` by the loading rules, line by line."""
    cleaned = {}
    for f, no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        if no == 1 and text.startswith("﻿"):
            text = text[1:]
        cleaned[(f, no)] = (line, text)
    has_header = {f: cleaned.get((f, 1), (None, None))[1] == HEADER for f, _, _ in lines}
    records, rejects = [], []
    for (f, no), (line, text) in cleaned.items():
        if text == "" or text == HEADER:
            continue
        fields = split_fields(text)
        if not has_header[f]:
            rejects.append((f, no, line, "no_header"))
        elif fields is None or len(fields) != 6:
            rejects.append((f, no, line, "field_count"))
        elif fields[0] == "":
            rejects.append((f, no, line, "empty_key"))
        else:
            records.append((f, no, *[v if v != "" else None for v in fields]))
    return sorted(records), sorted(rejects)


# Hand-made export lines with every rule exercised (content is made up).
CASES = [
    ("a.csv", 1, "﻿" + HEADER + "\r"),
    ("a.csv", 2, 'C1,"Smith, Jo",Oslo,"Lamp ""XL""",VIEW,2026-03-01 10:00:00\r'),
    ("a.csv", 3, "\r"),
    ("a.csv", 4, HEADER),
    ("a.csv", 5, ",x,Oslo,Lamp,VIEW,2026-03-01 10:00:00"),
    ("a.csv", 6, "C2,,,,,"),
    ("a.csv", 7, "C3,a,b,c,d"),
    ("a.csv", 8, "C3,a,b,c,d,e,f"),
    ("a.csv", 9, 'C4,"never closed,b,c,d,e'),
    ("a.csv", 10, "C5, padded ,Lima,Tent,view,2026-03-01T10:00:00"),
    ("a.csv", 11, 'C6,"",Lima,Tent,CLICK,x'),
    ("b.csv", 1, "id,name,city,product,type,ts"),
    ("b.csv", 2, "C7,a,b,c,d,e"),
    ("c.csv", 1, HEADER),
    ("c.csv", 2, "C1,Later,,,,"),
]


def test_hand_made_lines(spark):
    df = spark.createDataFrame(CASES, LINES)
    records, rejects = reference_parse(CASES)
    assert rows(L.activity_records(df)) == records
    assert rows(L.activity_rejects(df)) == rejects
    reasons = {(r[0], r[1]): r[3] for r in rejects}
    assert reasons[("a.csv", 5)] == "empty_key" and reasons[("a.csv", 9)] == "field_count"
    assert reasons[("b.csv", 2)] == "no_header"
    got = {r[1]: r for r in records if r[0] == "a.csv"}
    assert got[2][3:6] == ("Smith, Jo", "Oslo", 'Lamp "XL"')
    assert got[10][3] == " padded " and got[11][3] is None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_parser(spark, data_root, scale):
    path = f"{data_root}/{scale}/activity_files.parquet"
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]
    df = spark.read.parquet(path)
    records, rejects = reference_parse(lines)
    assert rows(L.activity_records(df)) == records
    assert rows(L.activity_rejects(df)) == rejects


def test_records_to_cells_and_ingest(spark, scratch):
    df = spark.createDataFrame(CASES, LINES)
    records, _ = reference_parse(CASES)
    fields = ["name", "city", "product", "activity_type", "activity_timestamp"]
    cells = []
    for f, no, key, *values in records:
        for field, value in zip(fields, values):
            if value is not None:
                family, qualifier = L.FIELD_CELLS[field]
                cells.append((f, no, key, family, qualifier, value))
    assert rows(L.records_to_cells(L.activity_records(df))) == sorted(cells)
    latest = {}
    for f, no, key, family, qualifier, value in sorted(cells):
        latest[(key, family, qualifier)] = value
    view = ingest_activity_lines(spark, df, FAMILIES, MAPPING, scratch, "csv_test_db", "t", "v")
    got = {r["customer_id"]: r for r in view.collect()}
    assert set(got) == {k for k, _, _ in latest}
    # c.csv sorts after a.csv, so its name for C1 wins; fields it lacks keep a.csv's.
    assert got["C1"]["name"] == "Later" and got["C1"]["city"] == "Oslo"
    # A record with only its key gives no cell, so no view row.
    assert "C2" not in got
    assert spark.read.parquet(f"{scratch}/rejects").count() == 6


def test_csv_files_read_with_the_fixed_schema(spark, scratch):
    good = f"{scratch}/good"
    import os

    os.makedirs(good)
    with open(f"{good}/a.csv", "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + 'C1,"Smith, Jo",Oslo,Lamp,VIEW,2026-03-01 10:00:00\n' + "C2,,Lima,,CLICK,\n")
    got = rows(L.read_activity_csv(spark, good))
    assert got == [("C1", "Smith, Jo", "Oslo", "Lamp", "VIEW", "2026-03-01 10:00:00"),
                   ("C2", None, "Lima", None, "CLICK", None)]
    bad = f"{scratch}/bad"
    os.makedirs(bad)
    with open(f"{bad}/b.csv", "w", encoding="utf-8") as f:
        f.write("id,name,city,product,type,ts\nC3,a,b,c,d,e\n")
    with pytest.raises(Exception):
        L.read_activity_csv(spark, bad).collect()


def test_quoted_fields_keep_every_character(spark):
    """Line and paragraph separators inside quotes are text like any other."""
    text = ['K1,"a\u2028b","c\u0085d",p,VIEW,"x, ""y"""', '"K\u20292",n,c,p,VIEW,t']
    lines = spark.createDataFrame([("f", n, x) for n, x in enumerate([L.HEADER, *text], 1)],
                                  "file_name STRING, line_no BIGINT, line STRING")
    found = L.activity_records(lines).select("customer_id", "name", "city", "activity_timestamp")
    assert rows(found) == [("K1", "a\u2028b", "c\u0085d", 'x, "y"'), ("K\u20292", "n", "c", "t")]
