"""Exports written from the activity view can be loaded again."""

from __future__ import annotations

from pathlib import Path

from cellar.sources.csv_lines import HEADER, RECORD_FIELDS, activity_records, csv_line, write_export
from tests.conftest import rows


def test_written_exports_load_again(spark, scratch):
    view = spark.createDataFrame(
        [("K1", 'a "quoted", name', None, "", "VIEW", "t1"), ("K2", " n ", "Zürich", "p,q", None, "t2"),
         ("K3", '"', "c", "p", "CLICK", None)],
        ", ".join(f"{c} STRING" for c in RECORD_FIELDS))
    records = view.select("customer_id", csv_line(view.columns).alias("line"))
    assert rows(records)[0] == ("K1", 'K1,"a ""quoted"", name",,,VIEW,t1')
    write_export(records.repartition(2, "customer_id"), f"{scratch}/exports")

    files = {p.name: p.read_text(encoding="utf-8").split("\n")[:-1] for p in Path(scratch, "exports").glob("part-*")}
    assert all(lines[0] == HEADER for lines in files.values() if lines)
    landed = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    loaded = activity_records(spark.createDataFrame(landed, "file_name STRING, line_no BIGINT, line STRING"))
    assert rows(loaded.select(*RECORD_FIELDS)) == rows(view.replace("", None))


def test_every_file_begins_with_the_header(spark, scratch):
    """Also where the first tasks have no records, or none has."""
    record = spark.createDataFrame([("K1,a,b,c,d,e",)], "line STRING")
    for name, records in {"late": record.limit(0).unionAll(record), "none": record.filter("line = 'x'")}.items():
        write_export(records, f"{scratch}/{name}")
        texts = [p.read_text() for p in Path(scratch, name).glob("part-*")]
        assert texts and all(text.startswith(f"{HEADER}\n") for text in texts)
        assert sum(text.count("\n") - 1 for text in texts) == (name == "late")
