"""Activity exports in CSV: parse landed lines, and read CSV files directly.

Landed lines (``file_name, line_no, line``) are parsed with column
expressions, so the work stays in the JVM and spreads over all lines:

* a line loses one trailing carriage return, line 1 a leading byte-order mark;
* empty lines and lines equal to the header are skipped;
* fields split on commas; a field starting with a double quote runs to the
  next lone quote, where a doubled quote stands for one, and must be followed
  by a comma or the end of the line;
* a data line is valid with exactly six fields, a non-empty first field, in a
  file whose line 1 is the header; empty fields become NULL.

The tokenizer regexes use possessive quantifiers, so long fields never cause
backtracking.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The header of an activity export and its fields, in file order.
HEADER = "customer_id,name,city,product,activity_type,timestamp"
RECORD_FIELDS = ["customer_id", "name", "city", "product", "activity_type", "activity_timestamp"]

# Field -> (family, qualifier) of the column-family table.
FIELD_CELLS = {
    "name": ("profile", "name"),
    "city": ("profile", "city"),
    "product": ("activity", "product"),
    "activity_type": ("activity", "type"),
    "activity_timestamp": ("activity", "timestamp"),
}

_QUOTED = '"(?:[^"]++|"")*+"'
_PLAIN = '(?:[^,"][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
LINE_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"
FIELD_PATTERN = f",({_QUOTED}|[^,]*+)"

ACTIVITY_CSV_SCHEMA = (
    "customer_id STRING, name STRING, city STRING, product STRING, activity_type STRING, "
    "timestamp STRING"
)


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop one trailing CR, and a leading byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.regexp_extract(field, '(?s)^"(.*)"\\z', 1), '""', '"')
    text = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def csv_line(columns: list[str]) -> Column:
    """The columns as one CSV record: quotes only where a value needs them, nothing for NULL."""
    def field(name: str) -> Column:
        value = F.coalesce(F.col(name), F.lit(""))
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value)

    return F.concat_ws(",", *[field(c) for c in columns])


def write_export(records: DataFrame, folder: str) -> None:
    """Write the CSV records in the column ``line`` as text files, each beginning with the header."""

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task writes one file; the first task writes one even without records.
        first = next((b for b in batches if b.num_rows), None)
        if first is not None or TaskContext.get().partitionId() == 0:
            yield pa.record_batch({"value": pa.array([HEADER])})
        for batch in [] if first is None else chain([first], batches):
            yield pa.record_batch({"value": batch.column(0)})

    lines = records.select(F.col("line").alias("value")).mapInArrow(with_header, "value string")
    lines.write.option("maxRecordsPerFile", 0).text(folder)


def parse_lines(lines: DataFrame, first_lines: DataFrame | None = None) -> DataFrame:
    """Classify every landed line.

    ``first_lines`` holds line 1 of every file concerned, where ``lines`` is only
    a part of the files.

    Output: ``file_name, line_no, line, status, reason`` and the six record
    fields, where status is ``record``, ``skipped`` or ``rejected``.
    """
    cleaned = lines.withColumn("_text", clean_line(F.col("line"), F.col("line_no")))
    firsts = lines if first_lines is None else first_lines
    firsts = firsts.withColumn("_text", clean_line(F.col("line"), F.col("line_no")))
    headers = firsts.filter(F.col("line_no") == 1).select(
        "file_name", (F.col("_text") == F.lit(HEADER)).alias("_has_header")
    )
    joined = cleaned.join(headers, "file_name", "left").withColumn(
        "_has_header", F.coalesce(F.col("_has_header"), F.lit(False))
    )
    well_formed = F.col("_text").rlike(LINE_PATTERN)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_PATTERN), 1)
    parsed = joined.withColumn("_fields", F.when(well_formed, fields))
    skipped = (F.col("_text") == F.lit("")) | (F.col("_text") == F.lit(HEADER))
    six = F.coalesce(F.size("_fields") == 6, F.lit(False))
    first = _unquote(F.col("_fields").getItem(0))
    reason = (
        F.when(skipped, F.lit(None))
        .when(~F.col("_has_header"), F.lit("no_header"))
        .when(~six, F.lit("field_count"))
        .when(first.isNull(), F.lit("empty_key"))
    )
    status = (
        F.when(skipped, F.lit("skipped"))
        .when(reason.isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("record"))
    )
    out = parsed.select(
        "file_name", "line_no", "line", status.alias("status"), reason.alias("reason"),
        *[F.when(six, _unquote(F.col("_fields").getItem(i))).alias(name)
          for i, name in enumerate(RECORD_FIELDS)],
    )
    return out


def activity_records(lines: DataFrame) -> DataFrame:
    """Valid records: ``file_name, line_no`` and the six fields as text."""
    return parse_lines(lines).filter(F.col("status") == "record").select(
        "file_name", "line_no", *RECORD_FIELDS
    )


def activity_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are neither records nor skipped, with the reason."""
    return parse_lines(lines).filter(F.col("status") == "rejected").select(
        "file_name", "line_no", "line", "reason"
    )


def records_to_cells(records: DataFrame) -> DataFrame:
    """One cell put per non-null field: ``file_name, line_no, row_key, family, qualifier, value``."""
    entries = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), F.col(field).alias("value"))
        for field, (fam, qual) in FIELD_CELLS.items()
    ])
    return (
        records.select("file_name", "line_no", F.col("customer_id").alias("row_key"),
                       F.explode(entries).alias("c"))
        .select("file_name", "line_no", "row_key", "c.family", "c.qualifier", "c.value")
        .filter(F.col("value").isNotNull())
    )


def read_activity_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV export files with the fixed schema, checking each file's header.

    ``enforceSchema=False`` makes Spark compare every file's header with the
    schema instead of binding columns by position.  The timestamp column is
    renamed to the view's ``activity_timestamp``.
    """
    df = (
        spark.read.schema(ACTIVITY_CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.withColumnRenamed("timestamp", "activity_timestamp")
