"""Load CSV activity exports into ``customer_activity`` as whole files land.

The input stream carries landed lines (``file_name, line_no, line``).  A file
may be spread over micro-batches in any order: lines whose header has not
arrived yet wait for it in ``waiting/``.  Each micro-batch is parsed,
its rejected lines quarantined, and its cells merged into the stored state,
where per cell the record latest in ``(file_name, line_no)`` order wins,
whichever file landed first.  The merge is a maximum, so loading a file
again cannot change the table; the stream's checkpoint also records the
files already read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.cells import CELL_KEY
from cellar.operators.cells import family_rows
from cellar.operators.views import map_columns
from cellar.plans.csv_ingest import latest_cells_by_line
from cellar.plans.versioned import VersionedTable, appended, attempt_path
from cellar.sources.csv_lines import parse_lines, records_to_cells

CSV_STATE_SCHEMA = (
    "row_key STRING, family STRING, qualifier STRING, file_name STRING, line_no BIGINT, value STRING"
)

LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def _with_header(spark: SparkSession, batch: DataFrame, epoch: int, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The lines that can be parsed now, and the first lines of their files.

    First lines and lines still waiting for theirs are appended per micro-batch
    and never removed, so a replay finds what the first attempt found.
    """
    batch = batch.select("file_name", "line_no", "line")
    arrived = batch.filter(F.col("line_no") == 1)
    firsts = appended(spark, f"{out_dir}/headers", LINE_SCHEMA, epoch)
    firsts = (arrived if firsts is None else firsts.unionByName(arrived)).dropDuplicates(["file_name"]).checkpoint()
    files = firsts.select("file_name")
    arrived.write.parquet(attempt_path(f"{out_dir}/headers", epoch))
    batch.join(files, "file_name", "left_anti").write.parquet(attempt_path(f"{out_dir}/waiting", epoch))
    ready = batch.join(files, "file_name", "left_semi")
    waiting = appended(spark, f"{out_dir}/waiting", LINE_SCHEMA, epoch)
    if waiting is not None:
        released = waiting.join(arrived.select("file_name"), "file_name", "left_semi")
        ready = ready.unionByName(released.dropDuplicates(["file_name", "line_no"]))
    return ready, firsts


def csv_handler(spark: SparkSession, families: list[str], out_dir: str):
    table = VersionedTable(spark, f"{out_dir}/state")

    def handle(batch: DataFrame, epoch: int) -> None:
        if table.committed(epoch):
            return
        parsed = parse_lines(*_with_header(spark, batch, epoch, out_dir)).checkpoint()
        parsed.filter(F.col("status") == "rejected").select(
            "file_name", "line_no", "line", "reason"
        ).write.parquet(attempt_path(f"{out_dir}/rejects", epoch))
        records = parsed.filter(F.col("status") == "record")
        cells = records_to_cells(records).filter(F.col("family").isin(families))
        previous = table.read(CSV_STATE_SCHEMA)
        if previous is not None:
            cells = cells.unionByName(previous)
        table.commit(epoch, latest_cells_by_line(cells))

    return handle


def run_csv_stream(spark: SparkSession, lines: DataFrame, families: list[str],
                   mapping: list[tuple[str, str]], out_dir: str, checkpoint: str) -> DataFrame:
    """Drain the stream of landed files and return the view over the loaded table."""
    query = (
        lines.writeStream.foreachBatch(csv_handler(spark, families, out_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = VersionedTable(spark, f"{out_dir}/state").read(CSV_STATE_SCHEMA)
    if state is None:
        state = spark.createDataFrame([], CSV_STATE_SCHEMA)
    rows = family_rows(state.select(*CELL_KEY, "value"), families)
    return map_columns(rows, mapping, families)
