"""Tables written as numbered versions, each to a new folder.

A job never overwrites the data its plan reads.  It writes version ``n`` to
``<root>/data/v=<n>-<token>`` and then records the commit as one small JSON
file ``<root>/_log/<n>.json`` (written under a temporary name and renamed, so
a reader never sees half a record).  Readers take the highest committed
version, so a crash between the two steps leaves the previous version in
force, and a re-run of a committed version can be recognised and skipped.

Commit records go through the Hadoop FileSystem of the session, so they work
on any store Spark writes to and cost no Spark job.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def attempt_path(root: str, epoch: int) -> str:
    """A fresh folder for one attempt at micro-batch ``epoch`` under ``root``.

    A replayed micro-batch writes a new attempt beside the old one instead of
    overwriting it; readers treat rows of the same seq as one.
    """
    return f"{root.rstrip('/')}/epoch={int(epoch)}/attempt={uuid.uuid4().hex[:12]}"


def appended(spark: SparkSession, root: str, schema: str, before: int) -> DataFrame | None:
    """Rows that micro-batches below ``before`` wrote to their attempt folders, or None.

    Only a missing folder means that there are none; any other failure to read is an error.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    rows = spark.read.schema(f"{schema}, epoch BIGINT, attempt STRING").parquet(root)
    return rows.filter(f"epoch < {int(before)}").drop("epoch", "attempt")


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"

    # -- commit records through the Hadoop FileSystem

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path(self.log_path).getFileSystem(conf)

    def _records(self) -> dict[int, str]:
        fs = self._fs()
        log = self._path(self.log_path)
        if not fs.exists(log):
            return {}
        found = {}
        for status in fs.listStatus(log):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                found[int(name[:-5])] = status.getPath().toString()
        return found

    def _read_record(self, path: str) -> dict:
        fs = self._fs()
        stream = fs.open(self._path(path))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return json.loads(reader.readLine())
        finally:
            stream.close()

    def _write_record(self, version: int, record: dict) -> None:
        fs = self._fs()
        tmp = self._path(f"{self.log_path}/.tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, self._path(f"{self.log_path}/{version}.json")):
            raise RuntimeError(f"version {version} of {self.root} is already committed")

    # -- reading and committing versions

    def latest(self) -> tuple[int, str, dict] | None:
        """``(version, path, meta)`` of the newest commit, or None."""
        records = self._records()
        if not records:
            return None
        version = max(records)
        record = self._read_record(records[version])
        return version, record["path"], record.get("meta", {})

    def committed(self, version: int) -> bool:
        return version in self._records()

    def read(self, schema: str | None = None) -> DataFrame | None:
        head = self.latest()
        if head is None:
            return None
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(head[1])

    def commit(self, version: int, df: DataFrame | None, meta: dict | None = None,
               partition_by: list[str] | None = None, write=None) -> str:
        """Write ``df`` as ``version`` to a new folder, then record it.

        ``write``, when given, is called with the new folder instead and does
        the writing itself (for example as a bucketed table).
        """
        path = f"{self.root}/data/v={version}-{uuid.uuid4().hex[:8]}"
        if write is not None:
            write(path)
        else:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        self._write_record(int(version), {"version": int(version), "path": path, "meta": meta or {}})
        return path
