"""Web archives: write pages as gzipped WARC records and read them back.

Each record is a gzip member of its own, so a reader can start at any record.
Pages with the same payload are stored once; the others refer to the stored
one.  The reader goes through an archive front to back with a small buffer,
takes the length of each record from its header and checks every digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellar.llm.storage import committed_file, file_system, qualified, staged
from cellar.session import new_run_dir

CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(value: object) -> str:
    """Header text on one line."""
    return " ".join(str(value).split())


def warc_record(page_id: int | None, url: str | None, payload: bytes, payload_digest: str,
                refers_to: int | None, revisit: bool) -> bytes:
    """One gzip member holding a response record, or a revisit record without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {_header_value(url or '')}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest}",
        f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{'' if refers_to is None else refers_to}>",
                  f"WARC-Profile: {REVISIT_PROFILE}"]
    return _gzip("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _gzip(data: bytes) -> bytes:
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(data) + deflate.flush()


class _Members:
    """The content of one gzip member after another, decompressed a little at a time."""

    def __init__(self, stream: BinaryIO):
        self.stream, self.packed, self.plain = stream, b"", bytearray()
        self.inflate = None

    def open(self) -> bool:
        """Start the next member; false at the end of the archive."""
        if not self.packed:
            self.packed = self.stream.read(CHUNK)
        self.inflate = zlib.decompressobj(31)
        self.plain.clear()
        return bool(self.packed)

    def _fill(self) -> bool:
        if self.inflate.eof:
            return False
        if not self.packed:
            self.packed = self.stream.read(CHUNK)
            if not self.packed:
                raise ValueError("the archive ends within a record")
        self.plain += self.inflate.decompress(self.packed, CHUNK)
        self.packed = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.plain.find(mark)) < 0:
            if not self._fill():
                raise ValueError("a record header has no end")
        found = bytes(self.plain[:at])
        del self.plain[: at + len(mark)]
        return found

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in chunks."""
        while size:
            if not self.plain and not self._fill():
                raise ValueError("a record is shorter than its Content-Length")
            chunk = bytes(self.plain[:size])
            del self.plain[: len(chunk)]
            size -= len(chunk)
            if chunk:
                yield chunk

    def close(self) -> None:
        while self._fill():
            pass
        if bytes(self.plain) != b"\r\n\r\n":
            raise ValueError("a record is longer than its Content-Length")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page(urn: str) -> int | None:
    number = urn.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an archive in order, each with its digests checked.

    Holds no payload: a record's block passes through in chunks.  A damaged or
    cut-off record raises ValueError.
    """
    members = _Members(stream)
    while members.open():
        head = _fields(members.until(b"\r\n\r\n"))
        block, payload = hashlib.sha1(), hashlib.sha1()
        http, size = b"", 0
        for chunk in members.take(int(head["content-length"])):
            block.update(chunk)
            if size < 0 or b"\r\n\r\n" in http:
                payload.update(chunk)
            else:
                http += chunk
                if b"\r\n\r\n" in http:
                    payload.update(http.partition(b"\r\n\r\n")[2])
        members.close()
        revisit = head["warc-type"] == "revisit"
        found = [("warc-block-digest", block)] + ([] if revisit else [("warc-payload-digest", payload)])
        for name, sha1 in found:
            if head[name] != "sha1:" + base64.b32encode(sha1.digest()).decode():
                raise ValueError(f"{name} of {head['warc-record-id']} does not match")
        yield {
            "page_id": _page(head["warc-record-id"]),
            "payload_bytes": int(_fields(http.partition(b"\r\n\r\n")[0])["content-length"]),
            "payload_digest": head["warc-payload-digest"].removeprefix("sha1:"),
            "record_type": head["warc-type"],
            "refers_to": _page(head["warc-refers-to"]) if revisit else None,
        }


def write_archives(pages: DataFrame, folder: str, least_shared: int = 0) -> DataFrame:
    """Write a record per page into ``folder``, one archive per partition.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with
    the largest page_id is stored and the others refer to it.  Returns path and
    records of each archive.  ``pages`` has page_id, url and html.
    """
    folder = qualified(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    at = F.monotonically_increasing_id()
    numbered = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                            payload.alias("payload"), F.sha1(payload).alias("digest"), at.alias("at"))
    shared = (
        numbered.filter(F.octet_length("payload") >= least_shared)
        .groupBy("digest").agg(F.count("*").alias("copies"),
                               F.max(F.struct(F.coalesce("page_id", F.lit(-(1 << 63))), "page_id", "at")).alias("kept"))
        .filter("copies > 1").select("digest", F.col("kept.page_id").alias("stored_page"), F.col("kept.at").alias("stored_at"))
    )
    # Staged, so that both sides of the join are exchanged anew and Spark can
    # split the partition of a payload that very many pages share.
    records = numbered.join(staged(shared, "shared-payloads"), "digest", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        path, count = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz", 0
        batches = (b for b in batches if b.num_rows)
        first = next(batches, None)
        if first is None:
            return
        with committed_file(path) as out:
            while first is not None:
                for row in first.to_pylist():
                    digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                    revisit = row["stored_at"] is not None and row["stored_at"] != row["at"]
                    out.write(warc_record(row["page_id"], row["url"], row["payload"], digest, row["stored_page"], revisit))
                    count += 1
                first = next(batches, None)
        yield pa.record_batch([pa.array([path]), pa.array([count], pa.int64())], names=["path", "records"])

    return staged(records.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every archive named in the column ``path``, one task per archive at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, inner = file_system(path)
                rows = []
                with fs.open_input_stream(inner, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    paths = archives.select("path")
    spread = paths.repartition(max(1, paths.count()))  # one row per archive
    return spread.mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame, folder: str | None = None, least_shared: int = 0) -> DataFrame:
    """Write all pages to archives and return what reading them back gives.

    Archives go to ``folder``, by default a fresh one in the shared folder.
    Returns page_id, payload_bytes and payload_digest of the full payload,
    record_type (response or revisit) and refers_to.  NULL html is an empty
    payload, and a NULL page_id stays NULL and is stored only if no other page
    has the payload.  Repeated rows each get a record, one of them the response.
    An empty table gives no archives and no rows; other columns are ignored.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder, least_shared))
