"""Pack tokenised documents into training sequences with as few gaps as possible.

Every partition packs its own pieces best-fit first and emits the sequences
that came out nearly full.  The others travel on as single items to fewer
partitions, are packed again with what other partitions had left, and so on up
a tree.  A task only ever sees lengths and keys, and never more of them than a
fixed number, because sequences stay behind where merging no longer helps.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.storage import staged
from cellar.llm.tokens import word_ids, word_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, piece_key long"
_BIN = "array<struct<piece_key: long, length: long>>"
MERGE_ITEMS = 200_000


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, limit: int = 4096, end_id: int = 1) -> DataFrame:
    """Cut every document's ids, followed by ``end_id``, into pieces of at most ``limit``.

    Only documents longer than that are cut.  A NULL text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = word_ids(table, text.as_py()) + np.uint32(end_id).astype("<u4").tobytes()
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at: at + 4 * limit]
                    rows.append((doc_id.as_py(), piece, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32"])
        table.shrink()

    thin = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return thin.mapInArrow(run, PIECES.rpartition(",")[0]).withColumn("piece_key", F.monotonically_increasing_id())


def best_fit(lengths: np.ndarray, limit: int) -> list[list[int]]:
    """Put items, longest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms: list[int] = []  # the sizes of room that some bin has, in order
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(rooms, length)
        if at == len(rooms):
            target, room = len(bins), limit
            bins.append([])
        else:
            room = rooms[at]
            target = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
        bins[target].append(item)
        left = room - length
        if left:
            if not by_room[left]:
                insort(rooms, left)
            by_room[left].append(target)
    return bins


def _merge(limit: int):
    """Best-fit pack the bins of a partition, at most MERGE_ITEMS at a time."""

    def pack(items: list[list[dict]]) -> pa.RecordBatch:
        lengths = np.array([sum(p["length"] for p in item) for item in items], dtype=np.int64)
        packed = [[p for i in found for p in items[i]] for found in best_fit(lengths, limit)]
        return pa.record_batch([
            pa.array(packed, pa.list_(pa.struct([("piece_key", pa.int64()), ("length", pa.int64())]))),
            pa.array([sum(p["length"] for p in b) for b in packed], pa.int64()),
        ], names=["members", "filled"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: list[list[dict]] = []
        for batch in batches:
            items += batch.column(0).to_pylist()
            if len(items) >= MERGE_ITEMS:
                yield pack(items)
                items = []
        if items:
            yield pack(items)

    return run


def pack_pieces(pieces: DataFrame, limit: int = 4096, slack: float = 0.002, fan_in: int = 8) -> DataFrame:
    """Place every piece (piece_key, length) in a sequence of at most ``limit`` tokens.

    Sequences with at most ``slack`` of their room left are final after each
    round; the rest are merged with those of other partitions, ``fan_in`` to
    one, until one partition is left.  When a round saves less than one in a
    hundred, only sequences that are at most half full travel on, as any two of
    them fit together.  Returns piece_key, sequence_id and offset.
    """
    bins = pieces.select(F.array(F.struct("piece_key", "length")).cast(_BIN).alias("members"))
    done, parts = [], max(1, bins.rdd.getNumPartitions())
    before = None
    while True:
        packed = staged(bins.mapInArrow(_merge(limit), f"members {_BIN}, filled long"), "packing")
        full = F.col("filled") >= limit * (1 - slack)
        count = packed.filter(~full).count()
        if parts == 1 or (before is not None and count > 0.99 * before):
            full = F.col("filled") > limit // 2
            count = packed.filter(~full).count()
        if count <= 1:
            done.append(packed)
            break
        done.append(packed.filter(full))
        before, parts = count, max(-(-parts // fan_in), -(-count // MERGE_ITEMS))
        bins = packed.filter(~full).select("members").repartition(parts)
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionAll(more)
    placed = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members").select(
        "sequence_id", F.inline(F.transform(
            F.sequence(F.lit(1), F.size("members")),
            lambda i: F.struct(
                F.element_at("members", i)["piece_key"].alias("piece_key"),
                F.aggregate(F.slice("members", F.lit(1), i - 1), F.lit(0).cast("long"),
                            lambda total, m: total + m["length"]).alias("offset"),
            ),
        )),
    )
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Pack all documents into sequences of at most ``limit`` tokens.

    ``tokenizer_path`` is a tokenizers file whose vocabulary drops white space;
    by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.  Every
    document ends with id 1, so empty and NULL texts take one token; only
    documents longer than a sequence are cut.  Repeated rows are packed each for
    themselves, other columns are ignored, and an empty table gives no rows.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit integers), sequence_id
    and offset (place in the sequence, without gaps from 0).
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = staged(tokenized_pieces(docs, path, limit), "pieces")
    placed = pack_pieces(pieces.select("piece_key", "length"), limit)
    return pieces.join(placed, "piece_key").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
