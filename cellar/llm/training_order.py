"""Write token sequences to files in the order in which training reads them.

A keyed permutation gives every sequence its place in the shuffled order before
anything moves.  Each range of places becomes one file of records of the same
length, so a reader goes through the files front to back, and one that stopped
seeks straight to the next record.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.permutation import permuted
from cellar.llm.storage import committed_file, file_system, qualified, staged
from cellar.llm.tokens import load_tokenizer, text_encoder
from cellar.session import new_run_dir

#: Bytes of text that make up a token at least, on average; only sizes of files depend on it.
BYTES_PER_TOKEN = 3
#: Numbers before the permutation stay below this.
MOST_PLACES = 1 << 62


def token_sequences(docs: DataFrame, tokenizer_path: str, length: int, end_id: int, width: int) -> DataFrame:
    """Cut each document's ids, closed by ``end_id``, into sequences of ``length``, the last filled up with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(text.as_py() or "").astype(f"<u{width}")
                n = len(ids) // length + 1
                filled = np.full(n * length, end_id, dtype=f"<u{width}")
                filled[: len(ids)] = ids
                for piece in range(n):
                    record = filled[piece * length: (piece + 1) * length].tobytes()
                    rows.append((doc_id, piece, min(len(ids) + 1 - piece * length, length), record))
                    size += len(record)
                if size > 8 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                               names=["doc_id", "piece", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, length int, ids binary")


def write_training_shards(docs: DataFrame, folder: str | None = None, tokenizer_path: str | None = None,
                          length: int = 512, key: int = 20260801, shard_bytes: int = 64 << 20) -> DataFrame:
    """Tokenise all documents and write their sequences in a shuffled order.

    ``tokenizer_path`` is a byte-level tokenizers file with an end-of-text token;
    by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names.  Files
    go to ``folder``, by default a fresh one in the shared folder, as
    ``shard-<number>.bin`` with records of ``length`` little-endian ids of 16 bits
    (32 for vocabularies that need them).

    Returns a row per sequence: doc_id, piece (from 0), length (ids without the
    filling), slot (place in the whole order, gapless from 0), shard, place (in
    the shard) and path.  The order depends on the key and the documents alone.
    NULL texts count as empty and give one sequence with the end token; rows
    with the same doc_id, or none, get neighbouring slots.  Other columns are
    ignored; an empty table gives no rows and no files.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = qualified(docs.sparkSession, folder or new_run_dir(docs.sparkSession, "training-order"))
    tokenizer = load_tokenizer(path)
    end_id = tokenizer.token_to_id("<|endoftext|>")
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4

    size = F.coalesce(F.octet_length("text"), F.lit(0))
    low, high, longest, sequences = docs.agg(
        F.min("doc_id"), F.max("doc_id"), F.max(size), F.sum(F.floor(size / (BYTES_PER_TOKEN * length)) + 1)).first()
    low, high = low or 0, high or 0
    pieces = (longest or 0) // length + 1  # a token has a byte at least
    places = (high - low + 2) * pieces
    if places <= MOST_PLACES and high < MOST_PLACES:
        document = F.coalesce("doc_id", F.lit(high + 1)) - low
    else:  # ids all over the 64-bit range: hashes that coincide share a place
        document = F.pmod(F.xxhash64("doc_id"), F.lit(MOST_PLACES // pieces))
        places = MOST_PLACES // pieces * pieces
    shards = max(1, -(-(sequences or 0) * length * width // shard_bytes))
    number = document * pieces + F.col("piece")
    ordered = (
        token_sequences(docs, path, length, end_id, width)
        .withColumn("order", permuted(number, places, key))
        .withColumn("shard", F.expr(f"cast(order div {-(-places // shards)} as int)"))
        .repartitionById(shards, F.col("shard")).sortWithinPartitions("order", "doc_id", "length")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        name, at = f"{folder}/shard-{batch.column(4)[0].as_py():06d}.bin", 0
        with committed_file(name) as out:
            while batch is not None:
                out.write(b"".join(batch.column(3).to_pylist()))
                n = batch.num_rows
                yield pa.record_batch([*batch.columns[:3], batch.column(4), pa.array(np.arange(at, at + n)), pa.array([name] * n)],
                                      names=["doc_id", "piece", "length", "shard", "place", "path"])
                at += n
                batch = next(batches, None)

    written = staged(ordered.select("doc_id", "piece", "length", "ids", "shard").mapInArrow(
        write, "doc_id long, piece int, length int, shard int, place long, path string"), "training-order")
    counts = written.groupBy("shard").agg(F.count("*").alias("records")).orderBy("shard").collect()  # a row per file
    starts, before = [], 0
    for row in counts:
        starts.append((row["shard"], before))
        before += row["records"]
    first = docs.sparkSession.createDataFrame(starts, "shard int, first long")
    return written.join(F.broadcast(first), "shard").select(
        "doc_id", "piece", "length", (F.col("first") + F.col("place")).alias("slot"), "shard", "place", "path")


def read_records(path: str, length: int = 512, width: int = 2, start: int = 0) -> Iterator[np.ndarray]:
    """The sequences of a file in order, from record ``start`` on."""
    fs, inner = file_system(path)
    stride = length * width
    with fs.open_input_file(inner) as stream:
        stream.seek(start * stride)
        while record := stream.read(stride):
            yield np.frombuffer(record, dtype=f"<u{width}")
