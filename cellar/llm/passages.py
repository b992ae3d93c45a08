"""Remove passages that an earlier document already has, word for word.

A passage is a window of 50 consecutive words.  The smallest hash of any ten
words in a row inside a window is its minimiser; neighbouring windows mostly
share it, and equal windows always do.  So windows travel together as one string
of words to the bucket of their minimiser, where sorting brings equal windows
next to each other.

Only minimisers that more than one document has can hold a repeated passage,
and equal strings travel once, so text that is unique stays where it is and a
passage copied a million times does not fill its bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.storage import staged
from cellar.llm.words import Texts, mix, slices, whole_windows, windows

RUN = 10
LONGEST = 64


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (size - span)], values[size - span:]) if size > span else values


def minimisers(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first words of all windows of ``size`` words, and their minimisers."""
    words = texts.words()
    if len(words) < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    run = min(RUN, size)
    starts = np.flatnonzero(whole_windows(texts.first, size, len(words)))
    return starts, _least(windows(words, run), size - run + 1)[starts].view(np.int64)


def _marks(size: int):
    """The distinct minimisers of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part.column(2))
                starts, marks = minimisers(texts, size)
                owner = texts.text_of_word()[starts]
                order = np.lexsort((marks, owner))
                owner, marks = owner[order], marks[order]
                new = np.ones(len(marks), dtype=bool)
                new[1:] = (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1])
                owner, marks = owner[new], marks[new]
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.record_batch([part.column(0), part.column(1), pa.ListArray.from_arrays(offsets, pa.array(marks))],
                                      names=["row_key", "doc_id", "marks"])

    return run


def _strings(size: int):
    """The strings of consecutive windows with one of the shared minimisers of their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = Texts(part.column(2))
                starts, marks = minimisers(texts, size)
                owner = texts.text_of_word()[starts]
                shared = part.column(3)
                wanted = mix(shared.flatten().to_numpy().view(np.uint64)
                             + np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy())).astype(np.uint64))
                hit = np.isin(mix(marks.view(np.uint64) + owner.astype(np.uint64)), wanted)
                starts, marks, owner = starts[hit], marks[hit], owner[hit]
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (marks[1:] != marks[:-1]) | (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])
                begun = np.flatnonzero(new)
                lengths = np.diff(np.append(begun, len(starts)))
                new[[b + i for b, n in zip(begun[lengths > LONGEST], lengths[lengths > LONGEST], strict=True)
                     for i in range(LONGEST, n, LONGEST)]] = True
                begun = np.flatnonzero(new)
                lengths = np.diff(np.append(begun, len(starts)))
                first = starts[begun]
                # The words of the slice with one space between them, and where each word lies.
                kept = ~texts.space
                kept[1:] |= kept[:-1] & texts.space[1:]
                plain = np.where(texts.space, np.uint8(0x20), texts.bytes)[kept].tobytes()
                place = np.cumsum(kept) - 1
                begin, end = place[texts.starts[first]], place[texts.ends[first + lengths + size - 2] - 1] + 1
                base = texts.first[owner[begun]]
                yield pa.record_batch([
                    part.column(0).take(pa.array(owner[begun])), part.column(1).take(pa.array(owner[begun])),
                    pa.array(marks[begun]), pa.array([plain[i:j] for i, j in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary()),
                    pa.array(first - base, pa.int64()), pa.array(lengths, pa.int64()),
                ], names=["row_key", "doc_id", "mark", "words", "start", "n_windows"])

    return run


def _windows(size: int):
    """The windows of every string, as 128-bit hashes of their words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words", 1 << 20):
                texts = Texts(part.column(2))
                words = texts.words()
                starts = np.flatnonzero(whole_windows(texts.first, size, len(words)))
                owner = texts.text_of_word()[starts]
                index = pa.array(owner)
                yield pa.record_batch([
                    pa.array(windows(words, size)[starts].view(np.int64)),
                    pa.array(windows(mix(words + np.uint64(1)), size)[starts].view(np.int64)),
                    part.column(3).take(index), part.column(0).take(index), part.column(1).take(index),
                    pa.array(starts - texts.first[owner], pa.int64()),
                ], names=["w1", "w2", "owner", "mark", "string_key", "at"])

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows sorted by hash and document, those that an earlier document has too."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        w1, w2, owner = (batch.column(i).to_numpy() for i in range(3))
        new = np.ones(len(w1), dtype=bool)
        new[1:] = (w1[1:] != w1[:-1]) | (w2[1:] != w2[:-1])
        first = owner[np.maximum.accumulate(np.where(new, np.arange(len(w1)), 0))]
        if last and last[:2] == (w1[0], w2[0]):
            first[: int(np.argmax(new[1:])) + 1 if new[1:].any() else len(new)] = last[2]
        last = (w1[-1], w2[-1], first[-1])
        index = pa.array(np.flatnonzero(first < owner))
        yield pa.record_batch([batch.column(i).take(index) for i in (3, 4, 5)], names=["mark", "string_key", "at"])


def repeated_ranges(docs: DataFrame, size: int = 50) -> DataFrame:
    """Word ranges (from, to) of ``docs`` (row_key, doc_id, text) found in earlier documents, by row_key."""
    marks = staged(docs.mapInArrow(_marks(size), "row_key long, doc_id long, marks array<long>"), "passage-marks")
    single = marks.select("row_key", "doc_id", F.explode("marks").alias("mark"))
    shared = staged(
        single.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .filter("low < high").select("mark"), "passage-marks")
    wanted = staged(single.join(shared, "mark").groupBy("row_key").agg(F.collect_set("mark").alias("marks")), "passage-marks")
    strings = staged(
        docs.join(wanted, "row_key").select("row_key", "doc_id", "text", "marks").mapInArrow(
            _strings(size), "row_key long, doc_id long, mark long, words binary, start long, n_windows long")
        .withColumn("string_key", F.xxhash64("words")), "passage-strings")

    distinct = staged(strings.groupBy("mark", "string_key", "words").agg(F.min("doc_id").alias("owner")), "passage-strings")
    sorted_windows = (
        distinct.select("mark", "string_key", "words", "owner").repartition("mark")
        .mapInArrow(_windows(size), "w1 long, w2 long, owner long, mark long, string_key long, at long")
        .sortWithinPartitions("w1", "w2", "owner"))
    repeats = sorted_windows.mapInArrow(_repeats, "mark long, string_key long, at long")
    inside = staged(
        distinct.select("mark", "string_key", "owner").join(
            repeats.groupBy("mark", "string_key").agg(F.collect_set("at").alias("at")), ["mark", "string_key"], "left"),
        "passage-repeats")
    # A later holder of a string loses all of it; the first one what is repeated within.
    found = strings.select("row_key", "doc_id", "mark", "string_key", "start", "n_windows").join(inside, ["mark", "string_key"])
    whole = F.array(F.struct(F.col("start").alias("from"), (F.col("start") + F.col("n_windows") + size - 1).alias("to")))
    parts = F.transform("at", lambda i: F.struct((F.col("start") + i).alias("from"), (F.col("start") + i + size).alias("to")))
    ranges = found.select("row_key", F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(parts).alias("ranges"))
    return staged(
        ranges.filter("ranges is not null").groupBy("row_key").agg(F.flatten(F.collect_list("ranges")).alias("ranges")),
        "passage-ranges")


def _removed(texts: Texts, ranges: list) -> np.ndarray:
    """Which words of the slice lie in the ranges of their text."""
    steps = np.zeros(len(texts.starts) + 1, dtype=np.int64)
    for i, own in enumerate(ranges):
        if own is not None and len(own):
            at = np.array([(r["from"], r["to"]) for r in own]) + texts.first[i]
            np.add.at(steps, at[:, 0], 1)
            np.add.at(steps, at[:, 1], -1)
    return np.cumsum(steps)[:-1] > 0


def _parts(text: pd.Series, ranges: pd.Series) -> Iterator[tuple[Texts, np.ndarray]]:
    batch = pa.record_batch({"text": pa.array(text, pa.large_string())})
    at = 0
    for part in slices(batch):
        texts = Texts(part.column(0))
        yield texts, _removed(texts, ranges.iloc[at: at + len(texts)].tolist())
        at += len(texts)


@F.pandas_udf(T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                            T.StructField("kept_sha256", T.StringType())]))
def _digests(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    rows = []
    for texts, removed in _parts(text, ranges):
        words = texts.bytes.tobytes()
        for i in range(len(texts)):
            own = words[texts.offsets[i]: texts.offsets[i + 1]].split()
            gone = removed[texts.first[i]: texts.first[i + 1]]
            lost = int(gone.sum())
            kept = [w for w, g in zip(own, gone.tolist(), strict=True) if not g] if lost else own
            rows.append((len(own), lost, hashlib.sha256(b" ".join(kept)).hexdigest()))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])


@F.pandas_udf(T.StringType())
def _without(text: pd.Series, ranges: pd.Series) -> pd.Series:
    """The texts without the words in the ranges and the white space after those."""
    rows = []
    for texts, removed in _parts(text, ranges):
        steps = np.zeros(len(texts.bytes) + 1, dtype=np.int64)
        until = np.append(texts.starts[1:], len(texts.bytes))
        last = texts.first[1:][np.diff(texts.first) > 0] - 1
        until[last] = texts.offsets[1:][np.diff(texts.first) > 0]
        steps[texts.starts[removed]] += 1
        np.add.at(steps, until[removed], -1)
        kept = np.cumsum(steps)[:-1] == 0
        for i in range(len(texts)):
            own = slice(texts.offsets[i], texts.offsets[i + 1])
            rows.append(texts.bytes[own][kept[own]].tobytes().decode())
    return pd.Series(rows, dtype=object)


def _with_ranges(docs: DataFrame, size: int) -> tuple[DataFrame, Column, Column]:
    """Every row of ``docs`` as a struct, with its text and the ranges to remove."""
    key = F.xxhash64(F.col("doc_id").cast("long"), "text")
    rows = docs.select(key.alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = repeated_ranges(rows.filter("doc_id is not null and text is not null"), size)
    joined = docs.select(key.alias("row_key"), F.struct("*").alias("doc")).join(ranges, "row_key", "left")
    return joined, F.col("doc.text"), F.col("ranges")


def passage_report(docs: DataFrame, size: int = 50) -> DataFrame:
    """How many words of each document repeat passages of documents with a smaller doc_id.

    Words are runs of characters other than ASCII white space.  A word goes when
    it lies in a window of ``size`` words that also starts in a document with a
    smaller doc_id, judged on the texts as they come in.  Returns a row per row
    of ``docs``: doc_id, n_words, n_removed, and kept_sha256 of the words that
    stay, joined by one space.  NULL texts have no words.  Rows without a doc_id
    neither lose words nor cost others theirs, and rows that share a doc_id do
    not affect each other.  Other columns are ignored.
    """
    joined, text, ranges = _with_ranges(docs.select("doc_id", "text"), size)
    return joined.withColumn("found", _digests(text, ranges)).select("doc.doc_id", "found.*")


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` with the words that ``passage_report`` counts cut out of their texts.

    What stays keeps its white space, and texts without repeats stay as they
    are.  All rows and columns stay; n_chars, if there, is brought up to date.
    """
    joined, text, ranges = _with_ranges(docs, size)
    cut = joined.withColumn("cut", F.when(ranges.isNull(), text).otherwise(_without(text, ranges)))
    new = {"text": F.col("cut"), "n_chars": F.length("cut").cast("long")}
    return cut.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
