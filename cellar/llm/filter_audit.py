"""How document filters overlap: what each removes in every order of applying them.

Four filters look at a text alone.  The fifth finds copies of earlier documents
with compressed tries: a trie holds full texts, and the smallest doc_id of each at
its end.  Tasks first find the copies among the rows that they read, so a text
with any number of copies is sent on about once per task.  The texts that are left
are partitioned by ranges of their beginnings, longer ones where many texts begin
alike, and meet in a trie per range.

What a document fails fits into five bits.  Counts by these bits are enough to
tell the outcome of all 120 orders, so no order is ever applied to the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.storage import staged

#: Few words, little variety, many capitals, markup characters, copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKUP = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")

TRIE_BYTES = 16 << 20
LONG_TEXT = 1 << 20
#: Bytes of a text by which ranges are formed; the next length is for ranges that come out too large.
PREFIXES = (16, 128, 1024, 8192)
MOST_WIDE = 1000
LEAST_WIDE = 8 << 20


def text_failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits."""
    if len(text) < LONG_TEXT:
        found = text.split()
        n_words, words = len(found), set(found)
    else:  # one word in memory at a time
        n_words, words = 0, set()
        for word in _WORD.finditer(text):
            n_words += 1
            words.add(word[0])

    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return (
        (n_words < 200)
        | (100 * len(words) < 50 * n_words) << 1
        | (100 * count(_CAPITALS) > 2 * (len(text) - count(_CONTINUATION))) << 2
        | (count(_MARKUP) > 0) << 3
    )


class Node:
    """Part of a text in a compressed trie; ``least`` is the smallest id of the text that ends here."""

    __slots__ = ("below", "failures", "label", "least")

    def __init__(self, label: bytes):
        self.label, self.below = label, {}
        self.least: int | None = None
        self.failures: int | None = None


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` has in common with ``text`` from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Whole texts with the smallest id of each."""

    def __init__(self) -> None:
        self.root, self.size = Node(b""), 0

    def add(self, text: bytes, doc_id: int | None) -> Node:
        """The node at which the text ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.size += len(child.label) + 500
                at = len(text)
            elif text.startswith(child.label, at):
                at += len(child.label)
            else:
                n = _shared(child.label, text, at)
                upper = node.below[text[at]] = Node(child.label[:n])
                child.label = child.label[n:]
                upper.below[child.label[0]] = child
                child, at = upper, at + n
            node = child
        if doc_id is not None:
            node.least = doc_id if node.least is None else min(node.least, doc_id)
        return node


def _is_copy(doc_id: int | None, node: Node) -> bool:
    return doc_id is not None and node.least is not None and doc_id > node.least


def _local_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failures of each document as far as a part of the table tells.

    Only the texts that may still be copies of others are passed on.
    """

    def judged(rows: list[tuple[int | None, str | None, Node, bytes]]) -> pa.RecordBatch:
        found = []
        for doc_id, part, node, text in rows:
            copy = _is_copy(doc_id, node)
            open_text = text if not copy and doc_id is not None else None
            found.append((doc_id, part, node.failures | copy * COPY, None if open_text is None else text[: PREFIXES[0]],
                          None if open_text is None else len(text), open_text))
        kinds = [pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.binary()]
        columns = zip(*found, strict=True) if found else [[]] * 6
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                               names=["doc_id", "part", "failures", "start", "size", "text"])

    trie, rows = TextTrie(), []
    for batch in batches:
        for doc_id, part, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            text = text.as_py() or b""
            node = trie.add(text, doc_id)
            if node.failures is None:
                node.failures = text_failures(text)
            rows.append((doc_id, part, node, text))
            if trie.size > TRIE_BYTES or len(rows) > 50_000:
                yield judged(rows)
                trie, rows = TextTrie(), []
    yield judged(rows)


def _copies_in_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failures including copies, from rows sorted by the range that their text belongs to."""

    def judged(rows: list[tuple[int, str | None, int, Node]]) -> pa.RecordBatch:
        found = [(doc_id, part, failures | _is_copy(doc_id, node) * COPY) for doc_id, part, failures, node in rows]
        columns = zip(*found, strict=True) if found else [[]] * 3
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, [pa.int64(), pa.string(), pa.int32()], strict=True)],
                               names=["doc_id", "part", "failures"])

    trie, rows, last = TextTrie(), [], None
    for batch in batches:
        for *row, text, start, spread in zip(*(batch.column(i).to_pylist() for i in range(3)), *batch.columns[3:], strict=True):
            here = (start.as_py(), spread.as_py())
            if here != last and (trie.size > TRIE_BYTES or len(rows) > 50_000):
                yield judged(rows)
                trie, rows = TextTrie(), []
            last = here
            rows.append((*row, trie.add(text.as_py(), row[0])))
    yield judged(rows)


def _with_ranges(texts: DataFrame) -> DataFrame:
    """Add by what to partition: the beginning of a text, as long as it takes to keep ranges small.

    A beginning counts as too common from a thousandth of all bytes on, so there are
    never more than ``MOST_WIDE`` of them to broadcast.
    """
    total = texts.agg(F.sum("size")).first()[0] or 0
    ranges, spread = texts, F.lit(0).cast("long")
    for length in (*PREFIXES[1:], None):
        wide = ranges.groupBy("start").agg(F.sum("size").alias("bytes")).filter(
            F.col("bytes") > max(total // MOST_WIDE, LEAST_WIDE)).select("start", F.lit(True).alias("wide"))
        wide = staged(wide, "common-beginnings")
        if wide.isEmpty():
            break
        ranges = ranges.join(F.broadcast(wide), "start", "left")
        if length is None:  # texts alike for thousands of characters: deal them out by what they are as a whole
            return ranges.withColumn("spread", F.when(F.col("wide"), F.xxhash64("text")).otherwise(spread)).drop("wide")
        ranges = ranges.withColumn(
            "start", F.when(F.col("wide"), F.expr(f"substring(text, 1, {length})")).otherwise(F.col("start"))).drop("wide")
    return ranges.withColumn("spread", spread)


def document_failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """The filters that each document fails: doc_id, part, failures (bits in the order of FILTERS).

    The last filter marks a text that equals the text of a smaller doc_id.  A NULL
    text counts as empty, a NULL part as the empty string.  Rows without a doc_id are
    no copies, and nothing is a copy of them; repeated rows are no copies of each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       F.col("text").cast("binary").alias("text"))
    local = staged(rows.mapInArrow(
        _local_copies, "doc_id long, part string, failures int, start binary, size long, text binary"), "local-copies")
    open_texts = _with_ranges(local.filter("size is not null"))
    met = (
        open_texts.select("doc_id", "part", "failures", "text", "start", "spread").repartitionByRange("start", "spread")
        .sortWithinPartitions("start", "spread").mapInArrow(_copies_in_ranges, "doc_id long, part string, failures int"))
    return met.unionAll(local.filter("size is null").select("doc_id", "part", "failures"))


def filter_interactions(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of all orders, per part.

    ``failures`` is as from ``document_failures``; ``labels`` (doc_id, quality, toxic) marks
    some documents as good (quality 1) or toxic (toxic 1), once for any number of
    repeated rows.  Returns part, filter_order, step (from 1), and numbers of documents:
    kept after the step, removed by it, redundant (failing the filter, but removed
    earlier), unique_fails (failing this filter only), good_lost and toxic_lost (removed by
    the step), and shapley (removed by the filter, summed over all orders).
    """
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    kinds = failures.join(marks, "doc_id", "left").groupBy("part", "failures").agg(
        F.count("*").alias("n"), F.sum(F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    # Per part and set of filters: the documents that pass all of them.
    every = (1 << len(FILTERS)) - 1
    passing = (
        kinds.withColumn("filters", F.explode(F.sequence(F.lit(0), F.lit(every))))
        .groupBy("part", "filters").agg(*[F.sum(F.when(F.col("failures").bitwiseAND(F.col("filters")) == 0, F.col(c)).otherwise(0)).alias(c)
                                          for c in ("n", "good", "toxic")]))
    by_part = passing.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("filters", F.struct("n", "good", "toxic")))).alias("passing"))

    steps = [("".join(order), i + 1, sum(1 << FILTERS.index(f) for f in order[:i]), 1 << FILTERS.index(order[i]))
             for order in permutations(FILTERS) for i in range(len(FILTERS))]
    names, numbers, before, own = (F.lit(list(column)) for column in zip(*steps, strict=True))
    step = F.explode(F.arrays_zip(names.alias("filter_order"), numbers.alias("step"), before.alias("before"), own.alias("own")))
    rows = by_part.select("part", "passing", step.alias("s")).select("part", "passing", "s.*")

    def left(filters, what: str = "n"):
        return F.element_at("passing", filters)[what]

    after = F.col("before").bitwiseOR(F.col("own"))
    others = F.lit(every) - F.col("own")
    counted = rows.select(
        "part", "filter_order", "step", "own", left(after).alias("kept"), (left(F.col("before")) - left(after)).alias("removed"),
        (left(F.lit(0)) - left(F.col("own"))).alias("fails"), (left(others) - left(F.lit(every))).alias("unique_fails"),
        (left(F.col("before"), "good") - left(after, "good")).alias("good_lost"),
        (left(F.col("before"), "toxic") - left(after, "toxic")).alias("toxic_lost"))
    shapley = counted.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return counted.join(shapley, ["part", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", "shapley")
