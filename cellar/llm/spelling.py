"""Spelling variants: words that differ from a much more frequent word by one edit.

The vocabulary is counted over whole texts, then cut into blocks in which words
can be one edit apart at all: an edit leaves either the first or the second half
of a word as it is.  A block is scanned in sorted order.  The rows of the edit
matrix belong to prefixes, so a word only computes those behind the prefix that it
shares with its predecessor, and for all words of the block at once.  A prefix
that is more than one edit from every other word ends the scan of all words
that begin with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.storage import staged

_RUN = re.compile("[a-zÀ-ÿ]+")
MAX_COUNTED = 300_000
LONG_TEXT = 1 << 20
PART = 20_000


def word_runs(text: str) -> Counter:
    """How often each run of letters occurs, with A to Z in lower case."""
    text = text.encode(errors="surrogatepass").lower().decode(errors="surrogatepass")
    if len(text) < LONG_TEXT:
        return Counter(_RUN.findall(text))
    return Counter(m[0] for m in _RUN.finditer(text))  # one word in memory at a time


def count_words(docs: DataFrame, least_length: int = 6, least: int = 5, drop_every: int | None = 199) -> DataFrame:
    """Every word of at least ``least_length`` characters and ``least`` occurrences: word, n.

    With ``drop_every``, one character is left out of the runs of a document whose
    CRC-32 with the doc_id is divisible by it, which plants misspellings at a known rate.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            found = pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return found

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                start = crc32(f"{'' if doc_id.as_py() is None else doc_id}:".encode())
                for word, n in word_runs(text.as_py() or "").items():
                    if len(word) < least_length:
                        continue
                    if drop_every and (h := crc32(word.encode(), start)) % drop_every == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < least_length:
                            continue
                    counts[word] += n
                if len(counts) > MAX_COUNTED:
                    yield counted()
        yield counted()

    words = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def near_pairs(codes: np.ndarray, lengths: np.ndarray, depth: int, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs one edit apart in a sorted list: (index of a word, index of a query).

    ``codes`` has a row of character codes per word, padded by two zeros at least.
    Only words that have the first ``depth`` characters in common are compared.

    Every prefix is a range of the sorted list.  For all prefixes of one length and all
    queries within reach of them, the edit matrix has a row of three distances, about
    its diagonal; the ranges of longer prefixes take theirs from it.
    """
    same = codes[1:] == codes[:-1]
    shared = np.append([-1], np.where(same.all(axis=1), codes.shape[1], same.argmin(axis=1)))
    starts = np.flatnonzero(shared < depth)
    ends = np.append(starts[1:], len(codes))
    at = np.searchsorted(starts, queries, side="right") - 1
    busy = ends[at] - starts[at] > 1
    at, query = at[busy], queries[busy]
    low, middle, high = np.ones(len(at), np.int8), np.zeros(len(at), np.int8), np.ones(len(at), np.int8)
    words, others = [], []
    while len(at):
        ended = np.flatnonzero(lengths[starts[at]] == depth)
        beside = lengths[query[ended]] - depth
        distance = np.select([beside == -1, beside == 0, beside == 1], [low[ended], middle[ended], high[ended]], 2)
        words.append(starts[at[ended[distance == 1]]])
        others.append(query[ended[distance == 1]])

        edges = np.flatnonzero(shared <= depth)
        longer = lengths[edges] > depth
        next_starts, next_ends = edges[longer], np.append(edges[1:], len(codes))[longer]
        first = np.searchsorted(next_starts, starts)
        branches = np.searchsorted(next_starts, ends) - first
        wide = branches[at]
        pair = np.repeat(np.arange(len(at)), wide)
        below = np.repeat(first[at] - np.cumsum(wide) + wide, wide) + np.arange(len(pair))
        code, query = codes[next_starts[below], depth], query[pair]
        before = codes[query, depth - 1] != code if depth else True
        low = np.minimum(low[pair] + before, middle[pair] + 1)
        new_middle = np.minimum(np.minimum(middle[pair] + (codes[query, depth] != code), high[pair] + 1), low + 1)
        high = np.minimum(high[pair] + (codes[query, depth + 1] != code), new_middle + 1)
        # A range with nothing within reach but its own word is done.
        keep = np.minimum(np.minimum(low, new_middle), high) <= 1
        keep &= (next_ends[below] - next_starts[below] > 1) | (next_starts[below] != query)
        at, query, low, middle, high = below[keep], query[keep], low[keep], new_middle[keep], high[keep]
        starts, ends, depth = next_starts, next_ends, depth + 1
    return (np.concatenate(words), np.concatenate(others)) if words else (queries[:0], queries[:0])


def _near_report(side: int, size: int, entries: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    """Per word of some whole blocks: its near words there, and the most frequent of them.

    Every pair counts in one block only.
    """
    words = entries.to_pylist()
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max()) + 2
    codes = np.frombuffer(b"".join([w.encode("latin-1").ljust(width, b"\0") for w in words]), np.uint8).reshape(-1, width)
    half = size // 2
    left, right = [], []
    for i in range(0, len(words), PART):
        a, b = near_pairs(codes, lengths, size - half if side else half, np.arange(i, min(i + PART, len(words))))
        keep = np.minimum(lengths[a], lengths[b]) == size  # two longer words meet in the blocks of their own length
        if side:  # words that share their first half meet in a block of it
            columns = np.arange(half)
            keep &= (codes[a[:, None], lengths[a][:, None] - 1 - columns] != codes[b[:, None], lengths[b][:, None] - 1 - columns]).any(axis=1)
        left.append(a[keep])
        right.append(b[keep])
    word, near = np.concatenate(right), np.concatenate(left)
    if side:
        words = [w[::-1] for w in words]
    ranks = np.empty(len(words), np.int64)
    ranks[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((ranks[near], -counts[near], word))
    word, near = word[order], near[order]
    firsts = np.flatnonzero(np.append([True], word[1:] != word[:-1])) if len(word) else word
    plain, best = pa.array(words, pa.string()), near[firsts]
    return pa.record_batch([plain.take(pa.array(word[firsts])), pa.array(np.diff(np.append(firsts, len(word)))),
                            pa.array(counts[best]), plain.take(pa.array(best))], names=["word", "n_near", "form_n", "form"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """For words (word, n) with a word one edit away: n_near, and the most frequent such word as (form_n, form)."""
    word, length = F.col("word"), F.length("word")
    blocks = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        blocks += [F.struct(F.lit(0).alias("side"), size.alias("size"), F.substring(word, F.lit(1), half).alias("part"), word.alias("entry")),
                   F.struct(F.lit(1).alias("side"), size.alias("size"), F.substring(F.reverse(word), F.lit(1), size - half).alias("part"),
                            F.reverse(word).alias("entry"))]
    placed = vocabulary.select("n", F.explode(F.array(*blocks)).alias("b")).select("b.*", "n").filter("size > 0")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last, n_held = None, 0

        def report() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            held.clear()
            return _near_report(rows["side"][0].as_py(), rows["size"][0].as_py(), rows["entry"].combine_chunks(), rows["n"].to_numpy())

        # Blocks of one side and size are scanned together, up to about PART words or one block.
        for batch in batches:
            blocks = list(zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True))
            begin = 0
            for i, block in enumerate(blocks):
                if block == last:
                    continue
                if last is not None and (block[:2] != last[:2] or n_held + i - begin >= PART):
                    held.append(batch.slice(begin, i - begin))
                    yield report()
                    begin, n_held = i, 0
                last = block
            held.append(batch.slice(begin))
            n_held += batch.num_rows - begin
        if n_held:
            yield report()

    keys = ["side", "size", "part"]
    sorted_blocks = placed.repartition(*keys).sortWithinPartitions(*keys, "entry")
    met = sorted_blocks.mapInArrow(run, "word string, n_near long, form_n long, form string")
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best")).select(
        "word", "n_near", (-F.col("best.col1")).alias("form_n"), F.col("best.form").alias("form"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where the chain of forms from each word (word, form) ends: word, root.

    A form is always more frequent than its word, so chains end.  Every round
    doubles the number of steps taken.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = further.select("word", "root")
        if further.filter("next is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, ratio: int = 5, least_length: int = 6, least: int = 5, drop_every: int | None = 199) -> DataFrame:
    """The words of all documents, and the word that each is probably a variant of.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, with A to Z in lower
    case, that have ``least_length`` characters and ``least`` occurrences in all; for
    ``drop_every`` see ``count_words``.  Two words are near if one inserted, deleted
    or replaced character separates them.  ``form`` is a word's most frequent near
    word (of equally frequent ones the first in code-point order) if that has at least
    ``ratio`` times its occurrences; ``root`` is where following the forms ends, the word
    itself if it has none.  Returns word, form, root, n, n_near and form_n.

    NULL and empty texts have no words.  A row without a doc_id counts like any
    other, and so does every repeated row.  Other columns are ignored; an empty
    table gives no words.
    """
    vocabulary = staged(count_words(docs, least_length, least, drop_every), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    has_form = F.col("form_n") >= F.col("n") * ratio
    words = staged(near.select(
        "word", F.when(has_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n")), "near-words")
    roots = last_forms(words.filter("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
