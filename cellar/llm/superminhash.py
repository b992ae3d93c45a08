"""Near-duplicate documents by SuperMinHash signatures.

Every shingle deals its ranks to the places of a signature by a random permutation
of its own, one rank to a place, so the places are filled more evenly than by
independent hash functions.  Ranks come in rising order: once all places of a text are
filled, no later rank can be smaller, and the text is done.  Most texts need two to
four ranks per shingle instead of one for every place.

Texts with the same set of shingles are one from then on.  Those that share a band of
their signatures are candidates.  They are first compared with one central member of
their group, which connects most groups already.  Only groups that still belong to
several components are compared further, in blocks, each of which joins its members
by union-find and returns fewer links than it has members.  Every link is confirmed on
the full sets of shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.near import components
from cellar.llm.storage import staged
from cellar.llm.words import mix, slices

SHINGLE = 5
BANDS = 24
BAND = 5
PLACES = BANDS * BAND
BLOCK = 1000
FILTER_BUCKETS = 1 << 20
LONG_TEXT = 1 << 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_EMPTY = np.uint32(0xFFFFFFFF)
_GOLDEN = 0x9E3779B97F4A7C15
_FACTORS = np.random.default_rng(20260802).integers(1 << 62, dtype=np.uint64, size=max(SHINGLE, BAND)) * np.uint64(2) + np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit SipHash of each word, so that no chosen or patterned words collide."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with A to Z in lower case, and how many each text has."""
    if len(texts) == 1 and len(texts[0]) > LONG_TEXT:  # not all words of a long text in memory at once
        found, parts = (m[0].lower() for m in _WORD.finditer(texts[0])), []
        while some := list(islice(found, 100_000)):
            parts.append(word_hashes(some))
        hashes = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
        return hashes, np.array([len(hashes)])
    words = [text.lower().split() for text in texts]
    return word_hashes(list(chain.from_iterable(words))), np.array([len(w) for w in words], dtype=np.int64)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as hashes, in order, and how many each has.

    A text of one to four words has one shingle, all its words.
    """
    words, counts = _hashed(texts)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(ends, counts) - np.arange(len(words))  # words from here to the end of the text
    begin = np.flatnonzero((left >= SHINGLE) | ((left == counts[owner]) if len(owner) else False))
    hashes = np.zeros(len(begin), np.uint64)
    for i in range(SHINGLE):
        inside = left[begin] > i
        hashes[inside] += mix(words[begin[inside] + i]) * _FACTORS[i]
    hashes, owner = mix(hashes), owner[begin]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(texts))


def signatures(hashes: np.ndarray, sizes: np.ndarray, places: int = PLACES) -> np.ndarray:
    """The SuperMinHash signature of each set (``hashes`` one set after another, ``sizes`` their sizes).

    The value at a place is the smallest rank that an element deals to it: the number
    of the round in the upper bits, random bits below.  An empty set has no ranks.
    """
    found = np.full((len(sizes), places), _EMPTY, np.uint32)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    flat, alive = found.reshape(-1), np.arange(len(hashes))
    order = np.tile(np.arange(places, dtype=np.uint8), (len(hashes), 1))
    for step in range(places):
        draw = mix(hashes[alive] + np.uint64((step + 1) * _GOLDEN & 0xFFFFFFFFFFFFFFFF))
        other = step + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - step) >> np.uint64(32)).astype(np.int64)
        place = order[alive, other]
        order[alive, other] = order[alive, step]
        rank = (draw >> np.uint64(40)).astype(np.uint32) | np.uint32(step << 24)
        np.minimum.at(flat, owner[alive] * places + place, rank)
        waiting = (found == _EMPTY).any(axis=1)
        alive = alive[waiting[owner[alive]]]
        if not len(alive):
            break
    return found


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text_key, n_shingles, a 128-bit key of the whole set, and the keys of its bands."""
    names = ["doc_id", "text_key", "n_shingles", "set_key", "bands"]
    for batch in batches:
        for part in slices(batch):
            texts = [t or b"" for t in part.column(1).cast(pa.large_binary()).to_pylist()]
            hashes, sizes = shingle_sets(texts)
            some = np.flatnonzero(sizes)
            starts = (np.cumsum(sizes) - sizes)[some]
            keys = [np.add.reduceat(mix(hashes + np.uint64(salt)), starts) if len(some) else hashes for salt in (1, 2)]
            rows = signatures(hashes, sizes)[some].reshape(-1, BANDS, BAND).astype(np.uint64)
            bands = mix((rows * _FACTORS[:BAND]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            set_keys, band_keys = [None] * len(texts), [None] * len(texts)
            for i, key, own in zip(some.tolist(), np.stack(keys, axis=1), bands.view(np.int64), strict=True):
                set_keys[i], band_keys[i] = key.tobytes(), own
            yield pa.record_batch([part.column(0), part.column(2), pa.array(sizes, pa.int64()), pa.array(set_keys, pa.binary()),
                                   pa.array(band_keys, pa.list_(pa.int64()))], names=names)


def are_similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct hashes share at least ``percent`` of their union."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets of shingles are similar enough; many a may share a b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                if (centre := batch.column(1)[i].as_py()) != last:
                    last, known = centre, shingle_sets([batch.column(3)[i].as_py()])[0]
                if are_similar(shingle_sets([batch.column(2)[i].as_py()])[0], known, percent):
                    keep.append(i)
            index = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(index), batch.column(1).take(index)], names=["a", "b"])

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


class Forest:
    """Union-find over a few numbered members."""

    def __init__(self, roots: np.ndarray):
        _, self.parent = np.unique(roots, return_inverse=True)

    def join(self, a: int, b: int) -> None:
        """Make one group of two; members point straight to the root, so finding it takes one step."""
        self.parent[self.parent == self.parent[b]] = self.parent[a]


class Block:
    """The shingle sets of some members as numbers of the distinct shingles in the block."""

    def __init__(self, texts: list[bytes]):
        hashes, sizes, at = [], [], 0
        while at < len(texts):
            end, held = at + 1, len(texts[at])
            while end < len(texts) and held + len(texts[end]) < LONG_TEXT:
                held += len(texts[end])
                end += 1
            own = shingle_sets(texts[at:end])
            hashes.append(own[0])
            sizes.append(own[1])
            at = end
        self.sizes = np.concatenate(sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes
        known, self.codes = np.unique(np.concatenate(hashes), return_inverse=True)
        self.held = np.zeros(len(known), dtype=np.int32)

    def similar(self, i: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Those of ``others`` that are similar enough to member i."""
        own = self.codes[self.starts[i]: self.starts[i] + self.sizes[i]]
        self.held[own] = 1
        sizes = self.sizes[others]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[others] - ends + sizes, sizes)
        shared = np.add.reduceat(self.held[self.codes[places]], ends - sizes)
        self.held[own] = 0
        return others[100 * shared >= percent * (self.sizes[i] + sizes - shared)]


def block_links(place: int, roots: np.ndarray, bands: np.ndarray, texts: list[bytes], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect members with different roots, as few as connect them.

    ``bands`` has the band keys of each member; two members are compared in the first
    band that they share, which must be ``place``, and only with the other side if there
    are two.
    """
    forest, links, block, n = Forest(roots), [], None, len(texts)
    one_side = (side == side[0]).all()
    for i in range(n - 1):
        others = i + 1 + np.flatnonzero((forest.parent[i + 1:] != forest.parent[i]) & (one_side | (side[i + 1:] != side[i])))
        others = others[(bands[others] == bands[i]).argmax(axis=1) == place]
        if not len(others):
            continue
        block = block or Block(texts)
        for j in block.similar(i, others, percent).tolist():
            if forest.parent[i] != forest.parent[j]:
                links.append((i, j))
                forest.join(i, j)
    return links


def _across_components(members: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links within band groups (place, band, node, root) that hold several roots.

    Two members have been compared with each other already.  Larger groups are cut into
    blocks of about BLOCK members, every two of which meet in a task of their own.
    """
    groups = members.groupBy("band").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = groups.filter("low < high and size > 2").select("band", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(mixed, "band").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = (placed.join(sets.select("node", "bands"), "node").join(texts, "node")
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "place", "node", "root", "bands", "text"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        side, nodes, links = group["own"].to_numpy(), group["node"].to_numpy(), []
        if group["i"].iloc[0] == group["j"].iloc[0] or (side != side[0]).any():
            links = block_links(int(group["place"].iloc[0]), group["root"].to_numpy(), np.stack(group["bands"]),
                                group["text"].tolist(), side, percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return met.groupBy("band", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def near_duplicate_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents connected by near-duplicate links.

    Two documents are linked when their sets of five-word shingles share at least
    ``percent`` of their union; A to Z count as lower case.  Returns a row per row of
    ``docs``: doc_id, n_shingles (size of the set), component_id (the smallest doc_id that
    links lead to, itself included) and kept (whether that is its own).

    A text of one to four words has one shingle, all its words.  NULL, empty and blank
    texts have none and are linked with nothing.  Rows without a doc_id are linked with
    nothing either; they have no component and are kept.  Repeated rows share a
    component.  Of different texts with the same doc_id each is compared for itself.
    Other columns are ignored.
    """
    text_key = F.xxhash64(F.col("text").cast("string"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key.alias("text_key"))
    sketches = staged(rows.mapInArrow(
        _sketches, "doc_id long, text_key long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    sets = staged(
        sketches.filter("doc_id is not null and set_key is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.any_value("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")

    members = sets.select("node", F.posexplode("bands").alias("place", "band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    grouped = staged(members.join(sizes, "band"), "band-members")
    weights = grouped.groupBy("node").agg(F.sum("size").alias("weight"))
    weighed = staged(grouped.join(weights, "node").select("place", "band", "node", "weight"), "band-members")
    centres = weighed.groupBy("band").agg(F.max(F.struct("weight", "node")).alias("centre"))
    pairs = weighed.join(centres, "band").filter("node != centre.node").select(
        F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct()

    # Most texts have no candidate.  A table of at most FILTER_BUCKETS numbers keeps them from moving.
    involved = staged(sets.join(weights.select("node"), "node", "left_semi").select("node", "first.*"), "involved")
    bucket = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(FILTER_BUCKETS)).cast("int")
    buckets = involved.select(bucket.alias("bucket")).distinct()
    texts = staged(
        rows.withColumn("bucket", bucket).join(F.broadcast(buckets), "bucket", "left_semi").join(involved, ["doc_id", "text_key"])
        .select("node", F.col("text").cast("binary").alias("text")).dropDuplicates(["node"]), "texts")

    links = staged(_confirmed(pairs, texts, percent), "near-links")
    roots = components(links)
    rooted = staged(weighed.join(roots, "node", "left").select("place", "band", "node", F.coalesce("root", "node").alias("root")), "rooted")
    more = staged(_across_components(rooted, sets, texts, percent), "near-links")
    if not more.isEmpty():
        roots = components(links.unionAll(more))

    linked = sets.select("node", "set_key", F.col("first.doc_id").alias("doc_id")).join(roots, "node")
    tops = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = (sets.select("set_key", F.col("first.doc_id").alias("own"))
             .join(linked.join(tops, "root").select("set_key", "component_id"), "set_key", "left")
             .select("set_key", F.coalesce("component_id", "own").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
