"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents with the same set of shingles are one to begin with.  Candidates
share a band of their MinHash signatures.  Signatures of a candidate pair are
compared a few values at a time; as soon as it is improbable, given the matches
so far, that the pair reaches the threshold, it is dropped.  What survives is
verified on the texts themselves.

Large groups are never expanded into pairs.  First, only the most central
member of each band group is compared with the others.  Groups whose members
then still belong to different classes are compared in blocks, and only across
classes.  Links are counted within the finished classes, also block by block, so
that every link counts although no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.storage import staged
from cellar.llm.words import Texts, mix, slices, windows, whole_windows

SHINGLE = 5
HASHES = 120
BAND = 5
STEP = 12
TOLERANCE = 0.0001
BLOCK = 1000
BLOCK_BYTES = 8_000_000
FILTER_BUCKETS = 1 << 20
_RANDOM = np.random.default_rng(20260801)
_FACTORS = _RANDOM.integers(1 << 31, dtype=np.uint32, size=HASHES) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(1 << 32, dtype=np.uint32, size=HASHES)


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the text that each is from.

    A text of one to four words has one shingle, all its words.
    """
    words = texts.words()
    whole = np.flatnonzero(whole_windows(texts.first, SHINGLE, len(words)))
    hashes, owner = windows(words, SHINGLE)[whole], texts.text_of_word()[whole]
    counts = np.diff(texts.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if not len(short):
        return hashes, owner
    own = [mix(np.array([sum(int(w) * 31**i for i, w in enumerate(words[texts.first[t]: texts.first[t + 1]]))
                         & ((1 << 64) - 1)], dtype=np.uint64))[0] for t in short]
    hashes, owner = np.append(hashes, np.array(own, dtype=np.uint64)), np.append(owner, short)
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingles``, each hash once per text and in order."""
    hashes, owner = shingles(texts)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def sketch(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: whether it has shingles, a hash of its set of them, and its signature."""
    hashes, owner = shingle_sets(texts)
    some = np.flatnonzero(np.bincount(owner, minlength=len(texts)))
    has = np.zeros(len(texts), dtype=bool)
    has[some] = True
    sets, signatures = np.zeros(len(texts), dtype=np.uint64), np.zeros((len(texts), HASHES), dtype=np.uint32)
    if len(some):
        starts = np.searchsorted(owner, some)
        sets[some] = mix(np.add.reduceat(mix(hashes + np.uint64(1)), starts))
        small = (hashes >> np.uint64(32)).astype(np.uint32)
        for i in range(HASHES):
            signatures[some, i] = np.minimum.reduceat(small * _FACTORS[i] + _SHIFTS[i], starts)
    return has, sets, signatures


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            has, sets, signatures = sketch(Texts(part.column(1)))
            bands = np.stack([windows(signatures[:, i: i + BAND].astype(np.uint64).ravel(), BAND)[::BAND]
                              + np.uint64(i) for i in range(0, HASHES, BAND)], axis=1) if len(has) else signatures
            empty = ~has
            yield pa.record_batch([
                part.column(0), part.column(2), pa.array(sets.view(np.int64), mask=empty),
                pa.array([s.tobytes() for s in signatures.astype("<u2")], pa.binary()),
                pa.array(list(mix(bands.astype(np.uint64)).view(np.int64)), pa.list_(pa.int64())),
            ], names=["doc_id", "text_key", "set_key", "signature", "bands"])


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float = TOLERANCE) -> np.ndarray:
    """After each STEP signature values: the fewest matches with which a pair goes on.

    With every similarity equally likely beforehand, the probability that a pair
    with m matches in n values reaches the threshold t is that of at most m
    successes in n+1 draws of chance t.
    """
    least = []
    for n in range(STEP, HASHES + 1, STEP):
        total = 0.0
        for m in range(n + 1):
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if total >= tolerance:
                break
        least.append(m)
    return np.array(least)


def survivors(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Indices of the signature pairs that are not dropped on the way."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for i, least in enumerate(fewest_matches(threshold)):
        part = slice(i * STEP, (i + 1) * STEP)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, matches = alive[matches >= least], matches[matches >= least]
    return alive


def _signatures(column: pa.Array | pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist() if isinstance(column, pa.Array) else column),
                         dtype="<u2").reshape(-1, HASHES)


def _probable(pairs: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) that survive the comparison of their signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = survivors(_signatures(batch.column(2)), _signatures(batch.column(3)), threshold)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(keep)), batch.column(1).take(pa.array(keep))],
                                             names=["a", "b"])

    first = signatures.select(F.col("class").alias("a"), F.col("signature").alias("left"))
    second = signatures.select(F.col("class").alias("b"), F.col("signature").alias("right"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _similar(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Whether two sets of distinct hashes have at least the threshold as Jaccard similarity."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return shared >= threshold * (len(left) + len(right) - shared) - 1e-9


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts have at least the threshold as Jaccard similarity of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i in range(batch.num_rows):
                both = pa.concat_arrays([batch.column(2).slice(i, 1), batch.column(3).slice(i, 1)])
                hashes, owner = shingles(Texts(both))
                if _similar(np.unique(hashes[owner == 0]), np.unique(hashes[owner == 1]), threshold):
                    keep.append(i)
            index = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(index), batch.column(1).take(index)], names=["a", "b"])

    first = texts.select(F.col("class").alias("a"), F.col("text").alias("left"))
    second = texts.select(F.col("class").alias("b"), F.col("text").alias("right"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected with: node, root.

    Every round takes over the smallest root among the neighbours and then the
    root's own root, so chains shorten quickly.
    """
    edges = staged(links.select("a", "b").unionAll(links.select("b", "a")).distinct(), "links")
    roots = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
    while True:
        near = (edges.join(roots.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = staged(roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root")),
                       "roots")
        jumps = lower.select(F.col("node").alias("root"), F.col("root").alias("next"))
        settled = staged(lower.join(jumps, "root").select("node", "old", F.col("next").alias("root")), "roots")
        roots = settled.select("node", "root")
        if settled.filter("root < old").isEmpty():
            return roots


def _across_classes(members: DataFrame, signatures: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Verified links in band groups whose members (place, band, class, root) have different roots.

    Groups are cut into blocks of about BLOCK members, every two of which meet
    in a task of their own.  A pair is looked at in the first band that it
    shares, and only while nothing connects its roots yet; so a task returns
    fewer links than it has members.
    """
    groups = members.groupBy("band").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"))
    mixed = staged(groups.filter("low < high").select("band", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), "mixed")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    placed = (members.join(mixed, "band").withColumn("own", own)
              .join(signatures.select("class", "signature"), "class").join(texts, "class"))
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = spread.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                        "own", "place", "class", "root", "signature", "text")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        i, j, place = (group[name].iloc[0] for name in ("i", "j", "place"))
        left, right = group[group["own"] == i], group[group["own"] == j]
        found: list[tuple[int, int]] = []
        if not len(left) or not len(right):
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        sets: dict[int, np.ndarray] = {}

        def shingle_set(node: int, text: str) -> np.ndarray:
            if node not in sets:
                sets[node] = np.unique(shingles(Texts(pa.array([text])))[0])
            return sets[node]

        theirs, ids = _signatures(right["signature"]), right["class"].to_numpy()
        roots, their_texts = right["root"].to_numpy().copy(), right["text"].to_numpy()
        own_roots = left["root"].to_numpy().copy()
        for n, (node, signature, text) in enumerate(
                zip(left["class"].tolist(), _signatures(left["signature"]), left["text"], strict=True)):
            other = np.flatnonzero((roots != own_roots[n]) & (ids > node if i == j else ids != node))
            other = other[survivors(np.broadcast_to(signature, (len(other), HASHES)), theirs[other], threshold)]
            shared = (theirs[other] == signature).reshape(len(other), HASHES // BAND, BAND).all(axis=2)
            for x in other[shared.argmax(axis=1) == place].tolist():
                if roots[x] != own_roots[n] and _similar(
                        shingle_set(node, text), shingle_set(int(ids[x]), their_texts[x]), threshold):
                    found.append((min(node, int(ids[x])), max(node, int(ids[x]))))
                    joined, kept = roots[x], own_roots[n]
                    roots[roots == joined], own_roots[own_roots == joined] = kept, kept
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return met.groupBy("band", "i", "j").applyInPandas(compare, "a long, b long").distinct()


class _Block:
    """Signatures and shingle sets of some members of a class."""

    def __init__(self, members: pd.DataFrame):
        self.ids, self.signatures = members["class"].to_numpy(), _signatures(members["signature"])
        hashes, owner, at = [], [], 0
        for part in slices(pa.record_batch({"text": pa.array(members["text"], pa.large_string())})):
            own, texts = shingle_sets(Texts(part.column(0)))
            hashes.append(own)
            owner.append(texts + at)
            at += part.num_rows
        self.hashes = np.concatenate(hashes)
        self.sizes = np.bincount(np.concatenate(owner), minlength=at)
        self.starts = np.cumsum(self.sizes) - self.sizes


def block_links(left: _Block, right: _Block, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """How many links to the other block each member has; within one block if both are the same."""
    known, codes = np.unique(right.hashes, return_inverse=True)
    ours, theirs = np.zeros(len(left.ids), dtype=np.int64), np.zeros(len(right.ids), dtype=np.int64)
    for n, signature in enumerate(left.signatures):
        skip = n + 1 if left is right else 0
        rest = right.signatures[skip:]
        other = skip + survivors(np.broadcast_to(signature, rest.shape), rest, threshold)
        if not len(other):
            continue
        own = left.hashes[left.starts[n]: left.starts[n] + left.sizes[n]]
        held = np.zeros(len(known), dtype=np.int32)
        held[np.searchsorted(known, own[np.isin(own, known, assume_unique=True)])] = 1
        shared = np.add.reduceat(held[codes], right.starts)[other]
        linked = other[shared >= threshold * (len(own) + right.sizes[other] - shared) - 1e-9]
        ours[n] += len(linked)
        theirs[linked] += 1
    return ours, theirs


def link_counts(roots: DataFrame, signatures: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The number of links of every node of ``roots`` (node, root): class, n_links.

    Links never leave a class, so its members are compared with each other and
    with nothing else.  Two members alone are linked.  Larger classes are cut into
    blocks of about BLOCK members or BLOCK_BYTES of text, every two of which meet
    in a task of their own that returns one count per member.
    """
    members = staged(
        roots.withColumnRenamed("node", "class").join(texts.select("class", F.octet_length("text").alias("bytes")), "class"),
        "class-members")
    sizes = members.groupBy("root").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"))
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("bytes") / BLOCK_BYTES)).cast("int")
    placed = staged(members.select("class", "root").join(sizes.select("root", "size", blocks.alias("blocks")), "root"), "class-blocks")
    met = (
        placed.filter("size > 2").withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
        .join(signatures.select("class", "signature"), "class").join(texts, "class")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "class", "signature", "text"))

    def count(group: pd.DataFrame) -> pd.DataFrame:
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        parts = [group[group["own"] == own] for own in ([i] if i == j else [i, j])]
        if not all(len(part) for part in parts):
            return pd.DataFrame({"class": [], "n_links": []}, dtype="int64")
        found = [_Block(part) for part in parts]
        counts = block_links(found[0], found[-1], threshold)
        return pd.DataFrame({"class": np.concatenate([found[0].ids, found[-1].ids]), "n_links": np.concatenate(counts)})

    larger = met.groupBy("root", "i", "j").applyInPandas(count, "class long, n_links long")
    return (placed.filter("size = 2").select("class", F.lit(1).cast("long").alias("n_links"))
            .unionAll(larger.groupBy("class").agg(F.sum("n_links").alias("n_links"))))


def _text_key() -> Column:
    """Tells apart different texts that share a doc_id."""
    return F.xxhash64(F.col("text").cast("string"))


def _classified(docs: DataFrame, threshold: float, count_links: bool) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` (doc_id, text_key, set_key), and the class of every set of shingles.

    The second has set_key, first (the smallest doc_id and text_key with that set),
    top (the smallest of the whole class) and n_links.  In between, ``class`` is
    the key of a set, as a doc_id may belong to several.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _text_key().alias("text_key"))
    sketches = staged(rows.mapInArrow(
        _sketches, "doc_id long, text_key long, set_key long, signature binary, bands array<long>"), "sketches")
    named = sketches.filter("doc_id is not null and set_key is not null")
    classes = staged(named.groupBy("set_key").agg(F.min(F.struct("doc_id", "text_key")).alias("first")), "classes")
    # One row per distinct set of shingles, from the first text that has it.
    single = staged(
        named.join(classes, "set_key").filter("doc_id = first.doc_id and text_key = first.text_key").dropDuplicates(["set_key"])
        .select(F.col("set_key").alias("class"), "doc_id", "text_key", "signature", "bands"), "representatives")
    members = single.select("class", F.posexplode("bands").alias("place", "band"))
    sizes = staged(members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"), "band-sizes")
    grouped = staged(members.join(sizes, "band"), "band-members")
    centrality = grouped.groupBy("class").agg(F.sum("size").alias("weight"))
    weighed = staged(grouped.join(centrality, "class").select("place", "band", "class", "weight"), "band-members")
    centres = staged(weighed.groupBy("band").agg(F.max(F.struct("weight", "class")).alias("top"))
                     .select("band", F.col("top.class").alias("centre")), "centres")
    pairs = (weighed.join(centres, "band").filter("class != centre")
             .select(F.least("class", "centre").alias("a"), F.greatest("class", "centre").alias("b")).distinct())

    probable = staged(_probable(pairs, single, threshold), "probable")
    involved = staged(single.select("class", "doc_id", "text_key").join(weighed.select("class").distinct(), "class"), "involved")
    # Most texts have no candidate.  A table of at most FILTER_BUCKETS numbers keeps them from moving.
    bucket = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(FILTER_BUCKETS)).cast("int")
    buckets = F.broadcast(involved.select(bucket.alias("bucket")).distinct())
    candidates = rows.withColumn("bucket", bucket).join(buckets, "bucket", "left_semi")
    texts = staged(candidates.join(involved, ["doc_id", "text_key"]).select("class", "text").dropDuplicates(["class"]), "texts")
    links = staged(_verified(probable, texts, threshold), "near-links")
    roots = components(links)

    rooted = weighed.join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "place", "band", "class", F.coalesce("root", "class").alias("root"))
    more = staged(_across_classes(staged(rooted, "rooted"), single, texts, threshold), "near-links")
    if not more.isEmpty():
        links = links.unionAll(more)
        roots = components(links)

    linked = roots.withColumnRenamed("node", "set_key").join(classes, "set_key")
    tops = linked.groupBy("root").agg(F.min("first").alias("top"))
    found = classes.join(linked.join(tops, "root").select("set_key", "top"), "set_key", "left").select(
        "set_key", "first", F.coalesce("top", "first").alias("top"))
    n_links = F.lit(None).cast("long")
    if count_links:
        counts = link_counts(roots, single, texts, threshold).withColumnRenamed("class", "set_key")
        found, n_links = found.join(counts, "set_key", "left"), F.coalesce("n_links", F.lit(0).cast("long"))
    found = staged(found.select("set_key", "first", "top", n_links.alias("n_links")), "document-classes")
    return sketches.select("doc_id", "text_key", "set_key"), found


def near_duplicates(docs: DataFrame, threshold: float = 0.8, count_links: bool = True) -> DataFrame:
    """Class and number of links of every document among its near-duplicates.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least ``threshold``.  Linked documents share a
    class, named after its smallest doc_id.  Returns one row per row of ``docs``:
    doc_id, copy_of (the smallest doc_id with the same set of shingles),
    class_id, and n_links, the number of other shingle sets that its own is linked
    to (copies of one set count once; NULL without ``count_links``).

    A text of one to four words has one shingle, all its words.  Empty, blank and
    NULL texts are similar to nothing, not even each other.  Rows without a
    doc_id have no class.  Different texts that share a doc_id are each compared
    for themselves.  Repeated rows are kept; other columns are ignored.
    """
    rows, found = _classified(docs, threshold, count_links)
    known = F.col("doc_id").isNotNull()
    n_links = F.coalesce(F.when(known, F.col("n_links")), F.lit(0).cast("long")) if count_links else F.col("n_links")
    return rows.join(found, "set_key", "left").select(
        "doc_id", F.coalesce(F.when(known, F.col("first.doc_id")), "doc_id").alias("copy_of"),
        F.coalesce(F.when(known, F.col("top.doc_id")), "doc_id").alias("class_id"), n_links.alias("n_links"))


def keep_one_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate class, once.

    Different texts that share a doc_id all stay, unless they are near-duplicates.
    Rows without a doc_id stay as they are.
    """
    rows, found = _classified(docs, threshold, count_links=False)
    blank = rows.filter("doc_id is not null and set_key is null").select("doc_id", "text_key").distinct()
    kept = staged(found.filter("first = top").select("first.doc_id", "first.text_key").unionAll(blank), "kept-documents")
    keys = ["doc_id", "__text_key"]
    named = docs.filter("doc_id is not null").withColumn("__text_key", _text_key()).join(
        kept.withColumnRenamed("text_key", "__text_key"), keys, "left_semi")
    return named.dropDuplicates(keys).select(docs.columns).unionAll(docs.filter("doc_id is null"))
