"""The training-data operators on small rows built here, against plain Python.

All texts are made up for these tests; some are odd on purpose: NULL, empty,
blank, very long, repeated, or in rows with repeated or missing ids.
"""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
import re
import textwrap
import zlib
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellar.llm import bpe, licences, near, nearest, packing, passages, quality, sharding, training_order, warc
from cellar.llm.permutation import permuted
from cellar.llm.tokens import load_tokenizer, piece_table, spaced_ids, text_encoder, word_ids, word_table
from cellar.llm.words import Texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, class string, digest string, band long, measures int"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base = prose(1, 400)
    near_copy = base[:200] + ["changed"] + base[201:]
    shared = prose(2, 60)
    return [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near_copy)), (4, None), (5, ""), (6, " \n\t "),
        (7, "one two"), (8, "one two"), (9, "\n".join(prose(3, 80) + shared + prose(4, 50))),
        (10, " ".join(prose(5, 70)) + " x é\n\n" + " ".join(shared) + " end"), (None, " ".join(base)), (None, None),
        (12, " ".join(prose(6, 30_000))), (12, "same id"), (12, "same id"), (13, "<|endoftext|> it's  ₂ 日本 " + "a" * 5000),
        (14, "word " * 300), (15, "x | y\n" * 40), (16, "Released under the\n MIT  Licence!"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns named like some that the operators use."""
    return spark.createDataFrame([(*row, "c", "d", 1, 2) for row in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect() if r["doc_id"] not in (None, 12)}


def test_words_match_a_plain_split(texts):
    column = pa.array([t for _, t in texts])
    found = Texts(column)
    for i, (_, text) in enumerate(texts):
        own = range(found.first[i], found.first[i + 1])
        words = [found.bytes[found.starts[w]: found.ends[w]].tobytes().decode() for w in own]
        assert words == WORD.findall(text or "")


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 1000])
def test_permutation_is_one_to_one(spark, size):
    placed = [r[0] for r in spark.range(size).select(permuted(F.col("id"), size, 5)).collect()]
    assert sorted(placed) == list(range(size))
    assert size < 100 or placed != sorted(placed)


def test_shards_are_even_gapless_and_repeatable(docs, no_docs, texts):
    rows = sharding.shard_documents(docs, shards=4).collect()
    assert len(rows) == len(texts)
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and len(slots) in (len(texts) // 4, -(-len(texts) // 4))
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {
        (i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts}
    again = sharding.shard_documents(docs.repartition(5), shards=4).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert sharding.shard_documents(no_docs).count() == 0


def test_licenses_are_found_despite_spelling_and_copyright_lines(spark, docs, no_docs):
    known = licences.known_licenses(spark)
    found = by_id(licences.find_licenses(docs, known))
    assert found[16]["license"] == "MIT-notice"
    assert {i for i, r in found.items() if r["license"]} == {16}
    text = known.filter("license = 'MIT'").first()["text"]
    own = text.replace("<year> <copyright holders>", "2020 A. Person").replace("sublicense", "sub-licence").upper()
    one = spark.createDataFrame([(1, own), (2, own + " more")], "doc_id long, text string")
    assert {r["doc_id"]: r["license"] for r in licences.find_licenses(one, known).collect()} == {1: "MIT", 2: None}
    assert licences.find_licenses(no_docs, known).count() == 0


@pytest.mark.parametrize("name", [
    "Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"])
def test_whole_texts_of_common_licenses_are_known(spark, name):
    text = (files("cellar.llm") / "license_texts" / f"{name}.txt").read_text(encoding="utf-8")
    assert len(text) > 1400
    docs = spark.createDataFrame([(1, text), (2, text[:-200])], "doc_id long, text string")
    found = {r["doc_id"]: r["license"] for r in licences.find_licenses(docs, licences.known_licenses(spark)).collect()}
    assert found == {1: name, 2: None}


def test_licenses_are_found_whatever_their_line_breaks(spark):
    """Every known license, re-wrapped and on one line, with the names of an invented holder."""
    known = licences.known_licenses(spark)
    rows, expected = [], {}
    for license, text in known.collect():
        own = re.sub(r"<year> <(owner|copyright holders)>", "2019-2020 Ann Example, Inc.", text)
        own = own.replace("name of the copyright holder", "name of Ann Example")
        words = own.split()
        for width in (0, 1, 17, 40, 64, 79, 100):
            copy = "\n".join(textwrap.wrap(" ".join(words), width, break_long_words=False)) if width else " ".join(words)
            expected[len(rows)] = license
            rows.append((len(rows), copy))
    for line in ("Copyright Ann Example and others", "\u00a9 2020 Ann Example", "Copyright (c) 2019 A\nCopyright (c) 2020 B\nAll rights reserved."):
        text = known.filter("license = 'MIT'").first()["text"].replace("Copyright (c) <year> <copyright holders>", line)
        for copy in (text, text[text.index(line):], "The MIT Licence\n\n" + text[text.index(line):]):
            expected[len(rows)] = "MIT"
            rows.append((len(rows), copy))
    found = licences.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()
    assert {r["doc_id"]: r["license"] for r in found} == expected


def test_prose_after_a_copyright_statement_stays(spark):
    """Invented texts: prose between a statement and a one-line notice, and copies with only a holder's name there."""
    notice = "Released under the MIT License."
    prose = "This chapter tells how the ferry left Oslo in the rain and came back. "
    texts = [f"Copyright 2020 A. Writer. {prose}{notice}", f"Copyright 2020 A. Writer. {prose * 20}\n{notice}",
             f"Copyright 2020 A. Writer.\n{prose}\n{notice}", f"Copyright A. Writer. {prose}{notice}",
             f"Copyright 2020 A. Writer. The ferry left. {notice}",
             f"Copyright 2020 A. Writer <a.writer@example.org>\n{notice}", f"copyright 2020 ann writer\n{notice.lower()}",
             f"COPYRIGHT (C) 2020 ANN WRITER. {notice.upper()}", f"\u00a9 2020 Ann Writer and others. {notice}"]
    found = licences.find_licenses(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licences.known_licenses(spark))
    assert {r["doc_id"] for r in found.collect() if r["license"] == "MIT-notice"} == {5, 6, 7, 8}


def test_copyright_statements_before_unknown_wording_end_with_their_line(spark):
    known = spark.createDataFrame([("own", "Copyright 2020 A\n\nDo as you like.")], "license string, text string")
    docs = spark.createDataFrame([(1, "Copyright 2021 B C\nDo as\nyou like."), (2, "Copyright 2021 B\nDo not.")], "doc_id long, text string")
    assert {r["doc_id"]: r["license"] for r in licences.find_licenses(docs, known).collect()} == {1: "own", 2: None}


def test_quality_measures_match_plain_counts(docs, texts):
    found = by_id(quality.with_measures(docs, "found").select("doc_id", "found.*"))
    for doc_id, text in texts:
        if doc_id in (None, 12):
            continue
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        runs = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)} if len(runs) < 2000 else set()
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(1 for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i]), len(covered))
        assert tuple(found[doc_id][m] for m in quality.MEASURES[:5]) == want, doc_id


def test_quality_votes_separate_junk_from_prose(spark, no_docs):
    good = [(i, " ".join(prose(i, 120))) for i in range(300)]
    junk = [(i, " ".join(w + " ###" for w in prose(i, 60))) for i in range(300, 330)]
    frame = spark.createDataFrame([*good, *junk, (999, None)], "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.keep_good(frame).collect()}
    assert kept == set(range(300))
    assert quality.keep_good(no_docs).count() == 0


def test_near_duplicates_are_linked(docs, no_docs, texts):
    rows = near.near_duplicates(docs).collect()
    assert len(rows) == len(texts)
    classes = {r["doc_id"]: r["class_id"] for r in rows if r["doc_id"] not in (None, 12)}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 13: 13, 14: 14, 15: 15, 16: 16}
    assert near.near_duplicates(no_docs).count() == 0
    kept = near.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 4, 5, 6, 7, 9, 10, 12, 13, 14, 15, 16, None}


def test_near_duplicates_that_only_meet_through_others(spark):
    """A chain of copies, each close to the next only, is one class."""
    words, rows = prose(9, 300), []
    for i in range(6):
        rows.append((i, " ".join(words)))
        words = [*words[:i * 40], *[w + "x" for w in words[i * 40: i * 40 + 12]], *words[i * 40 + 12:]]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["class_id"] for r in found} == {0}


def test_different_texts_that_share_an_id_are_kept(spark):
    """Two sources that both number from 0, with a near copy of one text under another id."""
    first, second = prose(30, 100), prose(31, 100)
    near_copy = " ".join([*second[:99], "changed"])
    rows = [(0, " ".join(first)), (0, " ".join(second)), (0, " ".join(second)), (1, near_copy), (2, ""), (2, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near.keep_one_each(docs).collect())) == sorted({*rows} - {(1, near_copy)})
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in near.near_duplicates(docs).collect()) == [
        (0, 0, 0), (0, 0, 1), (0, 0, 1), (1, 0, 1), (2, 2, 0), (2, 2, 0)]


def test_every_link_is_counted(spark, monkeypatch):
    """Links within groups of near copies match brute force, whether or not a group fits in a block."""
    rng, rows = random.Random(5), []
    for group, size in enumerate([1, 2, 3, 25]):
        words = prose(20 + group, 200)
        for _ in range(size):
            copy = list(words)
            for at in rng.sample(range(200), rng.randint(0, 7)):
                copy[at] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(copy)))
    rows.append((len(rows), rows[-1][1]))  # an exact copy adds no link
    sets = {i: frozenset(tuple(t.split()[n: n + 5]) for n in range(196)) for i, t in rows}
    expected = {i: sum(len(own & s) / len(own | s) >= 0.8 for s in set(sets.values()) - {own}) for i, own in sets.items()}
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert 0 < sum(expected.values()) < 2 + 6 + 26 * 25
    for block in (1000, 7):
        monkeypatch.setattr(near, "BLOCK", block)
        assert {r["doc_id"]: r["n_links"] for r in near.near_duplicates(frame).collect()} == expected


def test_repeated_passages_match_brute_force(docs, no_docs, texts):
    named = {i: WORD.findall(t or "") for i, t in texts if i not in (None, 12)}
    first: dict[tuple, int] = {}
    for i, words in sorted(named.items()):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k: k + 50]), i)
    found = by_id(passages.passage_report(docs))
    cut = by_id(passages.remove_repeats(docs))
    for i, words in named.items():
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k: k + 50])] < i for j in range(50)}
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), len(gone))
        assert found[i]["kept_sha256"] == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert WORD.findall(cut[i]["text"] or "") == kept
    assert found[2]["n_removed"] == 400 and found[10]["n_removed"] == 60
    assert passages.passage_report(docs).count() == len(texts)
    assert passages.remove_repeats(no_docs).columns == no_docs.columns


def patterned_words() -> tuple[str, str]:
    """Two made-up words of 2,048 characters whose polynomial hashes modulo 2**64 are equal for any odd base."""
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_patterned_words_and_lines_differ(spark):
    first, second = patterned_words()
    words = prose(60, 49)
    rows = [(1, " ".join([*words, first])), (2, " ".join([*words, second])), (3, f"{first}\n{second}\n{first}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["n_removed"] for r in passages.passage_report(docs).collect()} == {0}
    assert {r["doc_id"]: r["n"] for r in quality.with_measures(docs, "m").select("doc_id", F.col("m.n_dup_lines").alias("n")).collect()} == {
        1: 0, 2: 0, 3: 1}


def test_packing_places_every_token_once(docs, no_docs, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer, limit = load_tokenizer(path), 512
    rows = packing.pack_documents(docs, path, limit).collect()
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    assert sum(r["length"] for r in rows) == total
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= limit
    assert len(sequences) <= total / limit + 2
    ids = np.array([*tokenizer.encode("one two", add_special_tokens=False).ids, 1], dtype="<u4").tobytes()
    assert next(r for r in rows if r["doc_id"] == 7)["ids_crc32"] == zlib.crc32(ids)
    assert packing.pack_documents(no_docs, path).count() == 0


def test_nearly_empty_sequences_of_all_partitions_meet(spark):
    """Sixteen partitions of pieces that fill a sequence almost alone, and one small piece each."""
    lengths = ([950] * 100 + [60]) * 16
    pieces = spark.sparkContext.parallelize(list(enumerate(lengths)), 16).toDF("piece_key long, length long")
    placed = packing.pack_pieces(pieces, 1000, fan_in=2)
    assert placed.count() == len(lengths)
    assert placed.select("sequence_id").distinct().count() <= 1600 + 2


def test_token_tables_and_transducer_agree_with_the_library(texts):
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(4)
    odd = ["".join(rng.choice(" \n\t'.sSreLl<|>09éÉßñ\xa0́ x") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    odd += ["".join(rng.choice("etaoinsh") for _ in range(9000)), "ab" * 5000]
    words, pieces = word_table(f"{folder}/word_bpe_49k.json"), piece_table(f"{folder}/byte_bpe_50k.json")
    codec = bpe.codec(f"{folder}/byte_bpe_50k.json")
    lower, plain = load_tokenizer(f"{folder}/word_bpe_49k.json"), load_tokenizer(f"{folder}/byte_bpe_50k.json")
    for text in [*odd, *(t or "" for _, t in texts)]:
        want = np.array(plain.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert spaced_ids(pieces, text) == want == b"".join(codec.encode(text))
        assert word_ids(words, text) == np.array(lower.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert "".join(codec.decode([want[i: i + 40] for i in range(0, len(want), 40)])) == text


def test_encoding_round_trip(docs, no_docs, texts):
    found = by_id(bpe.encode_and_decode(docs))
    for i, text in texts:
        if i not in (None, 12):
            assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_and_decode(no_docs).count() == 0


def test_training_shards_hold_every_sequence_in_order(docs, no_docs, tmp_path):
    rows = training_order.write_training_shards(docs, str(tmp_path), length=64, shard_bytes=50_000).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    assert len({r["shard"] for r in rows}) > 1
    plain = load_tokenizer(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    row = next(r for r in rows if r["doc_id"] == 7)
    record = next(training_order.read_records(row["path"], 64, start=row["place"]))
    ids = plain.encode("one two", add_special_tokens=False).ids
    assert record.tolist() == ids + [50256] * (64 - len(ids)) and row["length"] == len(ids) + 1
    assert training_order.write_training_shards(no_docs, str(tmp_path / "none")).count() == 0


def test_training_shards_take_any_ids_and_spread_short_texts(spark, tmp_path):
    docs = spark.createDataFrame([(-2**63, "a"), (2**63 - 1, "b"), (0, None), (None, "c")], "doc_id long, text string")
    rows = training_order.write_training_shards(docs, str(tmp_path / "wide")).collect()
    assert sorted(r["slot"] for r in rows) == [0, 1, 2, 3] and {r["doc_id"] for r in rows} == {-2**63, 2**63 - 1, 0, None}
    empty = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"))
    rows = training_order.write_training_shards(empty, str(tmp_path / "empty"), shard_bytes=200_000).collect()
    assert len({r["shard"] for r in rows}) == 11 and len(rows) == 2000


def test_whole_texts_have_the_ids_of_the_library():
    path, rng = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", random.Random(5)
    encode, library = text_encoder(path), load_tokenizer(path)
    odd = ["".join(rng.choice(" \n\t'.sSreLl<|>09éÉßñ\xa0 x日本") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    for text in [*odd, "", " " * 300_000 + "x", "a <|endoftext|> b"]:
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_archives_come_back_as_written(spark):
    pages = [(1, "u", "<p>é</p>"), (2, "u\r\nX: y", "<p>é</p>"), (3, None, None), (4, "v", ""), (5, "w", "x" * 300_000),
             (6, "w", "\r\n\r\n"), (6, "w", "\r\n\r\n"), (None, "n", "only"), (None, "n", "<p>é</p>")]
    frame = spark.createDataFrame([(*p, "z") for p in pages], "page_id long, url string, html string, digest string")
    rows = warc.archive_round_trip(frame.repartition(3)).collect()
    assert len(rows) == len(pages)
    want = {(i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for i, _, h in pages}
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in rows} == want
    kinds = sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in rows if r["page_id"] in (1, 2, 3, 4, 6))
    assert kinds == [("1", "revisit", 2), ("2", "response", None), ("3", "revisit", 4), ("4", "response", None),
                     ("6", "response", None), ("6", "revisit", 6)]
    assert warc.archive_round_trip(frame.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    record = warc.warc_record(1, "u", b"payload", warc.sha1_base32(b"payload"), None, False)
    assert next(warc.read_records(io.BytesIO(record)))["payload_bytes"] == 7
    other = warc.warc_record(1, "u", b"payload", warc.sha1_base32(b"another"), None, False)
    for bad in (record[:-20], other):
        with pytest.raises((ValueError, zlib.error)):
            list(warc.read_records(io.BytesIO(bad)))


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=40)]) for i in range(300)]
    vectors += [(300, None), (301, [None, 1.0]), (302, [float("nan")] * 40), (303, [float("inf")] * 40), (None, [1.0] * 40),
                (304, vectors[7][1]), (305, vectors[7][1]), (306, [1e18] * 40), (307, [2.0])]
    frame = spark.createDataFrame([(*v, 1, 2) for v in vectors], "vec_id long, embedding array<double>, score int, rank int")
    usable = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors
              if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in usable if i % 50 == 0):
        scores = [(-min(max(sum(a * b for a, b in zip(usable[q], v, strict=False)), -2**63), 2**63 - 1), i)
                  for i, v in usable.items() if i != q]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])}
    found = nearest.nearest_vectors(frame.repartition(3), F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == want
    assert nearest.nearest_vectors(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0
