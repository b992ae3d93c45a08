"""Filter audits, spelling variants and near-duplicate components against brute force.

All texts are made up for these tests; some are odd on purpose: NULL, empty,
blank, very long, repeated, or in rows with repeated or missing ids.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest

from cellar.llm import filter_audit, spelling, superminhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, part string, failures int, n long, bands int"


def prose(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(3, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None, str | None]]:
    base, rng = prose(1, 300), random.Random(8)
    rows = [(i, " ".join([*base[:i * 3], f"new{i}", *base[i * 3 + 1:]]), "a") for i in range(12)]
    rows += [(20 + i, rng.choice(["x y", "word " * 250, "Some & text", "", None]), rng.choice(["a", "b", None])) for i in range(40)]
    rows += [(70, " \n\t ", "b"), (71, "ONE two", "b"), (72, "one TWO", "b"), (73, " ".join(prose(2, 300_000)), "c"),
             (74, "a" * 3_000_000, "c"), (75, "é" * 99 + "AB", "c"), (-5, " ".join(base), "c"), (None, " ".join(base), "c"), (None, None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns named like some that the operators use."""
    return spark.createDataFrame([(*row, "p", 1, 2, 3) for row in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_filters_match_applying_them_in_every_order(spark, docs, no_docs, texts, monkeypatch):
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 75, 2)] + [(2, 1, 0), (None, 1, 1)]
    marks = defaultdict(lambda: (0, 0))
    for i, good, toxic in labels:
        if i is not None:
            marks[i] = (max(marks[i][0], good == 1), max(marks[i][1], toxic == 1))
    least = {}
    for i, text, _ in texts:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    parts = defaultdict(list)
    for i, text, part in texts:
        text = text or ""
        words = WORD.findall(text)
        failed = {name for name, bad in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            re.search(r"[#$%&*|]", text), i is not None and least[text] < i), strict=True) if bad}
        parts[part or ""].append((failed, *(marks[i] if i is not None else (0, 0))))
    want = set()
    for part, rows in parts.items():
        steps, shares = [], Counter()
        for order in permutations("ABCDE"):
            left, gone = rows, []
            for n, name in enumerate(order):
                removed, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                steps.append((part, "".join(order), n + 1, len(left), len(removed), sum(name in r[0] for r in gone),
                              sum(r[0] == {name} for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed), name))
                gone, shares[name] = gone + removed, shares[name] + len(removed)
        want |= {(*s[:-1], shares[s[-1]]) for s in steps}
    frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    for most in (1 << 20, 10):  # in the second case every beginning is too common
        monkeypatch.setattr(filter_audit, "LEAST_WIDE", most)
        monkeypatch.setattr(filter_audit, "MOST_WIDE", 1 << 40 if most == 10 else 1000)
        found = filter_audit.filter_interactions(filter_audit.document_failures(docs), frame)
        assert {tuple(r) for r in found.collect()} == want
    assert filter_audit.filter_interactions(filter_audit.document_failures(no_docs), frame).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("part", [20_000, 7])
def test_spelling_variants_match_brute_force(spark, no_docs, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abÀÿ") for _ in range(rng.randint(5, 9))) for _ in range(150)})
    frequent = {w: rng.choice([1, 1, 2, 9, 60]) for w in words}
    rows = [(i, " ".join(w.upper() if w.isascii() and i % 7 == 0 else w for w in rng.choices(words, list(frequent.values()), k=400)))
            for i in range(60)]
    rows += [(98, None), (99, ""), (None, "abbaab " * 5), (3, "zzzzzz-zzzzzz zzzzzzĀzzzzzz7zzzzzz")]
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            h = crc32(f"{'' if i is None else i}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 199 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    want, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_edit(word, other))
        forms[word] = near[0][1] if near and -near[0][0] >= 5 * n else None
        want[word] = (forms[word], n, len(near), -near[0][0] if forms[word] else None)
    found = {r["word"]: r for r in spelling.spelling_variants(
        spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(4)).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in found.items()} == want
    assert any(forms.values())
    for word, row in found.items():
        while forms[word]:
            word = forms[word]
        assert row["root"] == word
    assert spelling.spelling_variants(no_docs).count() == 0


def linked(texts: list[tuple]) -> dict[int, tuple[int, int]]:
    """Number of shingles and smallest connected id of each document, by comparing all pairs."""
    sets = {}
    for i, text, *_ in texts:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split() if i is not None else []
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}
    roots = {i: i for i in sets if i is not None}
    for a in roots:
        for b in roots:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((roots[a], roots[b]))
                roots = {i: low if root == high else root for i, root in roots.items()}
    return {i: (len(sets[i]), root) for i, root in roots.items()}


def test_components_match_brute_force(docs, no_docs, texts):
    found = {r["doc_id"]: r for r in superminhash.near_duplicate_components(docs).collect()}
    want = linked(texts)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items() if i is not None} == want
    assert all(r["kept"] == (i is None or r["component_id"] == i) for i, r in found.items())
    assert len({root for _, root in want.values()}) < len(want) - 12
    assert superminhash.near_duplicate_components(no_docs).count() == 0


def test_members_that_are_no_copies_of_the_centre_are_linked_with_each_other(spark, monkeypatch):
    """Copies at all distances from each other, whose groups are compared in small blocks."""
    monkeypatch.setattr(superminhash, "BLOCK", 7)
    rng, words, rows = random.Random(6), prose(40, 200), []
    for i in range(60):
        copy = list(words)
        for at in rng.sample(range(200), rng.randint(1, 3)):
            copy[at] = f"new{rng.random()}"
        rows.append((i, " ".join(copy)))
    want = linked(rows)
    assert 2 < len({root for _, root in want.values()}) < 58
    found = superminhash.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == want


def test_signatures_estimate_similarity():
    """Places agree as often as the sets overlap, also for sets smaller than the signature."""
    rng = np.random.default_rng(1)
    for size in (3, 30, 1000):
        errors = []
        for _ in range(40):
            common, own = rng.integers(1 << 62, dtype=np.uint64, size=size * 2), rng.integers(1 << 62, dtype=np.uint64, size=size * 2)
            sets = [np.append(common, own[:size]), np.append(common, own[size:])]
            left, right = superminhash.signatures(np.concatenate(sets), np.array([len(s) for s in sets]))
            errors.append((left == right).mean() - 0.5)
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06
