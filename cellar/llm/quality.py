"""Quality rules combined by weak supervision instead of all-must-pass.

Every rule votes on a document: good, bad, or no opinion.  How far each rule
can be trusted is estimated from how the rules agree over the whole corpus, by
expectation-maximisation of a model in which documents are either good or bad
and rules err independently.  A document is kept when the posterior
probability that it is good is high enough.

There are only 3**rules distinct vote patterns, so the estimation needs one
count per pattern, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.words import Texts, mix, slices, windows, whole_windows

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_EXCLAIM = np.zeros(256, dtype=bool)
_EXCLAIM[ord("!")] = True

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclaims", "n_distinct_words"]


def _repeated(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another entry of the same text, and which equal an earlier one."""
    key = mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    shared, later = np.zeros(len(key), dtype=bool), np.zeros(len(key), dtype=bool)
    shared[order[1:]], later[order[1:]] = same, same
    shared[order[:-1]] |= same
    return shared, later


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The measures of each text of a slice; see ``with_measures``."""
    data, offsets = texts.bytes, texts.offsets
    inside = ~texts.space
    words, owner = texts.words(), texts.text_of_word()

    whole = whole_windows(texts.first, 3, len(words))
    at = np.flatnonzero(whole)
    shared, _ = _repeated(owner[at], windows(words, 3)[at])
    covered = np.zeros(len(words) + 2, dtype=bool)
    for i in range(3):
        covered[at[shared] + i] = True

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(breaks + 1, offsets[:-1])
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 0x0A)) if len(data) else line_ends
    filled = np.searchsorted(texts.starts, line_ends) > np.searchsorted(texts.starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(offsets, line_starts, side="right") - 1
    _, repeated_line = _repeated(line_owner, texts.spans(line_starts, line_ends))
    _, repeated_word = _repeated(owner, words)

    def per_text(owners: np.ndarray) -> np.ndarray:
        return np.bincount(owners, minlength=len(texts))

    return {
        "n_words": np.diff(texts.first),
        "word_chars": texts.counts(inside & ((data & 0xC0) != 0x80)),
        "n_symbols": texts.counts(_SYMBOL[data]),
        "n_dup_lines": per_text(line_owner[repeated_line]),
        "n_repeat_words": per_text(owner[covered[: len(words)]]),
        "n_exclaims": texts.counts(_EXCLAIM[data]),
        "n_distinct_words": per_text(owner[~repeated_word]),
    }


def _measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Measures of arrays of texts, slice by slice, without copies of the texts."""
    names = [pa.field(m, pa.int64()) for m in MEASURES]
    for column in texts:
        parts = [measure(Texts(part.column(0))) for part in slices(pa.record_batch({"text": column}))]
        found = [np.concatenate([part[m] for part in parts]) if parts else np.zeros(0, np.int64) for m in MEASURES]
        yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], fields=names)
    pa.default_memory_pool().release_unused()


# Called nondeterministic so that Spark does not repeat it below a filter on its result.
_measure_once = F.arrow_udf(
    _measures, T.StructType([T.StructField(m, T.LongType()) for m in MEASURES])).asNondeterministic()


def with_measures(docs: DataFrame, name: str = "measures") -> DataFrame:
    """Add a struct with what the rules look at, computed over each whole text.

    n_words; word_chars (characters in words); n_symbols (any of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words
    (words in 3-word runs that occur twice or more); n_exclaims;
    n_distinct_words.  A NULL text counts as empty.
    """
    return docs.withColumn(name, _measure_once(F.col("text")))


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``value`` is at least ``bad``, good where it is at most ``good``.

    In between, and without a limit, it abstains.  ``value`` is SQL over the
    measures, with {m} for their column.
    """

    name: str
    value: str
    good: float | None = None
    bad: float | None = None


#: Most rules look for one kind of junk and abstain on everything else.
RULES = [
    Rule("symbols", "{m}.n_symbols / {m}.n_words", bad=0.3),
    Rule("exclamations", "{m}.n_exclaims / {m}.n_words", bad=0.3),
    Rule("repeated_runs", "{m}.n_repeat_words / {m}.n_words", bad=0.3),
    Rule("repeated_lines", "{m}.n_dup_lines / {m}.n_words", bad=0.05),
    Rule("long_words", "{m}.word_chars / {m}.n_words", bad=12.0),
    Rule("short_words", "{m}.n_words / {m}.word_chars", bad=0.5),
    Rule("little_variety", "sqrt({m}.n_words) / {m}.n_distinct_words", bad=0.5),
    Rule("prose", "greatest(({m}.n_symbols + {m}.n_exclaims) / {m}.n_words / 0.05, "
                  "{m}.n_repeat_words / {m}.n_words / 0.3, abs({m}.word_chars / {m}.n_words - 6) / 4)", good=1.0),
]


def vote_pattern(rules: list[Rule], name: str = "measures") -> Column:
    """The votes of all rules as one number in base 3 (0 abstains, 1 good, 2 bad)."""
    pattern = F.lit(0)
    for i, rule in enumerate(rules):
        value = F.expr(rule.value.format(m=f"`{name}`"))
        bad = F.lit(False) if rule.bad is None else value >= rule.bad
        good = F.lit(False) if rule.good is None else value <= rule.good
        vote = F.when(bad, 2).when(good, 1).otherwise(0)
        pattern = pattern + vote * F.lit(3**i)
    return pattern


def posteriors(counts: dict[int, int], n_rules: int, rounds: int = 200) -> dict[int, float]:
    """Probability that a document is good, for each vote pattern in ``counts``.

    Estimates the share of good documents and, for good and bad documents each,
    how often every rule votes good, votes bad and abstains.  Starts from the
    belief that a document which any rule calls bad is probably bad, which
    settles which of the two classes is the good one.
    """
    patterns = np.array(sorted(counts), dtype=np.int64)
    if not len(patterns):
        return {}
    weight = np.array([counts[p] for p in patterns], dtype=float)
    votes = patterns[:, None] // 3 ** np.arange(n_rules) % 3
    cast = votes[:, :, None] == np.arange(3)
    good = np.where((votes == 2).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip((weight * good).sum() / weight.sum(), 0.01, 0.99)
        chances = []
        for belief in (good, 1 - good):
            mass = np.einsum("p,prv->rv", weight * belief, cast) + 0.5
            chances.append(np.log(mass / mass.sum(axis=1, keepdims=True)))
        odds = np.log(share / (1 - share)) + np.einsum("rv,prv->p", chances[0] - chances[1], cast)
        updated = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        done, good = np.abs(updated - good).max() < 1e-9, updated
        if done:
            break
    return dict(zip(patterns.tolist(), good.tolist(), strict=True))


def base_failed(name: str = "measures") -> Column:
    """Texts too short to judge, or mostly made of repeated runs of words."""
    m = F.col(name)
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def judge(docs: DataFrame, least: float = 0.5, rules: list[Rule] | None = None) -> DataFrame:
    """Add measures, base_failed, good_probability and kept to every document.

    The vote patterns of all documents that pass the base checks are counted
    first and give the posteriors; ``kept`` is true from the probability
    ``least`` on.  Documents failing the base checks (NULL and empty texts among
    them) are never kept and get the probability 0.  All rows and columns of
    ``docs`` stay, except that columns of the four names are replaced.
    """
    return judge_measured(with_measures(docs), least, rules)


def judge_measured(measured: DataFrame, least: float = 0.5, rules: list[Rule] | None = None) -> DataFrame:
    """As ``judge`` for documents that have their measures already; their texts are not needed."""
    failed, chance, kept = verdicts(measured, least, rules)
    return measured.withColumns({"base_failed": failed, "good_probability": chance, "kept": kept})


def verdicts(measured: DataFrame, least: float = 0.5, rules: list[Rule] | None = None, name: str = "measures") -> tuple[Column, Column, Column]:
    """Whether a document fails the base checks, how probably it is good, and whether it is kept.

    The votes are counted over ``measured``, which has the measures in the column ``name``.
    """
    rules = RULES if rules is None else rules
    failed, pattern = base_failed(name), vote_pattern(rules, name)
    votes = measured.filter(~failed).groupBy(pattern.alias("pattern")).count()
    found = posteriors({r["pattern"]: r["count"] for r in votes.collect()}, len(rules))  # at most 3**rules rows
    chance = F.lit(0.0)
    if found:
        table = F.create_map(*[F.lit(x) for p, q in found.items() for x in (p, q)])
        chance = F.when(failed, 0.0).otherwise(F.coalesce(F.element_at(table, pattern), F.lit(0.0)))
    return failed, chance, ~failed & (chance >= least)


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that ``judge`` keeps, with their own columns only.

    Repeated rows are judged alike.  Columns of any name pass through unchanged.
    """
    name = "__quality_measures"
    measured = with_measures(docs, name)
    *_, kept = verdicts(measured, least, name=name)
    return measured.filter(kept).select(docs.columns)
