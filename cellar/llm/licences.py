"""Find documents whose whole text is a known license.

License texts travel with small differences: line breaks, quotes, the title,
the names of the parties, British or American spelling.  ``canonical`` removes
them, so that two copies of a license get the same digest and a plain hash join
against the digests of known licenses finds them.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a license, each followed by the one kept.
#: Punctuation is a space by then.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"),
    ("merchantibility", "merchantability"),
    ("fulfilment", "fulfillment"),
    ("acknowledgement", "acknowledgment"),
    ("judgement", "judgment"),
    ("organisation", "organization"),
    ("authoris", "authoriz"),
    ("recognis", "recogniz"),
    ("favour", "favor"),
    ("per cent", "percent"),
    ("copyright holder", "copyright owner"),
    ("https ", "http "),
]

#: How license wording goes on after a copyright statement.
_WORDING = (
    r"(?<!\S)(?i:permission\s(?:is|to\suse)|redistributions?\s(?:and\suse|of)|everyone\sis\spermitted"
    r"|this\s(?:software|program|library|package|source\scode|file|work|licen[cs]e)\s(?:is|comes|and)"
    r"|(?:licen[cs]ed|released|distributed)\sunder|use\sof\sthis\ssource\scode|gnomovision\scomes|contributor\ss)(?!\S)"
)
#: "Copyright (c)", "Copyright 2020" or "(c) 2020"; "copyright notice" and the like are wording.
_STATEMENT = r"(?<!\S)(?i:copyright\s(?:c|\d{4}|yyyy)|c\s(?:copyright|\d{4}))(?!\S)"
#: A word of a holder's name: a capital or digit begins it, or it is one that joins or stands for names.
_NAME = (
    r"(?:[\p{Lu}\d]\S*+|https?\s\S++(?:\s\S++){0,2}?\s(?:org|com|net|io|edu)(?!\S)"
    r"|(?:and|or|of|the|for|by|its|in|de|la|van|von|der|den|et|al|c|others?|contributors?|authors?|copyright|owners?"
    r"|holders?|names?|year|yyyy|all|rights|reserved)(?!\S))"
)
#: The holder's name before known wording, on any line; then one in small letters; else a name on the same line.
_HOLDER = (
    rf"(?:(?:\s{_NAME}){{0,24}}?(?=\s(?:{_WORDING}|{_STATEMENT}))"
    rf"|(?:\s[^\p{{Lu}}\s]++){{1,6}}?(?=\s{_WORDING})|(?: {_NAME}){{0,24}})"
)
#: A title, and a copyright statement without a year, before the first wording.
_TITLE = (
    rf"^\s*(?i:[a-z0-9\s]{{0,40}}(?<!\S)licen[cs]e\s+(?:[a-z0-9]+\s+){{0,3}}?)?"
    rf"(?:(?i:copyright)(?:\s{_NAME}){{1,24}}?\s)?(?={_WORDING})"
)
_PARTIES = r"(?<!\S)(neither the names? of|software is provided by|in no event shall) .{1,150}? (nor the names|as is|be liable)(?!\S)"


def canonical(text: Column) -> Column:
    """The text without what differs between copies of a license.

    Lower-cases it, turns every run of other characters than letters and digits
    into one space, settles equivalent spellings and drops copyright statements,
    a title before the wording, and the names of the parties in disclaimers.  A
    copyright statement is its years and the holder's name, on whatever lines they
    are; prose after it stays.  Every e-mail address counts as the same name.
    NULL counts as empty.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\s<>@]++@[^\s<>@]+", "Email")
    text = F.replace(F.replace(text, F.lit("&"), F.lit(" and ")), F.lit("©"), F.lit(" c "))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, r" ?\n[ \n]*", "\n"), _STATEMENT + _HOLDER, "")
    text = F.lower(F.regexp_replace(F.regexp_replace(text, _TITLE, ""), r"[ \n]+", " "))
    text = F.trim(F.regexp_replace(text, "(?:all rights reserved ?)+", ""))
    for other, kept in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(kept))
    return F.trim(F.regexp_replace(text, _PARTIES, "$1 $2"))


def digest(text: Column) -> Column:
    """SHA-256 of the canonical text, in hexadecimal."""
    return F.sha2(canonical(text).cast("binary"), 256)


def _forms(text: str) -> list[str]:
    """The text as it is, without the advice after its terms, and each without list numbers."""
    end = re.search("END OF TERMS AND CONDITIONS", text)
    forms = [text, text[: end.end()], text[: end.start()]] if end else [text]
    return list(dict.fromkeys(forms + [re.sub(r"(?m)^\s*\d+\.\s", "", form) for form in forms]))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The license texts that come with the library, a row for each usual form: license, text."""
    folder = files("cellar.llm") / "license_texts"
    rows = [(p.name.removesuffix(".txt"), form) for p in folder.iterdir() if p.name.endswith(".txt")
            for form in _forms(p.read_text(encoding="utf-8"))]
    return spark.createDataFrame(sorted(rows), "license string, text string")


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Name the license that each document consists of, if it is a known one.

    ``licenses`` has the columns license and text; forms of one license that
    share a digest count once, under the first name.  Returns one row per
    document: doc_id, canonical_sha256 and license (NULL when unknown).
    Documents whose canonical text is empty, NULL texts among them, have no
    license.  Repeated rows are kept and other columns are ignored.
    """
    known = (
        licenses.select(digest(F.col("text")).alias("canonical_sha256"), F.col("license"))
        .filter(F.col("canonical_sha256") != F.sha2(F.lit("").cast("binary"), 256))
        .groupBy("canonical_sha256").agg(F.min("license").alias("license"))
    )
    texts = docs.select("doc_id", digest(F.col("text")).alias("canonical_sha256"))
    return texts.join(known, "canonical_sha256", "left").select("doc_id", "canonical_sha256", "license")
