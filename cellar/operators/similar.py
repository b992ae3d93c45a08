"""Find users that were probably entered more than once.

Names are compared in a plain form: without accents, in lower case and with
single spaces.  Two names that differ by one character share a text with that
character left out, so a hash of each such text finds all of them in one
shuffle, however many users share a first name; no pairs are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cellar.operators.groups import linked_groups
from cellar.session import checkpoint_root

#: Shorter names are similar only when they are equal.
LEAST_LENGTH = 8


def plain(name: str) -> str:
    """The name decomposed, without combining marks, in lower case and with single spaces."""
    marked = unicodedata.normalize("NFD", name)
    return " ".join("".join(c for c in marked if unicodedata.category(c) != "Mn").lower().split())


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    return names.map(plain, na_action="ignore")


def _one_edit_links(people: DataFrame) -> DataFrame:
    """Pairs of ids whose plain names, at the same age, differ by one character.

    Every name is filed under each text that lacks one of its characters, once
    with the place of the gap (names that differ in that character meet there) and
    once without (a name with one character less meets it there).  Each file is
    linked to a single member, so its size, at most one name per possible
    character and place, does not matter.  The work grows with the square of a
    name's length.
    """
    def file(mark: Column, text: Column) -> Column:
        return F.unhex(F.md5(F.concat(mark, F.lit(":"), text)))

    def without(i: Column) -> Column:
        return F.concat(F.substring("plain", F.lit(1), i - 1), F.substring("plain", i + 1, F.length("plain")))

    places, plain_text = F.sequence(F.lit(1), F.length("plain")), F.lit("")
    files = F.concat(
        F.array(F.struct(file(plain_text, F.col("plain")).alias("file"), F.lit(False).alias("shorter"))),
        F.transform(places, lambda i: F.struct(file(i.cast("string"), without(i)).alias("file"), F.lit(False).alias("shorter"))),
        F.array_distinct(F.transform(places, lambda i: F.struct(
            file(plain_text, without(i)).alias("file"), F.lit(True).alias("shorter")))))
    filed = people.filter(F.length("plain") >= LEAST_LENGTH).select("id", "age", F.explode(files).alias("f"))
    filed = filed.select("id", "age", "f.*")
    together = Window.partitionBy("age", "file")
    hub = F.min(F.when(~F.col("shorter"), F.col("id"))).over(together)
    return filed.select(F.col("id").alias("a"), hub.alias("b")).filter("a <> b")


def similar_users(users: DataFrame) -> DataFrame:
    """Users in groups of two or more that are linked by similar names at the same age.

    Returns ``id, group_id, name, age``; ``group_id`` is the smallest id of the
    group.  Equal plain names are similar, and so are those of eight or more
    characters that differ by one inserted, removed or replaced character.
    Absent ages count as equal; a NULL or blank name is similar to none.
    """
    checkpoint_root(users.sparkSession)
    named = users.select("id", "name", "age", plain_name("name").alias("plain")).filter("plain <> ''").checkpoint()
    people = named.groupBy("plain", "age").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"))
    people = people.checkpoint()
    groups = linked_groups(_one_edit_links(people))
    placed = people.join(groups, people["id"] == groups["node"], "left").filter("n > 1 OR node IS NOT NULL").select(
        "plain", F.col("age").alias("same_age"), F.coalesce("group", "id").alias("group_id"))
    same = (named["plain"] == placed["plain"]) & named["age"].eqNullSafe(placed["same_age"])
    return named.join(placed, same).select("id", "group_id", "name", "age")
