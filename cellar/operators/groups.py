"""Groups of rows that are linked by chains of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.session import checkpoint_root


def _to_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them (or to the node, if that is smaller).

    ``upwards`` moves the larger neighbours of every node, else the smaller ones and the node itself.
    """
    if upwards:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(lowest, "a")
    if upwards:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        lowest.select("a", F.col("m").alias("b")))
    return moved.filter("a > b").distinct()


def linked_groups(pairs: DataFrame) -> DataFrame:
    """The smallest member of each node's group: ``node, group`` for every node in ``pairs`` (columns a, b).

    Alternates between moving larger and smaller neighbours to the smallest
    node in reach until every node is linked to the smallest of its group.  The
    number of rounds grows with the logarithm of the longest chain, and no step
    gathers the links of a group in one task.  Pairs of a node with itself and
    repeated pairs change nothing; a node that has no other pair is left out.
    """
    checkpoint_root(pairs.sparkSession)
    links = pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.distinct().checkpoint()
    state = None
    while True:
        found = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            break
        state = tuple(found)
        links = _to_smallest(_to_smallest(links, upwards=True), upwards=False).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct())
