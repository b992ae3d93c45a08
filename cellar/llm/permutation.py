"""A keyed permutation of row numbers, and shards dealt out by it.

The permutation is a Feistel network over a grid of about sqrt(n) by sqrt(n)
cells.  The grid holds a few more cells than there are rows; a number that
lands beyond the last row is sent through the network again until it lands on
one (cycle walking), which keeps the mapping one to one.  Every number can be
placed on its own: nothing is sorted or exchanged to shuffle the rows.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6
MAX_WALK = 64


def _network(x: Column, key: int, rows: int, columns: int) -> Column:
    right = F.pmod(x, F.lit(columns))
    left = ((x - right) / F.lit(columns)).cast("long")
    for i in range(ROUNDS):
        half, other, size = (left, right, rows) if i % 2 == 0 else (right, left, columns)
        half = F.pmod(half + F.pmod(F.xxhash64(F.lit(key), F.lit(i), other), F.lit(size)), F.lit(size))
        left, right = (half, right) if i % 2 == 0 else (left, half)
    return left * F.lit(columns) + right


def permuted(number: Column, size: int, key: int) -> Column:
    """The place of ``number`` (0 to size-1) in a shuffle of that many numbers.

    The same size and key always give the same shuffle; NULL stays NULL.
    """
    if size <= 1:
        return number * F.lit(0)
    size = int(size)
    rows = isqrt(size - 1) + 1
    columns = -(-size // rows)
    walk = min(rows * columns - size + 1, MAX_WALK)
    once = _network(number.cast("long"), key, rows, columns)
    again = F.aggregate(
        F.sequence(F.lit(1), F.lit(walk)), once,
        lambda at, _: F.when(at < F.lit(size), at).otherwise(_network(at, key, rows, columns)),
    )
    return F.when(once < F.lit(size), once).otherwise(
        F.when(again < F.lit(size), again).otherwise(F.raise_error(F.lit("the walk did not end")).cast("long"))
    )
