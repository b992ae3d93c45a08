"""Similar users against a comparison of all pairs, on small made-up tables."""

from __future__ import annotations

import random

from cellar.operators.groups import linked_groups
from cellar.operators.similar import LEAST_LENGTH, plain, similar_users
from tests.conftest import rows


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def smallest_linked(nodes, linked) -> dict:
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def brute_force(users) -> list[tuple]:
    names = [(i, plain(name or ""), age) for i, name, age in users]
    linked = [(i, j) for i, a, x in names for j, b, y in names if i < j and a and b and x == y and (
        a == b or (min(len(a), len(b)) >= LEAST_LENGTH and one_edit(a, b)))]
    group = smallest_linked([i for i, *_ in users], linked)
    found = {i for pair in linked for i in pair}
    return [(i, group[i], name, age) for i, name, age in users if i in found]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(5)
    users = [(1, None, 3), (2, " ", 3), (3, "", 3), (4, "Ann Lee", 3), (5, "Ann Lea", 3), (6, "ANN  LEE ", 3),
             (7, "Zoë Miller", None), (8, "Zoë Miler", None), (9, "zoe miller", 9), (10, "İpek Yilmaz", 1),
             (11, "ipek yilmaz", 1), (12, "x" * 400, 2), (13, "x" * 401, 2), (14, "aab\x00bccdd", 4), (15, "aabbbccdd", 4)]
    for i in range(100, 500):
        users.append((i, "".join(random.choice("ab") for _ in range(random.randint(6, 13))), random.choice([1, 2, None])))
    got = similar_users(spark.createDataFrame(users, "id long, name string, age int"))
    assert rows(got) == rows(spark.createDataFrame(brute_force(users), "id long, group_id long, name string, age int"))


def test_users_of_the_tables_equal_a_comparison_of_all_pairs(spark, odd):
    users = spark.read.parquet(f"{odd}/user_base.parquet").select("id", "name", "age").dropDuplicates(["id"]).limit(1500)
    stored = [tuple(r) for r in users.collect()]
    table = spark.createDataFrame(stored, "id long, name string, age int")
    assert sorted(r[:2] for r in map(tuple, similar_users(table).collect())) == sorted(r[:2] for r in brute_force(stored))


def test_no_users_have_no_groups(spark):
    assert similar_users(spark.createDataFrame([], "id long, name string, age int")).count() == 0


def test_long_chains_form_one_group(spark):
    random.seed(2)
    order = random.sample(range(300), 300)
    pairs = list(zip(order, order[1:])) + [(1000, 1001), (1001, 1001), (7, 7)]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert found == {n: 0 for n in range(300)} | {1000: 1000, 1001: 1000}
