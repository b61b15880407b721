"""The items that share most groups, compared with counts of all pairs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from sparktally.operators import partners


def brute_force(groups, n, excluded, later_wins):
    common = Counter(pair for items in groups.values() for pair in permutations(items, 2))
    out = []
    for item in {i for i, _ in common}:
        offers = [(-c, -b if later_wins else b, b) for (a, b), c in common.items() if a == item and (a, b) not in excluded]
        out += [(item, pos, b, -c) for pos, (c, _, b) in enumerate(sorted(offers)[:n], 1)]
    return sorted(out)


@pytest.mark.parametrize(("later_wins", "n", "bits"), [(False, 3, 12), (True, 10, 12), (False, 5, 3)])
def test_partners_equal_counts_of_all_pairs(spark, monkeypatch, later_wins, n, bits):
    monkeypatch.setattr(partners, "SMALL_GROUP", 8)
    monkeypatch.setattr(partners, "MASK_GROUPS", bits)
    rng = random.Random(n)
    groups = {g: set(rng.sample(range(150), rng.randrange(1, 9))) for g in range(40)}
    # Some groups hold most items, and some items are nobody's partner but through them.
    groups |= {100 + g: set(rng.sample(range(260), rng.choice([20, 200]))) for g in range(5)}
    excluded = {pair for _ in range(900) for a, b in [rng.sample(range(260), 2)] for pair in ((a, b), (b, a))}
    excluded |= {pair for k in range(1, 250) for pair in ((0, k), (k, 0))}
    members = spark.createDataFrame([(g, i) for g, items in groups.items() for i in items], "group int, item int")
    known = spark.createDataFrame(sorted(excluded), "item int, partner int")
    got = partners.top_partners(members, n, known, later_wins)
    assert sorted(map(tuple, got.collect())) == brute_force(groups, n, excluded, later_wins)


def test_no_members(spark):
    assert partners.top_partners(spark.createDataFrame([], "group int, item string"), 3).count() == 0
