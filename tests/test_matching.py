"""Containment of item sets in baskets, against plain subset tests.  The baskets are made up."""

import itertools
import random
import re
from collections import Counter

import pytest

from basketry.operators import itemsets


@pytest.mark.parametrize("limit", [0, itemsets.MATCH_BROADCAST_BYTES])
def test_matches_equal_subset_tests(spark, monkeypatch, limit):
    monkeypatch.setattr(itemsets, "MATCH_BROADCAST_BYTES", limit)
    rng = random.Random(4)
    baskets = {i: rng.sample("abcdefghij", rng.randint(1, 8)) for i in range(200)}
    sets = {i: rng.sample("abcdefghijk", rng.randint(1, 4)) for i in range(40)} | {40: []}
    found = itemsets.match_itemsets(
        spark.createDataFrame(list(baskets.items()), "basket_id long, items array<string>"),
        spark.createDataFrame(list(sets.items()), "set_id long, itemset array<string>"))
    expected = {(s, b) for s, wanted in sets.items() for b, held in baskets.items() if wanted and set(wanted) <= set(held)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    if limit:
        # Memory doesn't grow with the number of matches: they are never grouped.
        assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_are_counted_by_number(spark):
    rng = random.Random(5)
    baskets = {i: sorted(rng.sample(["100", "98", "B", "a", "b", "ä", "rare"], rng.randint(0, 5))) for i in range(60)}
    expected = Counter(p for held in baskets.values() for p in itertools.combinations(held, 2))
    rows = spark.createDataFrame(list(baskets.items()), "basket_id long, items array<string>")
    found = itemsets.pair_counts(rows, min_support=9)
    assert {((r.item_a, r.item_b), r.support) for r in found.collect()} == {(p, n) for p, n in expected.items() if n >= 9}
    # The many pairs are moved as two long numbers, not as names.
    assert re.search(r"hashpartitioning\(item_a#\d+L, item_b#\d+L", found._jdf.queryExecution().executedPlan().toString())
