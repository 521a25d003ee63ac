"""The miners against brute-force subset counting on generated baskets."""

import itertools
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketry.operators import mining
from basketry.operators.mining import apriori_mine, son_mine

ITEMS = ["1", "10", "100", "2", "9", "98", "a", "B", "b "]
baskets_st = st.lists(st.sets(st.sampled_from(ITEMS), min_size=0, max_size=6), min_size=0, max_size=25)


def brute(baskets, s):
    counts = Counter()
    for b in baskets:
        items = sorted(b)
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {",".join(k): v for k, v in counts.items() if v >= s}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(baskets=baskets_st, support=st.integers(min_value=1, max_value=4), chunks=st.integers(min_value=1, max_value=4))
def test_son_and_apriori_equal_brute_force(spark, baskets, support, chunks):
    rows = [(f"k{i}", sorted(b)) for i, b in enumerate(baskets) if b]
    df = spark.createDataFrame(rows, "basket_id string, items array<string>")
    expected = brute([b for b in baskets if b], support)
    whole = apriori_mine(df, support)
    got = {",".join(r["itemset"]): r["support"] for r in whole.frequent().collect()}
    assert got == expected
    son = son_mine(df, support, chunks)
    got_son = {",".join(r["itemset"]): r["support"] for r in son.frequent().collect()}
    assert got_son == expected
    candidates = {",".join(r["itemset"]) for r in son.candidates().collect()}
    assert set(expected) <= candidates
    if chunks == 1:
        assert candidates == set(expected)


def test_row_order_and_partitioning_change_nothing(spark):
    rows = [(f"k{i}", sorted({ITEMS[(i * j) % len(ITEMS)] for j in range(1, 5)})) for i in range(40)]
    df = spark.createDataFrame(rows, "basket_id string, items array<string>")
    a = sorted(map(tuple, apriori_mine(df, 3).frequent().select(F.array_join("itemset", ","), "support").collect()))
    shuffled = df.repartition(7).orderBy(F.rand(3))
    b = sorted(map(tuple, apriori_mine(shuffled, 3).frequent().select(F.array_join("itemset", ","), "support").collect()))
    assert a == b


def test_prefix_trees_find_the_same_sets(spark, monkeypatch):
    baskets = {f"b{i}": [x for j, x in enumerate(("100", "98", "a", "b", "c")) if (i * 7 + j * i) % 5 < 3] for i in range(40)}
    rows = spark.createDataFrame([b for b in baskets.items() if b[1]], "basket_id string, items array<string>")
    counts = Counter(s for held in baskets.values() for k in range(1, 6) for s in itertools.combinations(held, k))
    for depth in (mining.MAX_TREE_DEPTH, 1):
        monkeypatch.setattr(mining, "MAX_TREE_DEPTH", depth)
        for support in (1, 9, 41):
            found = {(tuple(r.itemset), r.size, r.support) for r in mining.frequent_itemsets(rows, support).collect()}
            assert found == {(s, len(s), n) for s, n in counts.items() if n >= support}
    assert mining.frequent_itemsets(rows.limit(0), 1).count() == 0
