"""Revenue of product sets, against all subsets of all baskets.  The till lines are made up."""

import datetime
import itertools
import random
from collections import defaultdict

import pytest

from basketry.operators import revenue as revenue_operator
from basketry.operators.mining import MiningBudgetExceeded
from basketry.operators.revenue import mine_revenue
from basketry.plans.revenue import high_revenue_product_sets


@pytest.mark.parametrize("seed", [1, 2])
def test_sets_equal_all_subsets(spark, seed):
    rng = random.Random(seed)
    baskets = {f"b{i}": {x: rng.choice([0, 1, 5, 50]) for x in rng.sample("abcdefgh", rng.randint(1, 6))} for i in range(60)}
    found = defaultdict(lambda: [0, 0])
    for held in baskets.values():
        for k in range(1, len(held) + 1):
            for s in itertools.combinations(sorted(held), k):
                found[s][0] += 1
                found[s][1] += sum(held[x] for x in s)
    rows = spark.createDataFrame([(b, x, a) for b, held in baskets.items() for x, a in held.items()], "basket_id string, item string, amount long")
    for support, revenue in ((3, 200), (1, 400), (5, 1)):
        expected = {(s, n, r) for s, (n, r) in found.items() if n >= support and r >= revenue}
        assert {(tuple(r.itemset), r.support, r.revenue) for r in mine_revenue(rows, support, revenue).collect()} == expected
        assert expected
    with pytest.raises(MiningBudgetExceeded):
        mine_revenue(rows, 1, 1, row_budget=10)
    assert mine_revenue(rows.limit(0), 1, 1).count() == 0


def test_reloads_and_amounts(spark, tmp_path):
    early, late = datetime.datetime(2026, 7, 1), datetime.datetime(2026, 7, 2)

    def lines(ts, name, amount, customers):
        return [(name, ts, f"7/1/2026,{c},a,b,s,{item},1,1,{amount}") for c in customers for item in ("007", "8")]

    rows = lines(early, "x.csv", 900, range(1, 40)) + lines(late, "x.csv", 10, range(1, 26)) + [
        ("y.csv", early, line) for line in ("7/1/2026,1,a,b,s,7,1,1,5\r", "7/1/2026,1,a,b,s,7,1,1", "7/1/2026,1,a,b,s,7,1,1,-5", "7/1/2026,1,a,b,s,7,1,1,1.5", "")]
    table = spark.createDataFrame([(i, i, *r) for i, r in enumerate(rows)], "line_id long, line_no long, src_file string, loaded_ts timestamp_ntz, line string")
    table.write.parquet(f"{tmp_path}/till_lines.parquet")
    found = {tuple(r) for r in high_revenue_product_sets(spark, str(tmp_path)).collect()}
    assert found == {("7", 1, 25, 255), ("8", 1, 25, 250), ("7,8", 2, 25, 505)}


def test_occurrences_are_stored_compressed(spark, monkeypatch):
    rows = spark.createDataFrame([(f"b{i}", x, 5) for i in range(9) for x in "abc"], "basket_id string, item string, amount long")
    kept, checkpoint = [], revenue_operator.checkpoint
    monkeypatch.setattr(revenue_operator, "checkpoint", lambda df: kept.append(df.columns) or checkpoint(df))
    assert mine_revenue(rows, 3, 1).count() == 7
    assert kept and not any("rest" in columns for columns in kept)
