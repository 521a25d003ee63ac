"""Approximate and searched results against exact computations."""

import os

from pyspark.sql import functions as F

from basketry.operators.mining import apriori_mine
from basketry.plans import common, retail, stats
from basketry.plans.common import support_from_share


def test_basket_size_quantiles_rank_error(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = stats.approx_basket_size_quantiles(spark, sf).collect()
    sizes = {k: sorted(r["n_items"] for r in b.select("n_items").collect()) for k, b in common.kind_baskets(spark, sf).items()}
    for r in rows:
        s = sizes[r["kind"]]
        n = len(s)
        below = sum(1 for x in s if x < r["size_q"])
        upto = sum(1 for x in s if x <= r["size_q"])
        assert below - 0.01 * n <= r["q"] * n <= upto + 0.01 * n
        assert r["max_size"] == s[-1]


def test_heavy_hitters_report_exactly_the_frequent_items(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    got = {r["item"]: r["est_rows"] for r in stats.heavy_hitter_products(spark, sf).collect()}
    pairs = common.cleaned_pairs(spark, sf)
    n = pairs.count()
    exact = {r["item"]: r["count"] for r in pairs.groupBy("item").count().collect()}
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    assert all(abs(got[i] - exact[i]) <= 0.001 * n for i in got)


def test_sampled_frequent_products_within_bounds(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    f = 0.05
    got = {r["itemset"]: r["est_share"] for r in stats.sampled_frequent_products(spark, sf, fraction=f).collect()}
    baskets = common.daily_baskets(spark, sf)
    n = baskets.count()
    exact = {",".join(r["itemset"]): r["support"] / n
             for r in apriori_mine(baskets, support_from_share(n, 0.8 * f)).frequent().collect()}
    for k, share in exact.items():
        if share >= 1.2 * f:
            assert k in got
    for k, est in got.items():
        assert exact.get(k, 0) >= 0.8 * f
        assert abs(est - exact[k]) <= 0.2 * f


def test_support_threshold_search_is_smallest(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    budget = 50
    row = retail.support_threshold_search(spark, sf, budget=budget).first()
    baskets = common.daily_baskets(spark, sf)
    count = lambda s: apriori_mine(baskets, s).frequent().count()
    assert row["n_itemsets"] == count(row["support"]) <= budget
    if row["support"] > 1:
        assert row["n_itemsets_below"] == count(row["support"] - 1) > budget


def test_monthly_mining_matches_per_month_runs(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    got = {(r["month"], r["itemset"]): r["support"] for r in retail.frequent_products_by_month(spark, sf, support=3).collect()}
    from basketry.functions.columns import key_month

    baskets = common.daily_baskets(spark, sf).withColumn("month", key_month("basket_id")).where(F.col("month").isNotNull())
    expected = {}
    for m in [r[0] for r in baskets.select("month").distinct().collect()]:
        for r in apriori_mine(baskets.where(F.col("month") == m), 3).frequent().collect():
            expected[(m, ",".join(r["itemset"]))] = r["support"]
    assert got == expected


def test_approx_daily_basket_count_within_five_percent(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    approx = {r["txn_day"]: r["approx_baskets"] for r in stats.approx_daily_basket_count(spark, sf).collect()}
    from basketry.functions.columns import calendar_day

    exact = {r["day"]: r["n"] for r in common.cleaned_pairs(spark, sf).join(
        common.parsed_lines(spark, sf).select("line_id", calendar_day("txn_date").alias("day")), "line_id"
    ).where(F.col("day").isNotNull()).groupBy("day").agg(F.count_distinct("basket_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - n) <= 0.05 * n for d, n in exact.items())
