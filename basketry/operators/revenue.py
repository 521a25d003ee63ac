"""Item sets by the revenue they earn together, which support alone says nothing about.

Revenue neither falls nor rises steadily as a set grows: a set can earn enough though its subsets don't.  So
levels aren't pruned by revenue but by its reach: what a set and all items that sort after it earn in the
baskets that hold the set.  No set that extends it can earn more.  Support falls as a set grows and prunes too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.mining import DEFAULT_BROADCAST_BYTES, OCCURRENCES_PER_BASKET, MiningBudgetExceeded, broadcast_if_small
from basketry.session import checkpoint, stored


def _earned(entries: str) -> Column:
    return F.aggregate(entries, F.lit(0).cast("bigint"), lambda total, x: total + x["amount"])


def _promising(amounts: DataFrame, support: int, revenue: int) -> DataFrame:
    """The rows of items that can be in a result: held often enough, in baskets that earn enough in all."""
    totals = amounts.groupBy("basket_id").agg(F.sum("amount").alias("total"))
    items = amounts.join(totals, "basket_id").groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"))
    return amounts.join(items.where((F.col("n") >= support) & (F.col("total") >= revenue)).select("item"), "item", "left_semi")


def mine_revenue(amounts: DataFrame, support: int, revenue: int, row_budget: int | None = None) -> DataFrame:
    """Item sets of any size that at least ``support`` baskets hold and that earn ``revenue`` or more there.

    ``amounts`` has one row for each basket and item: basket_id, item, amount (a whole number, 0 or more).
    Returns itemset (sorted array), size, support and revenue.  A level that would form more than
    ``row_budget`` occurrences of sets raises MiningBudgetExceeded.
    """
    # Without the items of the first pass baskets earn less, which rules out more of them.
    kept = stored(_promising(stored(_promising(amounts, support, revenue)), support, revenue))
    baskets = kept.groupBy("basket_id").agg(F.sort_array(F.collect_list(F.struct("item", "amount"))).alias("rest"))
    rows = stored(baskets.select(F.array().cast("array<string>").alias("itemset"), F.lit(0).cast("bigint").alias("revenue"), "rest"))
    row_budget = row_budget or OCCURRENCES_PER_BASKET * max(rows.count(), 1000)
    found = []
    while True:
        coming = rows.agg(F.sum(F.size("rest").cast("bigint"))).first()[0] or 0
        if coming > row_budget:
            raise MiningBudgetExceeded(f"sets of {len(found) + 1} items would occur {coming} times, over the budget of {row_budget}")
        if not coming:
            break
        longer = rows.select("itemset", "revenue", "rest", F.posexplode("rest").alias("at", "next")).select(
            F.array_append("itemset", F.col("next.item")).alias("itemset"),
            (F.col("revenue") + F.col("next.amount")).alias("revenue"),
            F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        )
        level = checkpoint(
            longer.groupBy("itemset")
            .agg(F.count(F.lit(1)).alias("support"), F.sum("revenue").alias("revenue"), F.sum(F.col("revenue") + _earned("rest")).alias("reach"))
            .where((F.col("support") >= support) & (F.col("reach") >= revenue))
        )
        found.append(level.where(F.col("revenue") >= revenue))
        # Few sets go to their occurrences, so these aren't moved.
        keep = broadcast_if_small(level.select("itemset"), level.count(), len(found), DEFAULT_BROADCAST_BYTES)
        rows = stored(longer.where(F.size("rest") > 0).join(keep, "itemset", "left_semi"))
    if not found:
        return amounts.sparkSession.createDataFrame([], "itemset array<string>, size bigint, support bigint, revenue bigint")
    return reduce(DataFrame.unionAll, found).select("itemset", F.size("itemset").cast("bigint").alias("size"), "support", "revenue")
