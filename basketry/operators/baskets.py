"""Baskets: grouping keyed pairs into sets of items, and basket-level statistics.

A basket is the set of distinct items of one key, sorted in binary string
order.  Repeated pairs add nothing to a basket; two keys with equal items are
two baskets.  Grouping shuffles once by the basket key, with partial
aggregation on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_baskets(pairs: DataFrame, key: str | list[str] = "basket_id", item: str = "item") -> DataFrame:
    """One row per key (a column or several): ``items`` sorted distinct, ``n_items`` its length."""
    return (
        pairs.groupBy(key)
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
        .withColumn("n_items", F.size("items").cast("bigint"))
    )


def rows_per_basket(pairs: DataFrame, key: str = "basket_id", item: str = "item") -> DataFrame:
    """Raw pair rows per key (repeats counted) and distinct items per key."""
    return pairs.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(item).alias("n_items"),
    )


def qualify_baskets(pairs: DataFrame, threshold: int, key: str = "basket_id") -> DataFrame:
    """Pairs of keys holding more than ``threshold`` raw rows (strict, repeats counted).

    Rows are counted per key with map-side partial counts, and pairs are
    kept with a semi join on the qualifying keys.  Unlike a window over the
    key, no task has to hold all rows of one key; a key holding a large
    share of the rows is split by adaptive skew-join handling.
    """
    if threshold < 0:
        raise ValueError("threshold must be >= 0")
    counts = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n_rows"))
    keep = counts.where(F.col("_n_rows") > threshold).select(key)
    return pairs.join(keep, key, "left_semi")


def qualifying_baskets(
    pairs: DataFrame, threshold: int, key: str | list[str] = "basket_id", item: str = "item"
) -> DataFrame:
    """Baskets of keys with more than ``threshold`` raw rows, built in one aggregation.

    Counting rows and collecting the item set happen in the same grouping,
    so the size filter costs no extra shuffle.
    """
    if threshold < 0:
        raise ValueError("threshold must be >= 0")
    return (
        pairs.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n_rows"), F.sort_array(F.collect_set(item)).alias("items"))
        .where(F.col("_n_rows") > threshold)
        .drop("_n_rows")
        .withColumn("n_items", F.size("items").cast("bigint"))
    )


def item_basket_counts(baskets: DataFrame, items: str = "items") -> DataFrame:
    """Number of baskets holding each item, and that number over all baskets.

    Items of a basket are distinct, so counting exploded rows counts baskets.
    The basket total is one scalar count.
    """
    total = baskets.count()
    counts = baskets.select(F.explode(items).alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n_baskets")
    )
    return counts.select("item", "n_baskets", (F.col("n_baskets") / F.lit(max(total, 1))).alias("share"))


def basket_size_distribution(baskets: DataFrame, n_items: str = "n_items") -> DataFrame:
    """Baskets per size and the item pairs they hold (``n * (n - 1) / 2`` each)."""
    return (
        baskets.groupBy(F.col(n_items).cast("bigint").alias("n_items"))
        .agg(F.count(F.lit(1)).alias("n_baskets"))
        .withColumn("n_pairs", F.col("n_baskets") * F.col("n_items") * (F.col("n_items") - 1) / 2)
        .withColumn("n_pairs", F.col("n_pairs").cast("bigint"))
    )


def distinct_items(baskets: DataFrame, items: str = "items") -> DataFrame:
    """The item universe of a basket table, in binary string order."""
    return baskets.select(F.explode(items).alias("item")).distinct().orderBy("item")


def basket_count(baskets: DataFrame) -> int:
    """Number of baskets (``N``)."""
    return baskets.count()
