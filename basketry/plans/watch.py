"""Watch sets: itemsets analysts register, matched against the baskets.

Product sets are matched against the qualifying day-customer baskets,
business sets against user baskets.  A set's itemset is its distinct
non-null items; null or empty sets are left out.  Items are compared
exactly, so a zero-padded product id matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import itemset_text, sorted_distinct
from basketry.operators import itemsets as iops
from basketry.plans import common
from basketry.session import checkpoint, read_table, stored


def watch_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(set_id, domain, itemset) of every usable watch set."""
    ws = read_table(spark, sf_dir, "watch_sets")
    return (
        ws.select("set_id", "domain", sorted_distinct("items").alias("itemset"))
        .where(F.col("itemset").isNotNull() & (F.size("itemset") > 0))
    )


def default_business_set(spark: SparkSession, sf_dir: str) -> list | None:
    """Items of the business watch set with the smallest id that has exactly two distinct items, or else more.

    None when no business watch set has at least two items.
    """
    row = (
        watch_itemsets(spark, sf_dir)
        .where((F.col("domain") == "business") & (F.size("itemset") >= 2))
        .orderBy(F.size("itemset") > 2, "set_id")
        .select("itemset")
        .first()
    )
    return list(row["itemset"]) if row else None


def _domain_baskets(spark, sf_dir) -> dict:
    return {
        "product": common.daily_baskets(spark, sf_dir),
        "business": common.user_baskets(spark, sf_dir),
    }


def _matches(domain_baskets: dict, sets: DataFrame) -> DataFrame:
    parts = []
    for domain, baskets in domain_baskets.items():
        parts.append(
            iops.match_itemsets(baskets, sets.where(F.col("domain") == domain).select("set_id", "itemset"))
            .withColumn("domain", F.lit(domain))
        )
    return parts[0].unionByName(parts[1])


def match_watch_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every (set_id, basket_id) where the basket holds all of the set's items."""
    sets = checkpoint(watch_itemsets(spark, sf_dir))
    return _matches(_domain_baskets(spark, sf_dir), sets).select("set_id", "basket_id")


def watch_set_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Baskets holding each watch set (0 when none) and their share of the domain's baskets."""
    sets = checkpoint(watch_itemsets(spark, sf_dir))
    # Baskets are matched and counted, but built once.
    domain_baskets = {d: stored(b.select("basket_id", "items")) for d, b in _domain_baskets(spark, sf_dir).items()}
    counts = _matches(domain_baskets, sets).groupBy("set_id").agg(F.count(F.lit(1)).alias("support"))
    totals = [
        baskets.agg(F.count(F.lit(1)).alias("n_baskets")).withColumn("domain", F.lit(domain))
        for domain, baskets in domain_baskets.items()
    ]
    total = totals[0].unionByName(totals[1])
    return (
        sets.join(counts, "set_id", "left")
        .join(F.broadcast(total), "domain", "left")
        .select(
            "set_id",
            "domain",
            F.size("itemset").cast("bigint").alias("n_items"),
            F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
            F.coalesce(F.try_divide(F.coalesce("support", F.lit(0)), F.col("n_baskets")), F.lit(0.0)).alias("share"),
        )
    )


def watch_set_monthly_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Support of each product watch set in every month that has qualifying baskets (0 included)."""
    sets = checkpoint(watch_itemsets(spark, sf_dir).where(F.col("domain") == "product"))
    baskets = checkpoint(common.monthly_baskets(spark, sf_dir))
    months = sorted(r["month"] for r in baskets.select("month").distinct().collect())
    counts = (
        iops.match_itemsets(baskets, sets.select("set_id", "itemset"))
        .join(baskets.select("basket_id", "month"), "basket_id")
        .groupBy("set_id", "month")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    grid = sets.select("set_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month")) if months else (
        sets.select("set_id", F.lit(None).cast("string").alias("month")).where(F.lit(False))
    )
    return grid.join(counts, ["set_id", "month"], "left").select(
        "set_id", "month", F.coalesce("support", F.lit(0)).cast("bigint").alias("support")
    )


def _distinct_sets(spark, sf_dir) -> DataFrame:
    return watch_itemsets(spark, sf_dir).select("domain", "itemset").distinct()


def extend_watch_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(k+1)-itemsets from pairs of k-itemsets of a domain sharing their first k-1 items."""
    ext = iops.extend_itemsets(_distinct_sets(spark, sf_dir), group=["domain"])
    return ext.select("domain", itemset_text("itemset").alias("itemset"), F.size("itemset").cast("bigint").alias("size"))


def prune_extended_watch_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extended itemsets all of whose one-smaller subsets are watch sets of the domain."""
    sets = checkpoint(_distinct_sets(spark, sf_dir))
    ext = iops.extend_itemsets(sets, group=["domain"])
    kept = iops.prune_candidates(ext, sets, group=["domain"])
    return kept.select("domain", itemset_text("itemset").alias("itemset"), F.size("itemset").cast("bigint").alias("size"))
