"""Operators on itemset tables: extension, subset pruning, containment joins,
summaries (maximal, closed), rules, ordering and levels.

Itemsets are ``array<string>`` columns with distinct items in binary string
order.  Spark orders such arrays item by item with a proper prefix first,
which is the order every report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import itemset_text
from basketry.session import checkpoint

# Itemsets are copied to every task that holds baskets only below this many estimated bytes.
MATCH_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_ITEM = 48


def extend_itemsets(itemsets: DataFrame, group: list | None = None) -> DataFrame:
    """(k+1)-itemsets from pairs of k-itemsets sharing their first k-1 items.

    A self equi-join on ``(group, size, prefix)`` with ``a.last < b.last``;
    for k = 1 the prefix is empty, so every two singletons of a group join.
    Returns distinct ``(group..., itemset)``.
    """
    group = list(group or [])
    base = itemsets.select(
        *group,
        "itemset",
        F.size("itemset").alias("k"),
        F.slice("itemset", 1, F.size("itemset") - 1).alias("prefix"),
        F.element_at("itemset", -1).alias("last"),
    ).distinct()
    a = base.alias("a")
    b = base.alias("b")
    cond = [F.col(f"a.{g}") == F.col(f"b.{g}") for g in group] + [
        F.col("a.k") == F.col("b.k"),
        F.col("a.prefix") == F.col("b.prefix"),
        F.col("a.last") < F.col("b.last"),
    ]
    return (
        a.join(b, cond)
        .select(*[F.col(f"a.{g}").alias(g) for g in group], F.array_append(F.col("a.itemset"), F.col("b.last")).alias("itemset"))
        .distinct()
    )


def prune_candidates(candidates: DataFrame, frequent: DataFrame, group: list | None = None) -> DataFrame:
    """Keep candidates all of whose one-smaller subsets are in ``frequent``.

    Each candidate is exploded into its subsets; subsets missing from
    ``frequent`` are found with an anti join and their candidates removed
    with a second anti join.  Singletons have only the empty subset and are
    kept.
    """
    group = list(group or [])
    subsets = candidates.select(
        *group,
        "itemset",
        F.explode(F.transform("itemset", lambda x: F.array_remove(F.col("itemset"), x))).alias("subset"),
    ).where(F.size("subset") > 0)
    known = frequent.select(*group, F.col("itemset").alias("subset")).distinct()
    missing = subsets.join(known, group + ["subset"], "left_anti").select(*group, "itemset").distinct()
    return candidates.join(missing, group + ["itemset"], "left_anti")


def baskets_containing(baskets: DataFrame, itemset: list, items: str = "items") -> DataFrame:
    """Baskets holding every item of one itemset (an empty itemset keeps every basket)."""
    wanted = sorted({x for x in itemset if x is not None})
    if not wanted:
        return baskets
    return baskets.where(F.size(F.array_except(F.array(*[F.lit(x) for x in wanted]), F.col(items))) == 0)


def match_itemsets(
    baskets: DataFrame,
    itemsets: DataFrame,
    basket_key: str = "basket_id",
    set_key: str = "set_id",
    group: list | None = None,
) -> DataFrame:
    """Containment join: one row per (itemset, basket) with every item of the set in the basket.

    Sets below MATCH_BROADCAST_BYTES go to the baskets: a set is tried on the baskets that hold its first item,
    where they lie, so only complete matches leave a task.  More sets than that meet the items of the baskets by
    an equi-join, and a match is complete when all items of the set were met.
    """
    group = list(group or [])
    n_items = itemsets.agg(F.sum(F.size("itemset").cast("bigint") + 1)).first()[0] or 0
    if n_items * BYTES_PER_ITEM <= MATCH_BROADCAST_BYTES:
        sets = itemsets.select(*group, set_key, F.col("itemset").alias("_set"), F.get("itemset", F.lit(0)).alias("_item"))
        held = baskets.select(*group, basket_key, F.col("items").alias("_held"), F.explode("items").alias("_item"))
        tried = held.join(F.broadcast(sets), group + ["_item"])
        return tried.where(F.size(F.array_except("_set", "_held")) == 0).select(*group, set_key, basket_key)
    wanted = itemsets.select(*group, set_key, F.size("itemset").alias("_size"), F.explode("itemset").alias("_item"))
    held = baskets.select(*group, basket_key, F.explode("items").alias("_item"))
    met = held.join(wanted, group + ["_item"]).groupBy(*group, set_key, basket_key, "_size").agg(F.count(F.lit(1)).alias("_met"))
    return met.where(F.col("_met") == F.col("_size")).select(*group, set_key, basket_key)


def itemset_support(baskets: DataFrame, itemsets: DataFrame, set_key: str = "set_id", group: list | None = None) -> DataFrame:
    """Baskets holding each itemset; sets found in no basket get 0."""
    group = list(group or [])
    matches = match_itemsets(baskets, itemsets, set_key=set_key, group=group)
    counts = matches.groupBy(set_key).agg(F.count(F.lit(1)).alias("support"))
    return itemsets.join(counts, set_key, "left").withColumn("support", F.coalesce("support", F.lit(0)).cast("bigint"))


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent itemsets that no larger frequent itemset contains.

    Frequent itemsets are closed under subsets, so a set is not maximal
    exactly when some frequent set one item larger contains it: explode
    every set of size k+1 into its k-subsets and anti-join.
    """
    covered = frequent.select(
        F.explode(F.transform("itemset", lambda x: F.array_remove(F.col("itemset"), x))).alias("itemset")
    ).where(F.size("itemset") > 0).distinct()
    return frequent.join(covered, "itemset", "left_anti")


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Frequent itemsets with no proper superset of the same support.

    Any superset with equal support can be reached one item at a time with
    equal supports, so it is enough to compare each set with its frequent
    supersets one item larger.
    """
    parents = frequent.select(
        F.explode(F.transform("itemset", lambda x: F.array_remove(F.col("itemset"), x))).alias("itemset"),
        F.col("support").alias("parent_support"),
    ).where(F.size("itemset") > 0)
    same = parents.join(frequent.select("itemset", "support"), "itemset").where(
        F.col("parent_support") == F.col("support")
    ).select("itemset").distinct()
    return frequent.join(same, "itemset", "left_anti")


def association_rules(frequent: DataFrame, n_baskets: int, min_confidence: float) -> DataFrame:
    """Rules ``X -> y`` from each frequent ``Z`` (size >= 2) and ``y`` in ``Z``, ``X = Z - {y}``.

    Supports of ``X`` and ``{y}`` come from equi-joins with the frequent
    table itself (subsets of frequent sets are frequent).
    """
    rules = frequent.where(F.col("size") >= 2).select(
        F.col("itemset").alias("z"), F.col("support"), F.explode("itemset").alias("consequent")
    ).withColumn("antecedent_items", F.array_remove("z", F.col("consequent")))
    sup = frequent.select(F.col("itemset").alias("antecedent_items"), F.col("support").alias("support_x"))
    singles = frequent.where(F.col("size") == 1).select(
        F.col("itemset")[0].alias("consequent"), F.col("support").alias("support_y")
    )
    out = (
        rules.join(sup, "antecedent_items")
        .join(singles, "consequent")
        .withColumn("confidence", F.col("support") / F.col("support_x"))
        .where(F.col("confidence") >= F.lit(float(min_confidence)))
        .withColumn("lift", F.col("confidence") * F.lit(float(n_baskets)) / F.col("support_y"))
    )
    return out.select(
        itemset_text("antecedent_items").alias("antecedent"),
        "consequent",
        F.col("support").cast("bigint").alias("support"),
        "confidence",
        "lift",
    )


def itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """One row per size: the number of itemsets and their texts in itemset order.

    Built in two steps so that no single group holds every itemset of a
    size before the final concatenation: itemsets are first gathered per
    (size, first item), then the sorted pieces per size.
    """
    first = itemsets.groupBy("size", F.col("itemset")[0].alias("head")).agg(
        F.sort_array(F.collect_list("itemset")).alias("sets")
    )
    return first.groupBy("size").agg(
        F.sort_array(F.collect_list(F.struct("head", "sets"))).alias("parts")
    ).select(
        F.col("size").cast("bigint").alias("size"),
        F.aggregate("parts", F.lit(0).cast("bigint"), lambda acc, p: acc + F.size(p["sets"])).alias("n_itemsets"),
        F.transform(F.flatten(F.transform("parts", lambda p: p["sets"])), lambda s: F.array_join(s, ",")).alias("itemsets"),
    )


def rank_itemsets(itemsets: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense 1..n rank over (size, itemset) without pulling all rows into one task.

    Rows are range-partitioned and sorted, checkpointed so the partition
    boundaries stay fixed, counted per partition, and each row's rank is its
    position in the partition plus the rows of the partitions before it.
    """
    spark = itemsets.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = checkpoint(
        itemsets.repartitionByRange(n_parts, "size", "itemset")
        .sortWithinPartitions("size", "itemset")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    counts = {r["_pid"]: r["n"] for r in ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, acc = [], 0
    for pid in sorted(counts):
        offsets.append((pid, acc))
        acc += counts[pid]
    off = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    # Within a partition, monotonically_increasing_id is (pid << 33) + position.
    return ordered.join(F.broadcast(off), "_pid").withColumn(
        "rank", (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33) + F.col("_offset") + 1).cast("bigint")
    ).drop("_pid", "_mid", "_offset")


def top_pairs(baskets: DataFrame, k: int) -> DataFrame:
    """The ``k`` item pairs held by the most baskets; ties by item_a, item_b.

    Pairs are counted with partial aggregation; the top-k is a
    ``TakeOrderedAndProject`` (per-partition top-k, then merge), so only ``k``
    rows per partition reach the final step.
    """
    counts = pair_counts(baskets)
    top = counts.orderBy(F.col("support").desc(), "item_a", "item_b").limit(int(k))
    w = Window.orderBy(F.col("support").desc(), "item_a", "item_b")
    return top.withColumn("rank", F.row_number().over(w).cast("bigint")).select("rank", "item_a", "item_b", "support")


def pair_counts(baskets: DataFrame, items: str = "items", min_support: int = 1) -> DataFrame:
    """Baskets holding each pair of different items ``item_a < item_b``, for pairs in at least ``min_support`` baskets.

    Items in fewer baskets than that are dropped before pairs are formed.  The others get numbers in binary string
    order, which take less room than their names while pairs are counted.
    """
    if min_support > 1:
        held = baskets.select("basket_id", F.explode(items).alias("_item"))
        often = held.groupBy("_item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_support)
        ranked = rank_itemsets(often.select(F.array("_item").alias("itemset"), F.lit(1).alias("size")))
        codes = checkpoint(ranked.select(F.col("itemset")[0].alias("_item"), F.col("rank").alias("_code")))
        if codes.count() * BYTES_PER_ITEM <= MATCH_BROADCAST_BYTES:
            codes = F.broadcast(codes)
        kept = held.join(codes, "_item").groupBy("basket_id").agg(F.sort_array(F.collect_list("_code")).alias(items))
        counted = pair_counts(kept, items).where(F.col("support") >= min_support).toDF("_a", "_b", "support")
        return counted.join(codes.toDF("item_a", "_a"), "_a").join(codes.toDF("item_b", "_b"), "_b").select("item_a", "item_b", "support")
    pairs = baskets.select(F.posexplode(items).alias("pos", "item_a"), F.col(items).alias("_items")).select(
        "item_a",
        F.explode(F.slice("_items", F.col("pos") + 2, F.size("_items") - F.col("pos") - 1)).alias("item_b"),
    )
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).cast("bigint").alias("support"))
