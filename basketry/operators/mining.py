"""Exact frequent itemset mining on DataFrames: level-wise, chunked (SON) or whole.

The partitioned method of Savasere, Omiecinski and Navathe splits the baskets
into chunks, finds the itemsets frequent inside each chunk at a scaled-down
threshold (the candidates), then counts the candidates over all baskets.
Here both passes run in one level-wise loop:

* Rows are ``(chunk, itemset, rest)``: one occurrence of ``itemset`` in a
  basket, with ``rest`` the basket's items that sort after the itemset's last
  item.  Extending a level is a narrow ``posexplode`` of ``rest``; only
  itemsets that really occur in some basket are ever generated.
* Each level is counted once, grouped by itemset with one conditional count
  per chunk (or, for very many chunks, by itemset and chunk) (partial aggregation on the map side, so a hot itemset costs no
  skew).  An itemset is a candidate when some chunk reaches its threshold.
* Occurrences of candidates are kept in *every* chunk, so the sum of the
  per-chunk counts is the exact support over all baskets.  Every locally
  frequent itemset has a candidate prefix, so no candidate is missed.

With one chunk and the threshold equal to the support, the candidates are
exactly the frequent itemsets (plain Apriori).  Pruning keeps the rows few:
items that are not candidates on their own are removed from the baskets
before pairs are formed, and from level 2 on each occurrence keeps in
``rest`` only the items that form a candidate pair with its last item (any
candidate ``P + {y}`` contains the pair ``{last(P), y}``, which is then a
candidate too, in every chunk).  Candidate and successor tables are
broadcast only when their exact row count is under a byte bound.  Each level's
itemsets are checkpointed to cut lineage; baskets and occurrences, which are
many more, are stored there as compressed columns.

:func:`frequent_itemsets` finds the same itemsets as plain Apriori by Spark's
FP-growth, and :func:`mine_groups` mines many groups of baskets, each alone,
in one such run.  They form no occurrences of itemsets, only prefix trees.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import chunk_of
from basketry.session import checkpoint, stored

# Broadcast a candidate table only below this many estimated bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Estimated bytes per item of an itemset held in a broadcast hash table.
_BYTES_PER_ITEM = 48
# With more chunks than this, counts are rows by itemset and chunk instead of columns.
MAX_CONDITIONAL_CHUNKS = 64
# Unless a job sets its own budget, a level may hold this many occurrences of itemsets for each basket.
OCCURRENCES_PER_BASKET = 100_000
# Prefix trees are as deep as the widest basket; wider ones than this are mined level by level.
MAX_TREE_DEPTH = 300
# Digits of a group's number before each of its items.
_GROUP_DIGITS = 9

ITEMSET_SCHEMA = "itemset array<string>, size bigint, support bigint, local array<struct<chunk:bigint,n:bigint>>"


class MiningBudgetExceeded(RuntimeError):
    """A level would generate more occurrence rows than the configured budget."""


@dataclass
class MiningResult:
    """Candidates of every size with global and per-chunk supports.

    ``itemsets`` has ``itemset`` (sorted array), ``size``, ``support`` (over
    all baskets) and ``local`` (support inside each chunk that holds it).
    """

    itemsets: DataFrame
    thresholds: dict
    chunk_ids: list
    support: int
    total_baskets: int

    def candidates(self) -> DataFrame:
        return self.itemsets.select("itemset", "size")

    def frequent(self) -> DataFrame:
        return self.itemsets.where(F.col("support") >= self.support).select("itemset", "size", "support")

    def candidate_supports(self) -> DataFrame:
        return self.itemsets.select(
            "itemset", "size", "support", (F.col("support") >= self.support).alias("frequent")
        )

    def local_frequent(self) -> DataFrame:
        """One row per chunk and itemset reaching that chunk's threshold."""
        spark = self.itemsets.sparkSession
        thr = spark.createDataFrame(
            [(int(c), int(self.thresholds[c])) for c in self.chunk_ids], "chunk bigint, threshold bigint"
        )
        return (
            self.itemsets.select("itemset", "size", F.explode("local").alias("local"))
            .select("itemset", "size", F.col("local.chunk").alias("chunk"), F.col("local.n").alias("local_support"))
            .join(F.broadcast(thr), "chunk")
            .where(F.col("local_support") >= F.col("threshold"))
            .select("chunk", "itemset", "size", "local_support")
        )


def broadcast_if_small(df: DataFrame, n_rows: int, items_per_row: int, limit: int) -> DataFrame:
    if n_rows * max(items_per_row, 1) * _BYTES_PER_ITEM <= limit:
        return F.broadcast(df)
    return df


def _summarize(occurrences: DataFrame, chunk_ids, thresholds) -> DataFrame:
    """Candidates among the itemsets of ``occurrences`` (chunk, itemset), with their supports."""
    if len(chunk_ids) <= MAX_CONDITIONAL_CHUNKS:
        names = {c: f"n{i}" for i, c in enumerate(chunk_ids)}
        counts = occurrences.groupBy("itemset").agg(
            *[F.count(F.when(F.col("chunk") == F.lit(c), 1)).alias(n) for c, n in names.items()]
        )
        counts = counts.where(reduce(lambda a, b: a | b, [F.col(n) >= F.lit(int(thresholds[c])) for c, n in names.items()]))
        total = reduce(lambda a, b: a + b, [F.col(n) for n in names.values()])
        inside = [F.struct(F.lit(c).cast("bigint").alias("chunk"), F.col(n).alias("n")) for c, n in names.items()]
        local = F.filter(F.array(*inside), lambda x: x["n"] > 0)
    else:
        spark = occurrences.sparkSession
        needed = spark.createDataFrame([(int(c), int(thresholds[c])) for c in chunk_ids], "chunk bigint, needed bigint")
        by_chunk = occurrences.groupBy("itemset", "chunk").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(needed), "chunk")
        counts = by_chunk.groupBy("itemset").agg(
            F.sum("n").alias("total"), F.max(F.col("n") >= F.col("needed")).alias("candidate"),
            F.sort_array(F.collect_list(F.struct("chunk", "n"))).alias("inside"),
        ).where("candidate")
        total, local = F.col("total"), F.col("inside")
    return counts.select(
        "itemset", F.size("itemset").cast("bigint").alias("size"), total.cast("bigint").alias("support"), local.alias("local")
    )


def mine_chunked(
    baskets: DataFrame,
    thresholds: dict,
    support: int,
    key: str = "basket_id",
    items: str = "items",
    chunk: str = "chunk",
    max_size: int | None = None,
    row_budget: int | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> MiningResult:
    """Mine baskets whose ``chunk`` column assigns each to a chunk with its own threshold.

    ``thresholds`` maps every chunk id present to its minimum local count
    (at least 1).  Returns every itemset frequent in at least one chunk, with
    exact supports over all baskets and inside each chunk.

    A level that would form more than ``row_budget`` itemset occurrences raises
    MiningBudgetExceeded before it starts; without a budget, OCCURRENCES_PER_BASKET applies.
    """
    spark: SparkSession = baskets.sparkSession
    chunk_ids = sorted(int(c) for c in thresholds)
    if any(int(t) < 1 for t in thresholds.values()):
        raise ValueError("every chunk threshold must be at least 1")
    total_baskets = 0
    empty = spark.createDataFrame([], ITEMSET_SCHEMA)
    if not chunk_ids:
        return MiningResult(empty, dict(thresholds), chunk_ids, support, total_baskets)

    b = stored(
        baskets.select(key, F.col(chunk).cast("bigint").alias("chunk"), F.col(items).alias("items"))
    )

    if row_budget is None:
        row_budget = OCCURRENCES_PER_BASKET * max(b.count(), 1000)

    # Level 1: item counts per chunk.
    level = _summarize(
        b.select("chunk", F.explode(F.transform("items", lambda x: F.array(x))).alias("itemset")),
        chunk_ids,
        thresholds,
    )
    level = checkpoint(level)
    n_level = level.count()
    levels = [level]
    if n_level == 0 or max_size == 1:
        return MiningResult(_union(levels), dict(thresholds), chunk_ids, support, total_baskets)

    # Candidate items get integer codes in binary string order, so sorting codes
    # sorts items; baskets keep only candidate items, as sorted code arrays.
    codes = _item_codes(level)
    n_items = n_level
    filtered = (
        b.select(key, "chunk", F.explode("items").alias("item"))
        .join(broadcast_if_small(codes, n_level, 1, broadcast_bytes), "item")
        .groupBy(key, "chunk")
        .agg(F.sort_array(F.collect_list("code")).alias("items"))
        .where(F.size("items") >= 2)
    )
    rows = stored(
        filtered.select("chunk", F.posexplode("items").alias("pos", "x"), "items").select(
            "chunk",
            F.array("x").alias("itemset"),
            F.slice("items", F.col("pos") + 2, F.size("items") - F.col("pos") - 1).alias("rest"),
        ).where(F.size("rest") > 0)
    )
    coded_levels = []

    k = 1
    while max_size is None or k < max_size:
        k += 1
        next_rows = rows.agg(F.sum(F.size("rest").cast("bigint"))).first()[0] or 0
        if next_rows > row_budget:
            raise MiningBudgetExceeded(
                f"level {k} would generate {next_rows} itemset occurrences, over the budget of {row_budget}; "
                "raise the support or the budget"
            )
        ext = rows.select("chunk", "itemset", "rest", F.posexplode("rest").alias("pos", "x")).select(
            "chunk",
            F.array_append("itemset", F.col("x")).alias("itemset"),
            F.slice("rest", F.col("pos") + 2, F.size("rest") - F.col("pos") - 1).alias("rest"),
        )
        level = checkpoint(
            _summarize(ext.select("chunk", "itemset"), chunk_ids, thresholds)
        )
        n_level = level.count()
        if n_level == 0:
            break
        coded_levels.append(level)
        if max_size is not None and k >= max_size:
            break
        if k == 2:
            successors = checkpoint(
                level.groupBy(F.col("itemset")[0].alias("_last"))
                .agg(F.sort_array(F.collect_list(F.col("itemset")[1])).alias("_next"))
            )
            pair_rows = n_level
        keep = broadcast_if_small(level.select("itemset"), n_level, k, broadcast_bytes)
        nxt = broadcast_if_small(successors, pair_rows, 2, broadcast_bytes)
        rows = stored(
            ext.where(F.size("rest") > 0)
            .join(keep, "itemset", "left_semi")
            .withColumn("_last", F.element_at("itemset", -1))
            .join(nxt, "_last")
            .select("chunk", "itemset", F.array_intersect("rest", "_next").alias("rest"))
            .where(F.size("rest") > 0)
        )
    if coded_levels:
        levels.append(checkpoint(_decode(_union(coded_levels), codes, n_items, broadcast_bytes)))
    return MiningResult(_union(levels), dict(thresholds), chunk_ids, support, total_baskets)


def _union(levels) -> DataFrame:
    return reduce(DataFrame.unionByName, levels)


def _item_codes(singletons: DataFrame) -> DataFrame:
    """Dense integer codes of the candidate items, increasing in binary string order."""
    from basketry.operators.itemsets import rank_itemsets

    ranked = rank_itemsets(singletons.select("itemset", "size"))
    return checkpoint(ranked.select(F.col("itemset")[0].alias("item"), (F.col("rank") - 1).cast("int").alias("code")))


def _decode(coded: DataFrame, codes: DataFrame, n_codes: int, broadcast_bytes: int) -> DataFrame:
    """Itemsets of integer codes back to items, keeping their order."""
    exploded = coded.select("itemset", "size", "support", "local", F.posexplode("itemset").alias("pos", "code"))
    joined = exploded.join(broadcast_if_small(codes, n_codes, 1, broadcast_bytes), "code")
    return joined.groupBy("itemset").agg(
        F.first("size").alias("size"),
        F.first("support").alias("support"),
        F.first("local").alias("local"),
        F.sort_array(F.collect_list(F.struct("pos", "item"))).alias("_items"),
    ).select(F.transform("_items", lambda x: x["item"]).alias("itemset"), "size", "support", "local")


def chunk_sizes(baskets: DataFrame, chunks: int, key: str = "basket_id") -> dict:
    """Baskets per chunk, for chunks holding at least one basket (at most ``chunks`` rows)."""
    if chunks < 1:
        raise ValueError("chunks must be >= 1")
    rows = baskets.groupBy(chunk_of(key, chunks).alias("chunk")).count().collect()
    return {int(r["chunk"]): int(r["count"]) for r in rows}


def scaled_thresholds(sizes: dict, support: int) -> dict:
    """``max(1, floor(s * n_c / N))`` for each chunk, in exact integer arithmetic."""
    total = sum(sizes.values())
    if total == 0:
        return {}
    return {c: max(1, (support * n) // total) for c, n in sizes.items()}


def check_support(support: int) -> None:
    if support is None or int(support) < 1:
        raise ValueError("support must be an integer >= 1")


def chunk_thresholds(baskets: DataFrame, support: int, chunks: int, key: str = "basket_id") -> DataFrame:
    """One row per non-empty chunk: its baskets, all baskets and its scaled threshold."""
    check_support(support)
    spark = baskets.sparkSession
    sizes = chunk_sizes(baskets, chunks, key)
    thr = scaled_thresholds(sizes, support)
    total = sum(sizes.values())
    return spark.createDataFrame(
        [(c, sizes[c], total, thr[c]) for c in sorted(sizes)],
        "chunk bigint, n_baskets bigint, total_baskets bigint, threshold bigint",
    )


def son_mine(
    baskets: DataFrame,
    support: int,
    chunks: int,
    key: str = "basket_id",
    items: str = "items",
    **kwargs,
) -> MiningResult:
    """Partitioned (SON) mining with reproducible MD5 chunks of the basket key."""
    check_support(support)
    sizes = chunk_sizes(baskets, chunks, key)
    thr = scaled_thresholds(sizes, support)
    with_chunk = baskets.select(key, items, chunk_of(key, chunks).alias("chunk"))
    result = mine_chunked(with_chunk, thr, support, key=key, items=items, **kwargs)
    result.total_baskets = sum(sizes.values())
    return result


def apriori_mine(baskets: DataFrame, support: int, key: str = "basket_id", items: str = "items", **kwargs) -> MiningResult:
    """Whole-table level-wise mining: the candidates are exactly the frequent itemsets."""
    check_support(support)
    n = baskets.count()
    thr = {0: int(support)} if n > 0 else {}
    with_chunk = baskets.select(key, items, F.lit(0).cast("bigint").alias("chunk"))
    result = mine_chunked(with_chunk, thr, support, key=key, items=items, **kwargs)
    result.total_baskets = n
    return result


def _grow(baskets: DataFrame, support: int, n: int, widest: int) -> DataFrame:
    """Itemsets (sorted array) that at least ``support`` of ``n`` baskets hold, with their support."""
    if support > n:
        return baskets.sparkSession.createDataFrame([], "itemset array<string>, support bigint")
    if widest > MAX_TREE_DEPTH:
        return apriori_mine(baskets, support).frequent().select("itemset", "support")
    # Half a basket less than the support, as a share, rounds up to exactly the support.
    found = FPGrowth(minSupport=(support - 0.5) / n).fit(baskets).freqItemsets
    return found.select(F.sort_array("items").alias("itemset"), F.col("freq").alias("support"))


def _without_rare_items(baskets: DataFrame, support: int) -> DataFrame:
    """The baskets without the items that fewer than ``support`` of them hold, which are in no result."""
    items = baskets.select("basket_id", F.explode("items").alias("item"))
    often = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= support).select("item")
    return checkpoint(items.join(often, "item", "left_semi").groupBy("basket_id").agg(F.collect_list("item").alias("items")))


def _number_and_width(baskets: DataFrame) -> tuple[int, int]:
    n, widest = baskets.agg(F.count(F.lit(1)), F.max(F.size("items"))).first()
    return n, widest or 0


def frequent_itemsets(baskets: DataFrame, support: int) -> DataFrame:
    """Itemsets that at least ``support`` baskets hold: itemset (sorted array), size, support.

    ``baskets`` has basket_id and items, and is read several times.
    """
    check_support(support)
    n, widest = _number_and_width(baskets)
    if widest > MAX_TREE_DEPTH:
        baskets = _without_rare_items(baskets, int(support))
        n, widest = _number_and_width(baskets)
    found = _grow(baskets, int(support), n, widest)
    return checkpoint(found.select("itemset", F.size("itemset").cast("bigint").alias("size"), "support"))


def mine_groups(baskets: DataFrame, support: int, group: str) -> DataFrame:
    """Itemsets that at least ``support`` baskets of a group hold, each group mined alone.

    ``baskets`` has the group's number (0 or more), basket_id and items.  Returns the group, itemset
    (sorted array), size and support.  All groups are mined in one run, in which equal items of two
    groups are two items, so the number of groups adds no jobs.
    """
    check_support(support)
    number = F.lpad(F.col(group).cast("string"), _GROUP_DIGITS, "0")
    own = checkpoint(baskets.select(
        F.concat(number, "basket_id").alias("basket_id"), F.transform("items", lambda x: F.concat(number, x)).alias("items")))
    kept = _without_rare_items(own, int(support))
    found = _grow(kept, int(support), *_number_and_width(kept))
    return checkpoint(found.select(
        F.substring(F.col("itemset")[0], 1, _GROUP_DIGITS).cast("bigint").alias(group),
        F.transform("itemset", lambda x: F.substr(x, F.lit(_GROUP_DIGITS + 1))).alias("itemset"),
        F.size("itemset").cast("bigint").alias("size"), "support",
    ))
