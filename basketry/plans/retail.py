"""Retail jobs: raw till lines to day-customer baskets to frequent product sets.

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame.  Support is either given as an absolute basket
count (``support``) or, by default, as a share of the baskets
(``min_share``), so that the same job stays meaningful as data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import itemset_text
from basketry.operators import itemsets as iops
from basketry.operators.baskets import build_baskets, qualifying_baskets, rows_per_basket, qualify_baskets
from basketry.operators.mining import (
    MiningResult,
    apriori_mine,
    chunk_thresholds as chunk_table,
    frequent_itemsets,
    mine_groups,
    son_mine,
)
from basketry.plans import common
from basketry.plans.common import DEFAULT_THRESHOLD, choose_support, support_from_share
from basketry.plans.report import read_itemset_table, report_lines, write_itemset_table, write_report_file
from basketry.session import JobRun, LatestOutput, checkpoint, read_table
from basketry.sources import till as till_src

DEFAULT_SHARE = 0.01
# Whole-period baskets are wide and subclasses few, so their usual shares are higher.
CUSTOMER_SHARE = 0.2
SUBCLASS_SHARE = 0.3
DEFAULT_CHUNKS = 5


def _support(baskets: DataFrame, support, min_share, usual_share=DEFAULT_SHARE) -> tuple[int, int]:
    n = baskets.count()
    return choose_support(n, support, min_share, usual_share), n


def _text(df: DataFrame, *cols) -> DataFrame:
    return df.select(itemset_text("itemset").alias("itemset"), *cols)


def mine_daily(
    spark: SparkSession,
    sf_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    support: int | None = None,
    min_share: float | None = None,
    chunks: int = DEFAULT_CHUNKS,
) -> MiningResult:
    """SON mining of the qualifying day-customer baskets."""
    baskets = checkpoint(common.daily_baskets(spark, sf_dir, threshold))
    s, _ = _support(baskets, support, min_share)
    return son_mine(baskets, s, chunks)


# --- sources and cleaning ---------------------------------------------------

def read_till_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable till lines: date, customer and product fields by position."""
    return common.parsed_lines(spark, sf_dir)


def quarantine_till_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every unusable till line with its reason, also written with its raw text to a side table."""
    run = JobRun(spark, "quarantine_till_lines")
    path = run.table_path("quarantine")
    till_src.quarantine_till_lines(common.till_lines(spark, sf_dir), keep_line=True).write.mode(
        "errorifexists"
    ).parquet(path)
    run.commit()
    return spark.read.parquet(path).select("line_id", "src_file", "line_no", "reason")


def export_daily_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned (basket key, product) pairs, written as a CSV folder for the mining job."""
    run = JobRun(spark, "export_daily_pairs")
    pairs = checkpoint(common.cleaned_pairs(spark, sf_dir))
    till_src.export_pairs_csv(pairs, run.table_path("pairs_csv"))
    run.commit()
    return pairs


def daily_basket_line_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw pair rows and distinct items per day-customer key."""
    return rows_per_basket(common.cleaned_pairs(spark, sf_dir)).select(
        "basket_id", F.col("n_rows").cast("bigint"), F.col("n_items").cast("bigint")
    )


def qualify_daily_baskets(spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs of keys with more than ``threshold`` raw rows."""
    return qualify_baskets(common.cleaned_pairs(spark, sf_dir), threshold)


def daily_baskets(spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Qualifying day-customer baskets, written as a table and read back."""
    run = JobRun(spark, "daily_baskets")
    path = run.table_path("baskets")
    common.daily_baskets(spark, sf_dir, threshold).write.mode("errorifexists").parquet(path)
    run.commit()
    return spark.read.parquet(path)


def daily_basket_threshold_profile(spark: SparkSession, sf_dir: str, max_threshold: int = 20) -> DataFrame:
    """Baskets, pair rows and distinct items surviving each size threshold 0..max_threshold.

    Everything is reduced to two small histograms first (baskets by row
    count, items by the largest row count of a basket holding them).  Each
    histogram bucket is then spread over the thresholds below it with a
    bounded ``sequence`` (at most ``max_threshold + 1`` rows per bucket) and
    summed per threshold; thresholds nothing survives get zeros.
    """
    pairs = checkpoint(common.cleaned_pairs(spark, sf_dir).select("basket_id", "item"))
    per_basket = checkpoint(pairs.groupBy("basket_id").agg(F.count(F.lit(1)).alias("n_rows")))
    basket_hist = per_basket.groupBy("n_rows").agg(F.count(F.lit(1)).alias("nb"))
    item_hist = (
        pairs.groupBy("basket_id", "item").agg(F.count(F.lit(1)).alias("_c"))
        .join(per_basket, "basket_id")
        .groupBy("item").agg(F.max("n_rows").alias("m"))
        .groupBy("m").agg(F.count(F.lit(1)).alias("ni"))
    )
    thresholds = spark.range(0, max_threshold + 1).select(F.col("id").alias("threshold"))

    def below(count_col):
        # A bucket of row count r counts for every threshold t < r.
        return F.explode(F.sequence(F.lit(0), F.least(F.col(count_col) - 1, F.lit(max_threshold)).cast("int")))

    b = (
        basket_hist.where(F.col("n_rows") > 0)
        .select(below("n_rows").alias("threshold"), "nb", "n_rows")
        .groupBy("threshold")
        .agg(F.sum("nb").alias("n_baskets"), F.sum(F.col("nb") * F.col("n_rows")).alias("n_pair_rows"))
    )
    i = item_hist.where(F.col("m") > 0).select(below("m").alias("threshold"), "ni").groupBy("threshold").agg(
        F.sum("ni").alias("n_items")
    )
    b = thresholds.join(b, "threshold", "left").select(
        "threshold",
        F.coalesce("n_baskets", F.lit(0)).cast("bigint").alias("n_baskets"),
        F.coalesce("n_pair_rows", F.lit(0)).cast("bigint").alias("n_pair_rows"),
    )
    i = thresholds.join(i, "threshold", "left").select(
        "threshold", F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items")
    )
    return b.join(i, "threshold").select(F.col("threshold").cast("bigint"), "n_baskets", "n_pair_rows", "n_items")


# --- the mining job ------------------------------------------------------------

def frequent_daily_products(
    spark: SparkSession,
    sf_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    support: int | None = None,
    min_share: float | None = None,
    chunks: int = DEFAULT_CHUNKS,
) -> DataFrame:
    """Whole retail job: frequent product sets of the qualifying day-customer baskets.

    Writes the cleaned pairs (CSV), the qualifying baskets, the candidates
    and frequent itemsets as one table partitioned by section and size, and
    the text report, in place of those of an earlier run.  Returns the
    frequent rows (itemset text, size, support).
    """
    run = LatestOutput(spark, "frequent_daily_products")
    pairs = checkpoint(common.cleaned_pairs(spark, sf_dir))
    till_src.export_pairs_csv(pairs, run.table_path("pairs_csv"), "overwrite")
    baskets = checkpoint(qualifying_baskets(pairs, threshold))
    baskets.write.mode("overwrite").parquet(run.table_path("baskets"))
    s, _ = _support(baskets, support, min_share)
    result = son_mine(baskets, s, chunks)
    frequent = _text(result.frequent(), "size", "support")
    write_itemset_table(_text(result.itemsets, "size", "support"), frequent, run.table_path("itemsets"))
    write_report_file(result.candidates(), result.frequent(), run.table_path("report.txt"))
    run.commit()
    return frequent


def apriori_frequent_itemsets(
    spark: SparkSession,
    sf_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    support: int | None = None,
    min_share: float | None = None,
) -> DataFrame:
    """Frequent product sets mined over all qualifying baskets at once, without chunks."""
    baskets = checkpoint(common.daily_baskets(spark, sf_dir, threshold))
    s, _ = _support(baskets, support, min_share)
    return _text(apriori_mine(baskets, s).frequent(), "size", "support")


def chunk_thresholds(
    spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD, support: int | None = None,
    min_share: float | None = None, chunks: int = DEFAULT_CHUNKS,
) -> DataFrame:
    """Per chunk: its baskets, all baskets and its scaled share of the support."""
    baskets = checkpoint(common.daily_baskets(spark, sf_dir, threshold))
    s, _ = _support(baskets, support, min_share)
    return chunk_table(baskets, s, chunks)


def local_frequent_itemsets(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """First pass: itemsets frequent inside each chunk at the chunk's threshold."""
    r = mine_daily(spark, sf_dir, **kw)
    return r.local_frequent().select(
        "chunk", itemset_text("itemset").alias("itemset"), "size", F.col("local_support").cast("bigint")
    )


def son_candidates(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """Candidates: the distinct union over chunks of locally frequent itemsets."""
    return _text(mine_daily(spark, sf_dir, **kw).candidates(), "size")


def candidate_supports(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """Second pass: support of every candidate over all baskets and whether it is frequent."""
    return _text(mine_daily(spark, sf_dir, **kw).candidate_supports(), "size", "support", "frequent")


def write_itemset_report(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """Candidates and frequent itemsets as one table partitioned by section and size."""
    r = mine_daily(spark, sf_dir, **kw)
    run = JobRun(spark, "write_itemset_report")
    path = run.table_path("itemsets")
    write_itemset_table(_text(r.itemsets, "size", "support"), _text(r.frequent(), "size", "support"), path)
    run.commit()
    return read_itemset_table(spark, path)


def daily_product_report(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """The text report of the retail job, one row per line; also written as one text file."""
    r = mine_daily(spark, sf_dir, **kw)
    lines = checkpoint(report_lines(r.candidates(), r.frequent()))
    run = JobRun(spark, "daily_product_report")
    write_report_file(r.candidates(), r.frequent(), run.table_path("report.txt"))
    run.commit()
    return lines


# --- views of the frequent itemsets ------------------------------------------------

def _frequent(spark, sf_dir, threshold=DEFAULT_THRESHOLD, support=None, min_share=None):
    baskets = checkpoint(common.daily_baskets(spark, sf_dir, threshold))
    s, n = _support(baskets, support, min_share)
    return checkpoint(apriori_mine(baskets, s).frequent()), n


def frequent_itemset_levels(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """Frequent product sets grouped by size, each size with its sorted itemsets."""
    freq, _ = _frequent(spark, sf_dir, **kw)
    return iops.itemsets_by_size(freq)


def ranked_frequent_itemsets(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """Frequent product sets with a dense rank over (size, items)."""
    freq, _ = _frequent(spark, sf_dir, **kw)
    return iops.rank_itemsets(freq).select(
        "rank", itemset_text("itemset").alias("itemset"), "size", "support"
    )


def frequent_products_relative_support(
    spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD, fraction: float = 0.05
) -> DataFrame:
    """Frequent product sets at support exactly ``ceil(fraction * N)``, with share = support / N."""
    baskets = checkpoint(common.daily_baskets(spark, sf_dir, threshold))
    n = baskets.count()
    s = support_from_share(n, fraction)
    freq = apriori_mine(baskets, s).frequent()
    return _text(freq, "size", "support", (F.col("support") / F.lit(max(n, 1))).alias("share"))


def maximal_frequent_itemsets(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """Frequent product sets that no larger frequent set contains."""
    freq, _ = _frequent(spark, sf_dir, **kw)
    return _text(iops.maximal_itemsets(freq), "size", "support")


def closed_frequent_itemsets(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """Frequent product sets whose support drops when any item is added."""
    freq, _ = _frequent(spark, sf_dir, **kw)
    return _text(iops.closed_itemsets(freq), "size", "support")


def association_rules(
    spark: SparkSession, sf_dir: str, min_confidence: float = 0.5, **kw
) -> DataFrame:
    """Rules X -> y with confidence and lift from the frequent product sets."""
    freq, n = _frequent(spark, sf_dir, **kw)
    return iops.association_rules(freq, n, min_confidence)


def labeled_frequent_products(spark: SparkSession, sf_dir: str, **kw) -> DataFrame:
    """Frequent product sets with the catalog label of each item, in itemset order."""
    freq, _ = _frequent(spark, sf_dir, **kw)
    products = read_table(spark, sf_dir, "products").select(
        F.ltrim(F.col("product_id"), F.lit("0")).alias("item"), "label"
    )
    exploded = freq.select("itemset", F.posexplode("itemset").alias("pos", "item"))
    labeled = exploded.join(products, "item", "left").groupBy("itemset").agg(
        F.sort_array(F.collect_list(F.struct("pos", "label"))).alias("_l")
    )
    return freq.join(labeled, "itemset").select(
        itemset_text("itemset").alias("itemset"), "size", "support",
        F.transform("_l", lambda x: x["label"]).alias("labels"),
    )


def frequent_customer_products(
    spark: SparkSession, sf_dir: str, support: int | None = None, min_share: float | None = None
) -> DataFrame:
    """Product sets bought by at least s customers over the whole period (one basket per customer)."""
    pairs = till_src.customer_pairs(common.parsed_lines(spark, sf_dir))
    baskets = checkpoint(build_baskets(pairs))
    s, _ = _support(baskets, support, min_share, CUSTOMER_SHARE)
    return _text(apriori_mine(baskets, s).frequent(), "size", "support")


def frequent_products_by_month(
    spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD, support: int | None = None,
    min_share: float | None = None,
) -> DataFrame:
    """Frequent product sets mined separately within each calendar month of baskets.

    All months are mined in one run.  By default the support is ``min_share``
    of the average month's baskets, at least
    :data:`~basketry.plans.common.MIN_SUPPORT`.
    """
    number = F.replace("month", F.lit("-"), F.lit("")).cast("bigint").alias("number")
    baskets = common.monthly_baskets(spark, sf_dir, threshold).select(number, "basket_id", "items")
    n, months = baskets.agg(F.count(F.lit(1)), F.count_distinct("number")).first()
    s = choose_support(-(-n // max(months, 1)), support, min_share, DEFAULT_SHARE)
    month = F.concat_ws("-", F.substring("number", 1, 4), F.substring("number", 5, 2)).alias("month")
    return mine_groups(baskets, s, "number").select(month, itemset_text("itemset").alias("itemset"), "size", "support")


def support_threshold_search(
    spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD, budget: int = 10000
) -> DataFrame:
    """Smallest support whose frequent itemset count is within ``budget``.

    count(s) never grows with s, so supports are halved from N + 1 until the
    count first exceeds the budget.  The itemsets mined at that support
    carry exact supports, from which count(s') for every larger s' follows:
    the answer is one above the (budget + 1)-th largest support.
    """
    if budget < 1:
        raise ValueError("budget must be >= 1")
    baskets = checkpoint(common.daily_baskets(spark, sf_dir, threshold))
    n = baskets.count()
    schema = "support bigint, n_itemsets bigint, n_itemsets_below bigint"
    high = n + 1
    while True:
        s = max(1, high // 2)
        freq = frequent_itemsets(baskets, s)
        count = freq.count()
        if count > budget:
            ranked = freq.orderBy(F.col("support").desc()).limit(budget + 1).select("support").collect()
            v = ranked[-1]["support"]
            answer = v + 1
            n_at = freq.where(F.col("support") >= answer).count()
            n_below = freq.where(F.col("support") >= v).count()
            return spark.createDataFrame([(answer, n_at, n_below)], schema)
        if s == 1:
            return spark.createDataFrame([(1, count, None)], schema)
        high = s


# --- pairs ------------------------------------------------------------------------

def top_frequent_product_pairs(spark: SparkSession, sf_dir: str, k: int = 100, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """The k product pairs held together by the most qualifying baskets."""
    return iops.top_pairs(common.daily_baskets(spark, sf_dir, threshold), k)


def pair_cooccurrence_counts(spark: SparkSession, sf_dir: str, min_baskets: int = 2, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Baskets holding each pair of products, for pairs held by at least ``min_baskets``."""
    if min_baskets < 1:
        raise ValueError("min_baskets must be >= 1")
    return (
        iops.pair_counts(common.daily_baskets(spark, sf_dir, threshold), min_support=min_baskets)
        .select("item_a", "item_b", F.col("support").alias("n_baskets"))
    )


def frequent_subclass_sets(
    spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD, support: int | None = None,
    min_share: float | None = None,
) -> DataFrame:
    """Frequent sets of product subclasses bought together in day-customer baskets.

    Baskets qualify by their raw line count as in the product job; each
    product is replaced by its catalog subclass (products missing from the
    catalog are left out), so a basket is the set of subclasses it touches.
    A coarser view that still shows buying patterns when single products
    are too sparse to be frequent.  Subclasses are few and most baskets
    touch several, so the default share is high (30%); at 5% every
    combination of the catalog's subclasses would be frequent.
    """
    from basketry.functions.columns import strip_leading_zeros

    pairs = qualify_baskets(common.cleaned_pairs(spark, sf_dir), threshold)
    catalog = read_table(spark, sf_dir, "products").select(
        strip_leading_zeros("product_id").alias("item"), F.col("subclass")
    )
    subclass_pairs = pairs.join(catalog, "item").select("basket_id", F.col("subclass").alias("item"))
    baskets = checkpoint(build_baskets(subclass_pairs))
    s, _ = _support(baskets, support, min_share, SUBCLASS_SHARE)
    return _text(apriori_mine(baskets, s).frequent(), "size", "support")
