"""Statistics, estimates and audits around the basket jobs.

These jobs help choose thresholds before mining (sizes, item counts,
quantiles, pre-mining estimates) and find data problems (unknown products,
repeated file loads, customer-days split across date spellings).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import calendar_day, chunk_of, day_customer_key, itemset_text, strip_leading_zeros
from basketry.operators import baskets as bops
from basketry.operators.mining import MiningBudgetExceeded, chunk_sizes, mine_chunked, scaled_thresholds
from basketry.plans import common
from basketry.plans.common import DEFAULT_THRESHOLD, choose_support, support_from_share
from basketry.session import checkpoint, read_table

# Default budget of item-pair occurrences a mining run may generate per chunk.
PAIR_ROW_BUDGET_CONF = "spark.basketry.mining.maxPairRows"
DEFAULT_PAIR_ROW_BUDGET = 10_000_000_000


def _union(frames) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def item_basket_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per basket kind and item: the baskets holding it and their share of the kind's baskets."""
    return _union(
        [
            bops.item_basket_counts(b).withColumn("kind", F.lit(kind)).select(
                "kind", "item", F.col("n_baskets").cast("bigint"), "share"
            )
            for kind, b in common.kind_baskets(spark, sf_dir).items()
        ]
    )


def basket_size_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per basket kind and size: baskets of that size and the item pairs they hold."""
    return _union(
        [
            bops.basket_size_distribution(b).withColumn("kind", F.lit(kind)).select(
                "kind", "n_items", "n_baskets", "n_pairs"
            )
            for kind, b in common.kind_baskets(spark, sf_dir).items()
        ]
    )


def approx_basket_size_quantiles(
    spark: SparkSession, sf_dir: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate basket-size quantiles per kind (rank error 1/accuracy) and the exact largest size."""
    qs = [float(q) for q in quantiles]
    frames = []
    for kind, b in common.kind_baskets(spark, sf_dir).items():
        agg = b.agg(
            F.percentile_approx("n_items", qs, accuracy).alias("sizes"),
            F.max("n_items").cast("bigint").alias("max_size"),
        )
        frames.append(
            agg.select(
                F.lit(kind).alias("kind"),
                F.posexplode("sizes").alias("pos", "size_q"),
                "max_size",
            ).select(
                "kind",
                F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("pos") + 1).alias("q"),
                F.col("size_q").cast("bigint").alias("size_q"),
                "max_size",
            )
        )
    return _union(frames)


def dated_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = common.parsed_lines(spark, sf_dir)
    return lines.select(
        "line_id",
        day_customer_key("txn_date", "customer_id").alias("basket_id"),
        strip_leading_zeros("product_id").alias("item"),
        strip_leading_zeros("customer_id").alias("customer_id"),
        calendar_day("txn_date").alias("txn_day"),
    )


def approx_daily_basket_count(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct day-customer keys per business day (invalid dates ignored)."""
    return (
        dated_pairs(spark, sf_dir)
        .where(F.col("txn_day").isNotNull())
        .groupBy("txn_day")
        .agg(F.approx_count_distinct("basket_id", rsd).cast("double").alias("approx_baskets"))
    )


def split_day_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customer-days written with several date spellings, hence split over several basket keys."""
    return (
        dated_pairs(spark, sf_dir)
        .where(F.col("txn_day").isNotNull())
        .groupBy("customer_id", "txn_day")
        .agg(F.count_distinct("basket_id").alias("n_keys"), F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_keys") > 1)
        .select("customer_id", "txn_day", F.col("n_keys").cast("bigint"), F.col("n_rows").cast("bigint"))
    )


def heavy_hitter_products(spark: SparkSession, sf_dir: str, phi: float = 0.01) -> DataFrame:
    """Products on at least ``phi`` of all cleaned pairs.

    Counts are exact: a hash aggregation with map-side combining keeps one
    small counter per item and task and spills when needed, so memory stays
    bounded whatever the data size, and the estimate error is zero.
    """
    counts = checkpoint(common.cleaned_pairs(spark, sf_dir).groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(phi) * F.lit(total)).select(
        "item", F.col("n").cast("double").alias("est_rows"), (F.col("n") / F.lit(max(total, 1))).alias("share")
    )


def unknown_product_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned pair items matching no catalog product (leading zeros removed), with counts."""
    products = read_table(spark, sf_dir, "products").select(strip_leading_zeros("product_id").alias("item"))
    return (
        common.cleaned_pairs(spark, sf_dir)
        .join(products, "item", "left_anti")
        .groupBy("item")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.count_distinct("basket_id").cast("bigint").alias("n_baskets"))
    )


def repeated_till_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export files loaded more than once, with load counts, rows and first/last load time."""
    return (
        common.till_lines(spark, sf_dir)
        .groupBy("src_file")
        .agg(
            F.count_distinct("loaded_ts").cast("bigint").alias("n_loads"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.min("loaded_ts").alias("first_loaded_ts"),
            F.max("loaded_ts").alias("last_loaded_ts"),
        )
        .where(F.col("n_loads") > 1)
    )


def mining_size_estimate(
    spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD, support: int | None = None,
    min_share: float | None = None, chunks: int = 5, pair_row_budget: int | None = None,
) -> DataFrame:
    """Per chunk: threshold, items that can survive it and the item-pair rows they would form.

    Raises :class:`MiningBudgetExceeded` when a chunk's pair rows exceed the
    budget (``spark.basketry.mining.maxPairRows`` unless given), so a run
    that would explode stops before it starts; nothing is truncated.
    """
    baskets = checkpoint(common.daily_baskets(spark, sf_dir, threshold))
    n = baskets.count()
    s = choose_support(n, support, min_share, 0.01)
    sizes = chunk_sizes(baskets, chunks)
    thr = scaled_thresholds(sizes, s)
    table = spark.createDataFrame(
        [(c, sizes[c], thr[c]) for c in sorted(sizes)], "chunk bigint, n_baskets bigint, threshold bigint"
    )
    exploded = baskets.select("basket_id", chunk_of("basket_id", chunks).alias("chunk"), F.explode("items").alias("item"))
    exploded = checkpoint(exploded)
    survivors = (
        exploded.groupBy("chunk", "item").agg(F.count(F.lit(1)).alias("n"))
        .join(F.broadcast(table.select("chunk", "threshold")), "chunk")
        .where(F.col("n") >= F.col("threshold"))
        .select("chunk", "item")
    )
    survivors = checkpoint(survivors)
    n_items = survivors.groupBy("chunk").agg(F.count(F.lit(1)).alias("n_items"))
    per_basket = exploded.join(survivors, ["chunk", "item"], "left_semi").groupBy("chunk", "basket_id").agg(
        F.count(F.lit(1)).alias("m")
    )
    pair_rows = per_basket.groupBy("chunk").agg(F.sum(F.col("m") * (F.col("m") - 1) / 2).cast("bigint").alias("n_pair_rows"))
    out = checkpoint(
        table.join(n_items, "chunk", "left").join(pair_rows, "chunk", "left").select(
            "chunk", "n_baskets", "threshold",
            F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
            F.coalesce("n_pair_rows", F.lit(0)).cast("bigint").alias("n_pair_rows"),
        )
    )
    budget = pair_row_budget if pair_row_budget is not None else int(
        spark.conf.get(PAIR_ROW_BUDGET_CONF, str(DEFAULT_PAIR_ROW_BUDGET))
    )
    worst = out.agg(F.max("n_pair_rows")).first()[0] or 0
    if worst > budget:
        raise MiningBudgetExceeded(
            f"a chunk would form {worst} item-pair rows, over the budget of {budget}; raise the support"
        )
    return out


def sampled_frequent_products(
    spark: SparkSession, sf_dir: str, fraction: float = 0.01, threshold: int = DEFAULT_THRESHOLD,
    seed: int = 17, failure_probability: float = 1e-6,
) -> DataFrame:
    """Frequent product sets estimated from a seeded sample of baskets.

    Baskets are kept by a hash of their key and the seed (Bernoulli sampling
    that repeats exactly for the same seed).  The sample rate is chosen so
    that, by a Chernoff bound with a union bound over the itemsets that can
    reach the lowered threshold, every estimated share is within ``0.2 f``
    of the true share with probability ``1 - failure_probability``; when the
    whole table is smaller than the needed sample, all baskets are used and
    the answer is exact.  Itemsets are mined on the sample at share
    ``f`` (the midpoint of the allowed band) and reported with the sample share.
    """
    if not (0 < fraction <= 1):
        raise ValueError("fraction must be in (0, 1]")
    baskets = checkpoint(common.daily_baskets(spark, sf_dir, threshold))
    n = baskets.count()
    eps = 0.2 * fraction
    # Hoeffding: P(|share_hat - share| > eps) <= 2 exp(-2 m eps^2), with a union
    # bound over up to a million itemsets near the threshold.
    m_needed = math.ceil(math.log(2 * 1_000_000 / failure_probability) / (2 * eps * eps))
    rate = min(1.0, m_needed / max(n, 1))
    if rate < 1.0:
        bucket = F.abs(F.xxhash64(F.col("basket_id"), F.lit(seed))) % F.lit(1_000_000)
        sample = checkpoint(baskets.where(bucket < F.lit(int(rate * 1_000_000))))
    else:
        sample = baskets
    m = sample.count()
    if m == 0:
        return spark.createDataFrame([], "itemset string, size bigint, est_share double")
    s = max(1, math.ceil(fraction * m))
    result = mine_chunked(sample.withColumn("chunk", F.lit(0).cast("bigint")), {0: s}, s)
    return result.frequent().select(
        itemset_text("itemset").alias("itemset"), "size", (F.col("support") / F.lit(m)).alias("est_share")
    )
