"""How many recommendations came true: learned before a cutoff, compared with what was reviewed after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.baskets import build_baskets
from basketry.operators.itemsets import rank_itemsets
from basketry.plans import common
from basketry.plans.reviews import recommend_by_rules
from basketry.session import checkpoint
from basketry.sources import reviews as review_src

BACKTEST_SHARE = 0.005


def recommend_popular(baskets: DataFrame, top_n: int) -> DataFrame:
    """The ``top_n`` most popular businesses outside each basket: user_id, business_id, rank.

    Businesses are numbered by popularity (baskets that hold them, then id).  A basket's first free
    numbers are its recommendations, so no basket meets a business that it isn't recommended.
    """
    held = baskets.select("basket_id", F.explode("items").alias("business_id"))
    counts = held.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    places = rank_itemsets(counts.select(F.array("business_id").alias("itemset"), (-F.col("n")).alias("size")))
    places = checkpoint(places.select(F.col("itemset")[0].alias("business_id"), F.col("rank").alias("place")))
    taken = held.join(places, "business_id").groupBy("basket_id").agg(F.collect_list("place").alias("taken"))
    reach = F.least(F.size("taken") + top_n, F.lit(places.count())).cast("bigint")
    free = F.slice(F.array_except(F.sequence(F.lit(1).cast("bigint"), reach), "taken"), 1, top_n)
    found = taken.select("basket_id", F.posexplode(free).alias("at", "place")).join(places, "place")
    return found.select(F.col("basket_id").alias("user_id"), "business_id", (F.col("at") + 1).cast("bigint").alias("rank"))


def backtest(training: DataFrame, later: DataFrame, support: int | None, min_confidence: float, top_n: int) -> DataFrame:
    """Hits of both methods at each rank; both frames hold (user_id, business_id) pairs.

    Only users of ``training`` with a new pair in ``later`` are counted.
    """
    training = checkpoint(training.distinct())
    new = checkpoint(later.distinct().join(training, ["user_id", "business_id"], "left_anti").join(training.select("user_id").distinct(), "user_id", "left_semi"))
    baskets = checkpoint(build_baskets(review_src.orient_pairs(training, "user_id", "business_id")))
    s = common.choose_support(baskets.count(), support, None, BACKTEST_SHARE)
    recommended = recommend_by_rules(baskets, s, min_confidence, top_n).select(F.lit("rules").alias("method"), "user_id", "business_id", "rank").union(
        recommend_popular(baskets, top_n).select(F.lit("popular"), "user_id", "business_id", "rank")
    )
    tested = recommended.join(new.select("user_id").distinct(), "user_id", "left_semi")
    tested = tested.join(new.withColumn("hit", F.lit(1)), ["user_id", "business_id"], "left")
    counts = tested.groupBy("method", "rank").agg(F.count(F.lit(1)).alias("n_users"), F.count("hit").alias("n_hits"))
    rows = [(method, rank) for method in ("rules", "popular") for rank in range(1, top_n + 1)]
    every = training.sparkSession.createDataFrame(rows, "method string, rank bigint")
    return every.join(counts, ["method", "rank"], "left").select(
        "method", "rank", F.coalesce("n_users", F.lit(0)).alias("n_users"), F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
        F.try_divide("n_hits", "n_users").alias("precision"),
    )


def rule_recommendation_backtest(
    spark: SparkSession, sf_dir: str, cutoff: str = "2026-07-01 00:00:00", support: int | None = None,
    min_confidence: float = 0.3, top_n: int = 5,
) -> DataFrame:
    """Learn recommendations from the reviews before ``cutoff`` and count those that came true later.

    One row per method (``rules`` from frequent business sets, ``popular`` for comparison) and rank:
    n_users with a recommendation there, n_hits among them, and precision.  Reviews without a time are left out.
    """
    reviews = common.reviews(spark, sf_dir)
    earlier = F.col("review_ts") < F.lit(cutoff).cast("timestamp_ntz")
    pairs = [review_src.read_review_pairs(reviews.where(side)).select("user_id", "business_id") for side in (earlier, ~earlier)]
    return backtest(*pairs, support, min_confidence, top_n)
