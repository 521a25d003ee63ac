"""Shared steps of the jobs: loading the tables, cleaned pairs, baskets and supports."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import key_month
from basketry.operators.baskets import build_baskets, qualifying_baskets
from basketry.operators.mining import check_support
from basketry.session import checkpoint, read_table
from basketry.sources import reviews as review_src
from basketry.sources import till as till_src

DEFAULT_THRESHOLD = 4
# Smallest default support, in baskets.  A share of a small table would make
# any chance co-occurrence "frequent" and push the chunk thresholds of the
# partitioned method down to 1, where every subset of a basket is a candidate.
MIN_SUPPORT = 20


def support_from_share(n_baskets: int, share) -> int:
    """Absolute support ``ceil(share * N)``, computed exactly on decimals (at least 1).

    ``share`` is read through its decimal text, so ``0.07`` of 100 baskets is 7.
    """
    frac = Fraction(str(share))
    if not (0 < frac <= 1):
        raise ValueError("share must be in (0, 1]")
    return max(1, math.ceil(frac * n_baskets))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it arrives in fewer splits than cores.

    Large inputs arrive in many splits and pass through unchanged; a table
    stored as one row group would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def choose_support(n_baskets: int, support, min_share, usual_share, floor: int = MIN_SUPPORT) -> int:
    """The absolute support of a run over ``n_baskets`` baskets.

    ``support`` is taken as given, else an explicit ``min_share`` gives exactly
    ``ceil(min_share * N)``.  With neither, the job's ``usual_share`` applies,
    but never fewer than ``floor`` baskets.
    """
    if support is not None:
        check_support(support)
        return int(support)
    if min_share is not None:
        return support_from_share(n_baskets, min_share)
    return max(int(floor), support_from_share(n_baskets, usual_share))


def till_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "till_lines"))


def reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_table(spark, sf_dir, "reviews"))


def parsed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Usable till lines with date, customer and product fields."""
    return till_src.read_till_lines(till_lines(spark, sf_dir))


def cleaned_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(line_id, basket_id, item) day-customer pairs, one per usable line."""
    return till_src.daily_pairs(parsed_lines(spark, sf_dir))


def daily_baskets(spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Qualifying day-customer baskets (more than ``threshold`` raw lines)."""
    return qualifying_baskets(cleaned_pairs(spark, sf_dir), threshold)


def monthly_baskets(spark: SparkSession, sf_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Qualifying day-customer baskets with their ``month``; those without a valid date are left out.

    The baskets are stored first: otherwise Spark would move the test of the month before the grouping and
    work out the month of every till line instead of every basket.
    """
    baskets = checkpoint(daily_baskets(spark, sf_dir, threshold))
    return baskets.withColumn("month", key_month("basket_id")).where(F.col("month").isNotNull())


def review_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return review_src.read_review_pairs(reviews(spark, sf_dir))


def user_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One basket per user: the distinct businesses the user reviewed."""
    return build_baskets(review_src.orient_pairs(review_pairs(spark, sf_dir), "user_id", "business_id"))


def business_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One basket per business: the distinct users who reviewed it."""
    return build_baskets(review_src.orient_pairs(review_pairs(spark, sf_dir), "business_id", "user_id"))


def kind_baskets(spark: SparkSession, sf_dir: str) -> dict:
    """The three basket kinds the statistics jobs describe."""
    return {
        "user": user_baskets(spark, sf_dir),
        "business": business_baskets(spark, sf_dir),
        "daily": daily_baskets(spark, sf_dir),
    }


def with_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.withColumn("kind", F.lit(kind))
