"""What customers buy first and what they buy on later days: frequent sequences of item sets."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.common import support_from_share
from basketry.plans.stats import dated_pairs
from basketry.session import checkpoint

UNLIMITED = 2**31 - 1


def purchase_histories(pairs: DataFrame) -> DataFrame:
    """One row per customer: ``sequence``, the set of items of each day, in day order.

    ``pairs`` holds customer_id, txn_day and item.  Repeats are dropped first, so even an
    account that many people share holds an item only once a day.
    """
    days = pairs.distinct().groupBy("customer_id", "txn_day").agg(F.collect_list("item").alias("items"))
    histories = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("txn_day", "items"))).alias("days"))
    return histories.select("customer_id", F.transform("days", lambda d: d["items"]).alias("sequence"))


def frequent_sequences(histories: DataFrame, min_share) -> DataFrame:
    """Sequences of any length held by at least the share ``min_share`` of all histories, exact at the boundary.

    A history holds a sequence if different days, in the same order, contain its item sets.  Spark's
    PrefixSpan grows the sequences; only frequent ones and their counts reach the driver.
    Columns: sequence (each item set sorted), support.
    """
    histories = checkpoint(histories)
    n = histories.count()
    if n == 0:
        return histories.select("sequence", F.lit(0).cast("bigint").alias("support"))
    # Half a history below the support: the product with n then rounds up to it.
    share = (support_from_share(n, min_share) - 0.5) / n
    found = PrefixSpan(minSupport=share, maxPatternLength=UNLIMITED).findFrequentSequentialPatterns(histories)
    return found.select(F.transform("sequence", lambda items: F.array_sort(items)).alias("sequence"), F.col("freq").alias("support"))


def frequent_purchase_sequences(spark: SparkSession, sf_dir: str, min_share: float = 0.2) -> DataFrame:
    """Sequences of product sets that at least ``min_share`` of all customers bought on successive days.

    Different spellings of a day are one day; lines without a valid date are left out.
    Columns: sequence (items joined by ``,`` and item sets by ``>``), n_steps, n_items, support.
    """
    pairs = dated_pairs(spark, sf_dir).where("txn_day IS NOT NULL").select("customer_id", "txn_day", "item")
    found = frequent_sequences(purchase_histories(pairs), min_share)
    return found.select(
        F.array_join(F.transform("sequence", lambda s: F.array_join(s, ",")), ">").alias("sequence"),
        F.size("sequence").cast("bigint").alias("n_steps"),
        F.size(F.flatten("sequence")).cast("bigint").alias("n_items"), "support",
    )
