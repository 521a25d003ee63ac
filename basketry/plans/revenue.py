"""Product sets that earn the most money when bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import itemset_text
from basketry.operators.revenue import mine_revenue
from basketry.plans import common
from basketry.session import checkpoint
from basketry.sources import till as till_src


def latest_loads(till_lines: DataFrame) -> DataFrame:
    """The rows of each export file's latest load: a file that was loaded again replaces its earlier rows."""
    latest = till_lines.groupBy("src_file").agg(F.max("loaded_ts").alias("loaded_ts"))
    return till_lines.join(latest, ["src_file", "loaded_ts"], "left_semi")


def high_revenue_product_sets(
    spark: SparkSession, sf_dir: str, min_revenue_share: float = 0.01, min_basket_share: float = 0.005,
    row_budget: int | None = None,
) -> DataFrame:
    """Product sets in day-customer baskets that earn at least a share of all money.

    A set earns the amounts of its products' lines in every basket that holds them all.  It also needs a share
    of all baskets, and at least 20.  Lines without a whole amount of one to nine digits don't count.
    Columns: itemset, size, support, revenue.
    """
    lines = till_src.with_parsed_fields(
        latest_loads(common.till_lines(spark, sf_dir)).select("line_id", "line"), others={"amount": till_src.AMOUNT_FIELD}
    ).where(F.col("drop_reason").isNull() & F.col("amount").rlike(r"\A[0-9]{1,9}\z"))
    pairs = till_src.daily_pairs(lines, F.col("amount").cast("bigint").alias("amount"))
    amounts = checkpoint(pairs.groupBy("basket_id", "item").agg(F.sum("amount").alias("amount")))
    n, total = amounts.groupBy("basket_id").agg(F.sum("amount").alias("a")).agg(F.count("*"), F.sum("a")).first()
    support = max(common.MIN_SUPPORT, common.support_from_share(n, min_basket_share))
    found = mine_revenue(amounts, support, common.support_from_share(total or 0, min_revenue_share), row_budget)
    return found.select(itemset_text("itemset").alias("itemset"), "size", "support", "revenue")
