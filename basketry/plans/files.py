"""Whole mining jobs on a caller's own text file, with the report at a path the caller gives.

A file may come with any header: its first line is the header, and every line
equal to it is dropped, since files are often joined from several exports.  A
rerun replaces the report.

``chunks`` splits the baskets as in the other jobs.  It changes the reported
candidates only, and defaults to one chunk: the support of a small file, shared
out over several, would make nearly every subset of a basket a candidate.

``mine_pair_files`` and ``mine_retail_files`` take many files.  Each is still mined alone, but all are read, mined
and reported in the same few Spark jobs, so a thousand small files don't take a thousand times as long as one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import itemset_text
from basketry.operators.baskets import build_baskets, qualifying_baskets
from basketry.operators.mining import check_support, mine_groups, son_mine
from basketry.plans.common import DEFAULT_THRESHOLD, MIN_SUPPORT
from basketry.plans.report import write_report_file, write_report_files
from basketry.session import checkpoint
from basketry.sources import reviews as review_src
from basketry.sources import till as till_src


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The lines of all files (``file``: the place in ``paths``; ``value``) without their headers and carriage returns at line ends."""
    # Spark lists local files as file:///x, but names them file:/x in their rows.
    names = spark.createDataFrame(
        [(re.sub("^file:/+", "file:/", name), i) for i, path in enumerate(paths) for name in spark.read.text(path).inputFiles()],
        "name string, file bigint")
    lines = spark.read.text(paths, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("name"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line_id"),
    ).join(F.broadcast(names), "name").select("file", "line_id", "start", till_src.record_text("value").alias("value"))
    headers = lines.where(F.col("start") == 0).groupBy("file").agg(F.min_by("value", "line_id").alias("header"))
    return lines.join(F.broadcast(headers), "file").where(F.col("value") != F.col("header")).select("file", "line_id", "value")


def _pair_baskets(spark: SparkSession, reports: list[tuple[str, int]]) -> DataFrame:
    """The baskets of each report, given as path and case: report (its place in the list), basket_id, items, n_items."""
    if any(case not in (1, 2) for _, case in reports):
        raise ValueError("case must be 1 or 2")
    paths = sorted({path for path, _ in reports})
    wanted = spark.createDataFrame([(i, paths.index(p), case) for i, (p, case) in enumerate(reports)], "report bigint, file bigint, case int")
    pairs = review_src.pairs_of_lines(_lines(spark, paths), "", ("first", "second"), keep=("file",))
    basket, item = (F.when(F.col("case") == 1, F.col(a)).otherwise(F.col(b)) for a, b in (("first", "second"), ("second", "first")))
    return build_baskets(
        pairs.join(F.broadcast(wanted), "file").select("report", basket.alias("basket_id"), item.alias("item")), ["report", "basket_id"])


def _retail_baskets(spark: SparkSession, paths: list[str], threshold: int) -> DataFrame:
    """The qualifying day-customer baskets of each file: report (the file's place in the list), basket_id, items, n_items."""
    usable = till_src.with_parsed_fields(_lines(spark, paths), "value").where(F.col("drop_reason").isNull())
    return qualifying_baskets(till_src.daily_pairs(usable, F.col("file").alias("report")), threshold, ["report", "basket_id"])


def _mine(baskets: DataFrame, support: int, chunks: int, output: str) -> DataFrame:
    baskets = checkpoint(baskets)
    result = son_mine(baskets, support, chunks)
    write_report_file(result.candidates(), result.frequent(), output)
    return result.frequent().select(
        itemset_text("itemset").alias("itemset"), "size", "support",
        F.lit(result.total_baskets).cast("bigint").alias("n_baskets"),
    )


def _mine_each(baskets: DataFrame, support: int, outputs: list[str]) -> DataFrame:
    """Mine the baskets of each report alone and write it: report, itemset, size, support, n_baskets."""
    baskets = checkpoint(baskets)
    found = mine_groups(baskets, support, "report")
    write_report_files(found, found, dict(enumerate(outputs)))
    totals = baskets.groupBy("report").agg(F.count(F.lit(1)).alias("n_baskets"))
    return found.join(F.broadcast(totals), "report").select(
        "report", itemset_text("itemset").alias("itemset"), "size", "support", "n_baskets")


def mine_pair_file(
    spark: SparkSession, path: str, output: str, case: int, support: int = MIN_SUPPORT, chunks: int = 1
) -> DataFrame:
    """Frequent itemsets of a two-column pair file.

    Case 1 makes one basket of second fields per first field, case 2 the other
    way round.  Returns itemset, size, support and the number of all baskets.
    """
    check_support(support)
    return _mine(_pair_baskets(spark, [(path, case)]), support, chunks, output)


def mine_pair_files(spark: SparkSession, reports: dict[tuple[str, int], str], support: int = MIN_SUPPORT) -> DataFrame:
    """Frequent itemsets of many pair files, each mined alone; ``reports`` gives the output of each path and case.

    Returns path, case_number and the columns of :func:`mine_pair_file`.
    """
    check_support(support)
    found = _mine_each(_pair_baskets(spark, list(reports)), support, list(reports.values()))
    names = spark.createDataFrame([(i, p, c) for i, (p, c) in enumerate(reports)], "report bigint, path string, case_number bigint")
    return found.join(F.broadcast(names), "report").select("path", "case_number", "itemset", "size", "support", "n_baskets")


def mine_retail_file(
    spark: SparkSession, path: str, output: str, threshold: int = DEFAULT_THRESHOLD, support: int = MIN_SUPPORT,
    chunks: int = 1,
) -> DataFrame:
    """Frequent product sets of the day-customer baskets in a raw retail file.

    Fields are read by position as in till exports; baskets need more than
    ``threshold`` lines.  Returns itemset, size, support and the number of
    qualifying baskets.
    """
    check_support(support)
    return _mine(_retail_baskets(spark, [path], threshold), support, chunks, output)


def mine_retail_files(
    spark: SparkSession, reports: dict[str, str], threshold: int = DEFAULT_THRESHOLD, support: int = MIN_SUPPORT
) -> DataFrame:
    """Frequent product sets of many raw retail files, each mined alone; ``reports`` gives the output of each path.

    Returns path and the columns of :func:`mine_retail_file`.
    """
    check_support(support)
    found = _mine_each(_retail_baskets(spark, list(reports), threshold), support, list(reports.values()))
    names = spark.createDataFrame(list(enumerate(reports)), "report bigint, path string")
    return found.join(F.broadcast(names), "report").select("path", "itemset", "size", "support", "n_baskets")
