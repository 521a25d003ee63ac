"""The itemset report: candidates then frequent itemsets, one line per size.

Layout of the text::

    Candidates:
    <line of size-1 candidates>
    <blank>
    <line of size-2 candidates>
    <blank>
    Frequent Itemsets:
    <line of size-1 frequent itemsets>
    <blank>
    <line of size-2 frequent itemsets>

Every candidate line is followed by a blank line; frequent lines are
separated by blank lines with no newline after the last.  When nothing is
frequent the text ends with ``Frequent Itemsets:`` and a newline.  Itemsets
on a line are ordered item by item and joined by ``,``; an itemset prints as
``('a', 'b')`` and a singleton as ``('a')``.

The report is returned as rows ``(line_no, line)``, one per line of the text
split at every newline.  Lines are built per size in two aggregation steps
(see :func:`basketry.operators.itemsets.itemsets_by_size`); only the list of
sizes, bounded by the largest basket, reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import format_itemset, itemset_text
from basketry.session import checkpoint, write_text_files


def _size_lines(itemsets: DataFrame) -> DataFrame:
    first = itemsets.groupBy("size", F.col("itemset")[0].alias("head")).agg(
        F.sort_array(F.collect_list("itemset")).alias("sets")
    ).select("size", "head", F.array_join(F.transform("sets", lambda s: format_itemset(s)), ",").alias("text"))
    return first.groupBy("size").agg(F.sort_array(F.collect_list(F.struct("head", "text"))).alias("parts")).select(
        F.col("size").cast("bigint").alias("size"),
        F.array_join(F.transform("parts", lambda p: p["text"]), ",").alias("line"),
    )


def report_lines(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Report rows ``(line_no, line)`` from candidate and frequent ``itemset`` arrays."""
    spark = candidates.sparkSession
    cand_sizes = sorted(r[0] for r in candidates.select("size").distinct().collect())
    freq_sizes = sorted(r[0] for r in frequent.select("size").distinct().collect())

    layout = [(1, "fixed", None, "Candidates:")]
    line_no = 2
    for size in cand_sizes:
        layout.append((line_no, "candidate", int(size), None))
        layout.append((line_no + 1, "fixed", None, ""))
        line_no += 2
    layout.append((line_no, "fixed", None, "Frequent Itemsets:"))
    line_no += 1
    if not freq_sizes:
        layout.append((line_no, "fixed", None, ""))
    for i, size in enumerate(freq_sizes):
        layout.append((line_no, "frequent", int(size), None))
        line_no += 1
        if i < len(freq_sizes) - 1:
            layout.append((line_no, "fixed", None, ""))
            line_no += 1
    plan = spark.createDataFrame(layout, "line_no bigint, section string, size bigint, text string")

    lines = _size_lines(candidates.select("itemset", "size")).withColumn("section", F.lit("candidate")).unionByName(
        _size_lines(frequent.select("itemset", "size")).withColumn("section", F.lit("frequent"))
    )
    return (
        plan.join(lines, ["section", "size"], "left")
        .select("line_no", F.coalesce("text", "line").alias("line"))
    )


def write_report_file(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Write the report as one text file at ``path``, replacing an earlier file there."""
    number = F.lit(0).alias("report")
    write_report_files(candidates.select(number, "size", "itemset"), frequent.select(number, "size", "itemset"), {0: path})


def write_report_files(candidates: DataFrame, frequent: DataFrame, paths: dict[int, str]) -> None:
    """Write many reports, each as one text file: ``paths`` gives the file of each number in the ``report`` column.

    The itemsets of all reports are sorted and written in parallel, by ranges of their order.  One row is written
    per itemset, led by the text between it and the one before, so no line is ever held whole.  Spark ends each
    row with a separator; the closing bracket that ends every itemset serves as that, which leaves nothing after
    the last one.
    """
    rows = candidates.select("report", F.lit(0).alias("section"), "size", "itemset").unionByName(
        frequent.select("report", F.lit(1).alias("section"), "size", "itemset")
    )
    firsts = checkpoint(rows.groupBy("report", "section", "size").agg(F.min("itemset").alias("itemset")))
    smallest = firsts.groupBy("report", "section").agg(F.min("size").alias("smallest"))
    opening = F.when(F.col("size") > F.col("smallest"), F.lit("\n\n")).when(
        F.col("section") == 0, F.lit("Candidates:\n")).otherwise(F.lit("\n\nFrequent Itemsets:\n"))
    leads = firsts.join(smallest, ["report", "section"]).select("report", "section", "size", "itemset", opening.alias("lead"))
    order = ["report", "section", "size", "itemset"]
    text = F.concat(F.coalesce("lead", F.lit(",")), F.regexp_replace(format_itemset("itemset"), r"\)$", "")).alias("text")
    ordered = rows.join(F.broadcast(leads), order, "left").repartitionByRange(*order).sortWithinPartitions(*order)
    # Without frequent sets the text ends with their heading.
    sections = {(r["report"], r["section"]) for r in smallest.collect()}
    endings = {
        n: ("\n\n" if (n, 0) in sections else "Candidates:\n") + "Frequent Itemsets:\n" for n in paths if (n, 1) not in sections
    }
    write_text_files(candidates.sparkSession, ordered.select("report", text), "report", paths, ")", endings)


def read_frequent_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """The itemsets after ``Frequent Itemsets:`` in a text report: ``itemset`` (array as written).

    A closing quote and bracket end each itemset, so Spark reads one row for each, however long the lines are.
    Items must not hold single quotes, which the layout can't tell from its own.
    """
    entries = spark.read.text(path, lineSep="')").select(
        "value", F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    heading = entries.where(F.col("value").rlike(r"\A(Candidates:)?\n+Frequent Itemsets:(\n|\z)")).agg(F.min("place").alias("start"))
    listed = entries.join(F.broadcast(heading), F.col("place") >= F.col("start")).where(F.col("value").contains("('"))
    return listed.select(F.split(F.regexp_replace("value", r"\A[^']*\('", ""), "', '").alias("itemset"))


def compare_reports(spark: SparkSession, first: str, second: str) -> DataFrame:
    """Frequent itemsets that only one of two text reports has: itemset, size, only_in (``first`` or ``second``)."""
    both = read_frequent_itemsets(spark, first).withColumn("file", F.lit("first")).unionAll(
        read_frequent_itemsets(spark, second).withColumn("file", F.lit("second")))
    held = both.groupBy(F.array_sort("itemset").alias("itemset")).agg(F.min("file").alias("only_in"), F.max("file").alias("last"))
    return held.where(F.col("only_in") == F.col("last")).select(
        itemset_text("itemset").alias("itemset"), F.size("itemset").cast("bigint").alias("size"), "only_in")


def write_itemset_table(candidates: DataFrame, frequent: DataFrame, path: str) -> None:
    """Write candidates and frequent itemsets as one table partitioned by section and size, in place of an earlier one.

    Both frames carry ``itemset`` (text), ``size`` and ``support``.
    """
    table = candidates.select("itemset", "size", "support").withColumn("section", F.lit("candidate")).unionByName(
        frequent.select("itemset", "size", "support").withColumn("section", F.lit("frequent"))
    )
    table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("section", "size").parquet(path)


def read_itemset_table(spark, path: str) -> DataFrame:
    """Read a table written by :func:`write_itemset_table` with its exact column types."""
    return spark.read.schema("itemset string, support bigint, section string, size bigint").parquet(path).select(
        "section", "size", "itemset", "support"
    )
