"""User/business interaction pairs: validation, quarantine and CSV ingestion.

Values are kept exactly as written: ids are compared with case, spaces and
leading zeros intact, and never converted to numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = ("user_id", "business_id")


def header_equal(columns, header) -> Column:
    """True for rows whose values equal the header names, null-safely."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(h)) for c, h in zip(columns, header)])


def drop_header_rows(df: DataFrame, header=HEADER, columns=None) -> DataFrame:
    """Remove every row equal to the header, wherever it occurs."""
    columns = list(columns or header)
    return df.where(~header_equal(columns, header))


def _valid() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("business_id").isNotNull()
        & ~header_equal(HEADER, HEADER)
    )


def valid_review_rows(reviews: DataFrame) -> DataFrame:
    """Rows of valid pairs with all their columns (header-equal and incomplete rows dropped)."""
    return reviews.where(_valid())


def read_review_pairs(reviews: DataFrame, keep_times: bool = False) -> DataFrame:
    """Valid (user_id, business_id) pairs; header rows and incomplete rows dropped, repeats kept."""
    cols = ["user_id", "business_id"] + (["review_ts", "ingested_ts"] if keep_times else [])
    return reviews.where(_valid()).select(*cols)


def review_drop_reason() -> Column:
    """``header`` for header-equal rows, ``missing_field`` for a null id, else null."""
    return F.when(header_equal(HEADER, HEADER), F.lit("header")).when(
        F.col("user_id").isNull() | F.col("business_id").isNull(), F.lit("missing_field")
    )


def quarantine_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows the pair jobs drop, with the reason; all input columns kept."""
    return (
        reviews.select("user_id", "business_id", "review_ts", "ingested_ts")
        .withColumn("reason", review_drop_reason())
        .where(F.col("reason").isNotNull())
    )


def orient_pairs(pairs: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Key baskets by ``basket_col`` with items from ``item_col``."""
    return pairs.select(F.col(basket_col).alias("basket_id"), F.col(item_col).alias("item"))


def pairs_of_lines(lines: DataFrame, header_line: str, columns=HEADER, keep: tuple[str, ...] = ()) -> DataFrame:
    """The first two fields of each text line (column ``value``), exactly as written, after the ``keep`` columns.

    Lines are cut at every comma: quotes, spaces and empty fields are kept and
    later fields ignored.  A carriage return that ends a line is no part of it.
    Lines equal to ``header_line`` and lines without a comma are dropped.
    """
    text = F.regexp_replace("value", "\r$", "")
    fields = F.split("line", ",")
    return (
        lines.select(*keep, text.alias("line"))
        .where((F.col("line") != F.lit(header_line)) & F.contains("line", F.lit(",")))
        .select(*keep, *[fields[i].alias(c) for i, c in enumerate(columns)])
    )


def read_pair_csv_folder(spark, path: str, header=HEADER) -> DataFrame:
    """Read a folder of two-column pair files as strings, values exactly as written.

    Every line equal to the header is dropped, not only the first of each file.
    """
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return pairs_of_lines(lines, ",".join(header), header)
