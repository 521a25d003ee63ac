"""Raw till export lines: parsing, quarantine and cleaned (basket key, product) pairs.

A till line is one CSV record (comma separated, fields optionally in double
quotes, a quoted field may hold commas and doubled quotes).  Only fields 0
(transaction date), 1 (customer id) and 5 (product id) matter to the basket
jobs.  Lines are parsed with Spark's CSV expression ``from_csv`` against a
fixed all-string schema: no type inference, so ids keep their zeros.

``from_csv`` returns null both for an empty field and for a missing one, so a
sentinel field is appended to every line: if it lands at a position below 6,
the line had fewer than six fields.  Empty fields become ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import (
    day_customer_key,
    has_three_date_parts,
    strip_leading_zeros,
)

# Position of each field the basket jobs read in a till line.
DATE_FIELD = 0
CUSTOMER_FIELD = 1
SUBCLASS_FIELD = 4
PRODUCT_FIELD = 5
AMOUNT_FIELD = 8
REQUIRED_FIELDS = 6
HEADER_DATE = "TRANSACTION_DT"

# Appended as an extra field to count fields; never part of real data.
_SENTINEL = "\u0001\u0002"
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

QUARANTINE_REASONS = ("blank", "short", "header", "bad_date")

# Whole fields up to a comma, then a quoted field that runs to the end of the line
# without its closing quote.  Possessive, so long lines cannot backtrack.
_UNCLOSED_QUOTE = (
    r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+)?+,)*+'
    r'"[^"]*+(?:""[^"]*+)*+$'
)


def record_text(line) -> Column:
    """The line without a trailing carriage return (a CRLF line end is not data)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def with_parsed_fields(df: DataFrame, line_col: str = "line", others: dict | None = None) -> DataFrame:
    """Add ``txn_date``, ``customer_id``, ``product_id`` and ``drop_reason``.

    ``others`` names further fields to add, with their positions.  An empty field is ``''``; the one after a
    line's last field holds a control character, and those beyond it are ``''`` too.

    ``drop_reason`` is the first of ``blank``, ``short``, ``header`` and
    ``bad_date`` that applies, or null for a usable line.  A line whose last
    quote is never closed is cut off inside a field, so it counts as short.

    The parsed record is expanded with ``inline`` of a one-element array.
    The generator is a barrier for the optimizer: without it, every
    reference to a field (and every pushed-down filter) would inline its own
    copy of the CSV parse, parsing each line a dozen times.
    """
    text = record_text(line_col)
    others = others or {}
    raw = [f"f{i}" for i in range(max(REQUIRED_FIELDS, *(i + 1 for i in others.values()), 0) + 1)]
    record = F.from_csv(F.concat(text, F.lit("," + _SENTINEL)), ", ".join(f"{c} string" for c in raw), _CSV_OPTIONS)
    parsed = df.select(
        "*", (text == "").alias("_blank"), text.rlike(_UNCLOSED_QUOTE).alias("_cut"), F.inline(F.array(record))
    )
    fields = [F.coalesce(F.col(raw[i]), F.lit("")) for i in range(REQUIRED_FIELDS)]
    short = F.col("_cut") | F.array_contains(F.array(*fields), _SENTINEL)
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(short, F.lit("short"))
        .when(fields[DATE_FIELD] == HEADER_DATE, F.lit("header"))
        .when(~has_three_date_parts(fields[DATE_FIELD]), F.lit("bad_date"))
    )
    return parsed.withColumns(
        {
            "txn_date": fields[DATE_FIELD],
            "customer_id": fields[CUSTOMER_FIELD],
            "product_id": fields[PRODUCT_FIELD],
            "drop_reason": reason,
        }
        | {name: F.coalesce(F.col(raw[i]), F.lit("")) for name, i in others.items()}
    ).drop("_blank", "_cut", *raw)


def read_till_lines(till_lines: DataFrame) -> DataFrame:
    """Usable till lines with date, customer and product fields as written.

    Blank, short (fewer than six fields), header and bad-date lines are
    dropped; repeated loads of a file are kept.
    """
    return (
        with_parsed_fields(till_lines.select("line_id", "src_file", "loaded_ts", "line"))
        .where(F.col("drop_reason").isNull())
        .select("line_id", "src_file", "loaded_ts", "txn_date", "customer_id", "product_id")
    )


def quarantine_till_lines(till_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Every till line the retail job cannot use, with the reason.

    Together with :func:`read_till_lines` this accounts for every row once.
    """
    cols = ["line_id", "src_file", "line_no", F.col("drop_reason").alias("reason")]
    if keep_line:
        cols.append("line")
    return (
        with_parsed_fields(till_lines.select("line_id", "src_file", "line_no", "line"))
        .where(F.col("drop_reason").isNotNull())
        .select(*cols)
    )


def daily_pairs(lines: DataFrame, *others: str) -> DataFrame:
    """(day-customer basket key, product) pairs of parsed till lines, repeats kept; ``others`` are carried along.

    The key is ``M/D/YY-C`` with month and day as written; the product loses
    its leading zeros.  Nothing else is trimmed.
    """
    return lines.select(
        "line_id",
        day_customer_key("txn_date", "customer_id").alias("basket_id"),
        strip_leading_zeros("product_id").alias("item"),
        *others,
    )


def customer_pairs(lines: DataFrame) -> DataFrame:
    """(customer, product) pairs over the whole period, repeats kept."""
    return lines.select(
        "line_id",
        strip_leading_zeros("customer_id").alias("basket_id"),
        strip_leading_zeros("product_id").alias("item"),
    )


def export_pairs_csv(pairs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write cleaned pairs as a CSV folder under the header ``DATE-CUSTOMER_ID,PRODUCT_ID``.

    Empty strings stay empty fields and spaces are kept.
    """
    (
        pairs.select(F.col("basket_id").alias("DATE-CUSTOMER_ID"), F.col("item").alias("PRODUCT_ID"))
        .write.mode(mode)
        .option("header", "true")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_pairs_csv(spark, path: str) -> DataFrame:
    """Read a pairs CSV folder written by :func:`export_pairs_csv` (strings only)."""
    return (
        spark.read.schema("basket_id string, item string")
        .option("header", "true")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
        .withColumn("item", F.coalesce("item", F.lit("")))
    )


def read_till_export_tree(spark, root: str) -> DataFrame:
    """Read a folder tree of raw till export files into date, customer and product fields.

    Each file is read whole so that line numbers are exact; files are one
    store and business day, small enough for one task each.  ``file`` is the
    path relative to ``root``.
    """
    files = (
        spark.read.text(root, wholetext=True, recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value"))
    )
    # File paths come back as URIs; the part after the root's own path is relative.
    root_marker = root.split(":", 1)[-1].strip("/") + "/"
    lines = files.select(
        F.substring_index(F.col("path"), root_marker, -1).alias("file"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
        F.col("value").endswith("\n").alias("ends_nl"),
        F.size(F.split(F.col("value"), "\n")).alias("n_parts"),
    )
    # A final newline ends the last line; it does not start an empty one.
    lines = lines.where(~(F.col("ends_nl") & (F.col("pos") == F.col("n_parts") - 1)))
    parsed = with_parsed_fields(lines, "line")
    return parsed.where(F.col("drop_reason").isNull()).select(
        "file",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "txn_date",
        "customer_id",
        "product_id",
    )
