"""Column expressions shared by the basket jobs.

Every function here returns a :class:`pyspark.sql.Column` built only from
Spark's built-in functions, so it stays inside whole-stage code generation
and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.functions.util import col_of


def strip_leading_zeros(c) -> Column:
    """Remove every leading ``'0'``; an all-zero id becomes ``''``."""
    return F.ltrim(col_of(c), F.lit("0"))


def date_part(c, index: int) -> Column:
    """The ``index``-th (0-based) ``'/'``-separated part of a date text, or null."""
    return F.get(F.split(col_of(c), "/"), index)


def has_three_date_parts(c) -> Column:
    """True when the text splits at ``'/'`` into at least three parts."""
    return F.size(F.split(col_of(c), "/")) >= 3


def day_customer_key(txn_date, customer_id) -> Column:
    """Basket key ``M/D/YY-C`` of a retail line.

    Month and day stay as written (``07/05`` and ``7/5`` are different keys),
    the year loses its first two characters and the customer id loses its
    leading zeros.  ``concat`` keeps the key null when the date is unusable.
    """
    d = col_of(txn_date)
    return F.concat(
        date_part(d, 0), F.lit("/"),
        date_part(d, 1), F.lit("/"),
        F.substr(date_part(d, 2), F.lit(3)), F.lit("-"),
        strip_leading_zeros(customer_id),
    )


def calendar_day(txn_date) -> Column:
    """Calendar date of a ``month/day/year`` text, null when it is not a real date.

    The first three ``'/'`` parts are read as integers; anything that does not
    form a valid date (``13/45/2026``, ``a/b/c``) gives null.
    """
    d = col_of(txn_date)
    month = date_part(d, 0).try_cast("int")
    day = date_part(d, 1).try_cast("int")
    year = date_part(d, 2).try_cast("int")
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    ok = (year.between(1, 9999) & month.between(1, 12) & day.between(1, 31))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def key_month(basket_id) -> Column:
    """``YYYY-MM`` month of a day-customer key ``M/D/YY-C``; null if not a valid date.

    The month is taken as written, the year is 2000 plus the two-digit year.
    """
    key = col_of(basket_id)
    date_text = F.substring_index(key, "-", 1)
    month = date_part(date_text, 0).try_cast("int")
    day = date_part(date_text, 1).try_cast("int")
    year = date_part(date_text, 2).try_cast("int") + F.lit(2000)
    ok = month.between(1, 12) & (day >= 1) & date_part(date_text, 2).rlike("^[0-9]{1,2}$")
    last_day = F.day(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(F.when(ok, day <= last_day), F.concat_ws("-", year.cast("string"), F.lpad(month.cast("string"), 2, "0")))


def chunk_of(basket_id, chunks: int) -> Column:
    """Reproducible chunk of a basket: first 8 hex digits of MD5(basket_id) mod ``chunks``.

    It depends only on the key, never on partitioning or cluster layout.
    """
    head = F.substring(F.md5(col_of(basket_id)), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(int(chunks))).cast("bigint")


def itemset_text(items) -> Column:
    """An itemset array rendered as its items joined by ``','``."""
    return F.array_join(col_of(items), ",")


def format_itemset(items) -> Column:
    """An itemset rendered for the text report: ``('a', 'b')``, a singleton ``('a')``."""
    return F.concat(F.lit("('"), F.array_join(col_of(items), "', '"), F.lit("')"))


def sorted_distinct(items) -> Column:
    """Distinct non-null elements of an array in binary string order."""
    return F.array_sort(F.array_distinct(F.filter(col_of(items), lambda x: x.isNotNull())))
