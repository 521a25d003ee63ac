"""Column-level functions: id cleaning, basket keys, chunking and itemset text."""

from basketry.functions.columns import (
    calendar_day,
    chunk_of,
    date_part,
    day_customer_key,
    format_itemset,
    has_three_date_parts,
    itemset_text,
    key_month,
    sorted_distinct,
    strip_leading_zeros,
)

__all__ = [
    "calendar_day",
    "chunk_of",
    "date_part",
    "day_customer_key",
    "format_itemset",
    "has_three_date_parts",
    "itemset_text",
    "key_month",
    "sorted_distinct",
    "strip_leading_zeros",
]
