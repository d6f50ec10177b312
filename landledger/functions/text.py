"""Label and number text helpers used by the fact builders and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def capitalize_first(s: Column) -> Column:
    """First character upper-cased, the rest lower-cased (not title case)."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def parse_number(s: Column) -> Column:
    """The value of a decimal number; null for any other text, such as 'NaN', 'Infinity' or '12d'."""
    return F.when(s.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), s.try_cast("double"))


def parse_grouped_number(s: Column) -> Column:
    """'1,234.50' -> 1234.5; text that is still not a number gives null."""
    return parse_number(F.replace(s, F.lit(","), F.lit("")))


def whole_number_label(v: Column, suffix: str = "") -> Column:
    """Round half to even and group thousands with ',' (e.g. '1,234')."""
    return F.concat(F.format_number(v, 0), F.lit(suffix))


def collapsed_label(category: Column, sub_category: Column) -> Column:
    """'A - B' when the two differ, else 'A'."""
    return F.when(category == sub_category, category) \
        .otherwise(F.concat_ws(" - ", category, sub_category))

