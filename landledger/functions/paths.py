"""Parse a run-tree path into year, year type, category and base name.

All functions return Spark column expressions, so parsing runs inside the
scan's generated code; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landledger import config


def file_name(path: Column) -> Column:
    """The part of the path after the last '/'."""
    return F.substring_index(path, "/", -1)


def year_of(path: Column) -> Column:
    """Four digits after the first 'out_' followed by four digits, else null."""
    return F.nullif(F.regexp_extract(path, r"out_(\d{4})", 1), F.lit("")).cast("int")


def year_type_of(path: Column) -> Column:
    return F.when(path.contains("begin_end_compare"), F.lit("begin_end_year")) \
        .otherwise(F.lit("single_year"))


def base_ext_of(path: Column) -> Column:
    """The last dot of the file name and what follows; '' without a dot."""
    return F.regexp_extract(file_name(path), r"(\.[^.]*)$", 1)


def base_name_of(path: Column, timestamp_pattern: str = config.TIMESTAMP_PATTERN) -> Column:
    """File name before its last dot, with the run's time stamp removed."""
    name = file_name(path)
    stem = F.when(name.contains("."), F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)) \
        .otherwise(name)
    return F.regexp_replace(stem, timestamp_pattern, "")


def category_of(path: Column, rules=config.CATEGORY_RULES) -> Column:
    """File category by the ordered prefix rules, or the separate-map folder.

    A path under 'lucc_separate' is named by the greedy capture of
    ``lucc_separate/(.*)_\\d``; other paths take the first rule whose pattern
    matches the start of the file name. No match gives null.
    """
    name = file_name(path)
    by_rule = None
    for category, patterns in rules:
        cond = None
        for pat in patterns:
            c = name.rlike(f"^({pat})")
            cond = c if cond is None else (cond | c)
        by_rule = F.when(cond, F.lit(category)) if by_rule is None \
            else by_rule.when(cond, F.lit(category))
    sep = F.regexp_extract(path, r"lucc_separate/(.*)_\d", 1)
    separate = F.when(path.rlike(r"lucc_separate/(.*)_\d"),
                      F.concat(F.lit("lumap_separate_"), sep))
    return F.when(path.contains("lucc_separate"), separate).otherwise(by_rule)
