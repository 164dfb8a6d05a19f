"""Text normalisation as native column expressions.

Spark's ``trim`` strips only U+0020 spaces, which is the rule the exports
need: tabs and no-break spaces are real content and stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces."""
    return F.trim(col_of(c))


def normalise(c: Column | str) -> Column:
    """Lower case of the trimmed text; the form used for join keys and enums."""
    return F.lower(F.trim(col_of(c)))


def blank_to_null(c: Column | str) -> Column:
    """NULL when the text is NULL or empty after trimming spaces, else the trimmed text."""
    t = F.trim(col_of(c))
    return F.when(t != F.lit(""), t)


def normalised_or_null(c: Column | str) -> Column:
    """Lower-cased trimmed text, with empty or blank text turned into NULL."""
    return F.lower(blank_to_null(c))


def split_topics(c: Column | str) -> Column:
    """Split a comma-separated list into clean lower-case items.

    Each piece loses white space (spaces, tabs, no-break spaces) at both ends
    and is lower-cased; empty pieces are dropped. NULL gives an empty array.
    """
    pieces = F.split(F.coalesce(col_of(c), F.lit("")), ",")
    cleaned = F.transform(
        pieces, lambda p: F.lower(F.regexp_replace(p, r"^[\s\u00A0]+|[\s\u00A0]+$", ""))
    )
    return F.array_distinct(F.filter(cleaned, lambda p: p != F.lit("")))
