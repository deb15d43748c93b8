"""Numeric parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


# The white space stripped around numbers: space, tab, line feed, vertical tab, form feed,
# carriage return (the ASCII set of the regular-expression class \s).
BLANKS = " \t\n\u000b\f\r"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    A character-set trim, not a regular expression: it is the per-row hot
    path of reading validation.
    """
    return F.btrim(col, F.lit(BLANKS))


def is_plain_decimal(text: Column) -> Column:
    """True when the trimmed text is a plain decimal; NULL text gives False."""
    return F.coalesce(strip_blanks(text).rlike(PLAIN_DECIMAL), F.lit(False))


def parse_plain_decimal(text: Column) -> Column:
    """The number written as plain decimal text, else NULL.

    Exponents, digit grouping, ``NaN``, ``inf`` and non-ASCII minus signs are
    rejected, unlike a bare cast which would accept some of them.
    """
    trimmed = strip_blanks(text)
    return F.when(is_plain_decimal(text), trimmed.try_cast("double"))


def round_half_even(col: Column, decimals: int) -> Column:
    """Scale, round half to even, unscale: ``rint(x * 10^d) / 10^d``.

    This matches NumPy/pandas rounding of binary doubles, which Spark's
    ``round`` (half up on the decimal expansion) and ``bround`` do not always do.
    """
    scale = float(10 ** decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def positive_part(col: Column) -> Column:
    """``max(x, 0)`` that keeps NULL as NULL (``greatest`` would return 0)."""
    return F.when(col.isNotNull(), F.greatest(col, F.lit(0.0)))
