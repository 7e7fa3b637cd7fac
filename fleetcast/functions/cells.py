"""Validation of collector cells.

Value columns arrive as the text the collector wrote. A cell is a number when, once the
surrounding white space is trimmed, it is a finite decimal in plain or exponent notation.
Everything else (empty text, NaN, infinities, junk such as ``n/a``) reads as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent-notation decimal with an optional sign, e.g. 12, -3.5, .5, 1.2e+06.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading and trailing white space, removed before a cell is read.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def trimmed(cell: Column | str) -> Column:
    return F.regexp_replace(F.col(cell) if isinstance(cell, str) else cell, EDGE_SPACE_PATTERN, "")


def parse_number(cell: Column | str) -> Column:
    """The cell as a finite double, or null."""
    text = trimmed(cell)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)


def parse_trimmed(text: Column | str) -> Column:
    """Like ``parse_number`` for text that is already trimmed; infinities are not yet removed."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def finite(value: Column | str) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def is_blank(cell: Column | str) -> Column:
    """True for null cells and cells that are empty after trimming."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return c.isNull() | (trimmed(c) == "")


def is_bad_number(cell: Column | str) -> Column:
    """True for non-blank cells that are not a finite number."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return ~is_blank(c) & parse_number(c).isNull()


def nan_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)
