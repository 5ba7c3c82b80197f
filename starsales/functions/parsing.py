"""Strict conversion of export text to typed values.

Spark's casts are lenient: they trim spaces and accept ``+3``, ``1e5`` or
``.5``.  The export format is narrower, so each conversion first checks the
text against the accepted form and only then casts; anything else is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsales.schema import DISCOUNT, MONEY

# \z is the very end; $ would also match before a final line break.
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_INT_TEXT = r"^-?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"
_MONTH_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """Month-first ``M/d/yyyy`` text to a date; NULL unless a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(_MONTH_FIRST), F.try_to_date(c, "M/d/yyyy"))


def parse_decimal(c: str | Column, dtype=MONEY) -> Column:
    """Plain decimal text to ``dtype``, rounded half away from zero.

    NULL for any other form (``N/A``, ``1,234.56``) and when the rounded value
    does not fit the type.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast(dtype))


def parse_money(c: str | Column) -> Column:
    return parse_decimal(c, MONEY)


def parse_discount(c: str | Column) -> Column:
    return parse_decimal(c, DISCOUNT)


def parse_int(c: str | Column) -> Column:
    """Integer text (optional minus and digits) within int range."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def parse_row_id(c: str | Column) -> Column:
    """Row id digits to a bigint."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))
