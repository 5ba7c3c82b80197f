"""Shared measures: exact totals, exactly rounded ratios, months and bands.

Money stays decimal end to end.  Sums of ``decimal(10,2)`` are
``decimal(20,2)``.  Ratios are rounded once, half away from zero, by integer
division on unscaled values: Spark's decimal division keeps a limited number
of places (``try_divide(p, s) * 100`` on ``decimal(20,2)`` keeps 14), so
rounding its result to two places could round twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsales.schema import TOTAL


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unscaled(c: str | Column, scale: int) -> Column:
    """A decimal with ``scale`` places as an exact integer count of its units."""
    return (_col(c) * F.lit(10 ** scale)).cast("decimal(38,0)")


def rounded_ratio(numerator_units: Column, denominator_units: Column,
                  digits: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero.

    Both arguments are exact integers (``decimal(38,0)`` or integral types).
    Returns ``decimal(20, digits)``; NULL when either side is NULL or the
    denominator is zero.
    """
    a = numerator_units.cast("decimal(38,0)") * F.lit(factor * 10 ** digits)
    b = denominator_units.cast("decimal(38,0)")
    # floor((2|a| + |b|) / 2|b|) is |a|/|b| rounded half up.
    magnitude = F.call_function("div", F.abs(a) * 2 + F.abs(b), F.abs(b) * 2)
    signed = F.when((a < 0) != (b < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-digits)).cast(f"decimal({digits + 1},{digits})")
    return F.when(b != 0, (signed.cast("decimal(38,0)") * unit).cast(f"decimal(20,{digits})"))


def margin_pct(total_profit: str | Column, total_sales: str | Column) -> Column:
    """Profit as a percentage of sales, rounded once to two places.

    NULL when sales total zero or NULL.  A ratio of sums, not a mean of ratios.
    """
    return rounded_ratio(unscaled(total_profit, 2), unscaled(total_sales, 2), 2, factor=100)


def decimal_mean(total: str | Column, count: str | Column, scale: int, digits: int) -> Column:
    """``total / count`` rounded once to ``digits`` places; NULL on a zero count.

    ``total`` is an exact decimal with ``scale`` places.
    """
    return rounded_ratio(unscaled(total, scale), _col(count).cast("decimal(38,0)")
                         * F.lit(10 ** scale), digits)


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """``(current - previous) / previous * 100`` on two-place decimals, to two places.

    NULL when either is NULL or the base is zero.
    """
    cur, prev = unscaled(current, 2), unscaled(previous, 2)
    return rounded_ratio(cur - prev, prev, 2, factor=100)


def totals(sales: str = "sales", profit: str = "profit") -> list[Column]:
    """Exact ``total_sales`` and ``total_profit`` sums, NULL when no value is present."""
    return [F.sum(sales).cast(TOTAL).alias("total_sales"),
            F.sum(profit).cast(TOTAL).alias("total_profit")]


def month_start(c: str | Column = "order_date") -> Column:
    """The first day of the date's calendar month, as a date."""
    return F.trunc(_col(c), "month")


# Discount bands in match order: label and inclusive upper bound.  A discount
# of exactly 0 is '0%'; any other value up to 0.10, negatives included, is
# '0-10%'; above 0.30, or NULL, is '30%+'.
DISCOUNT_BANDS = [("0-10%", "0.10"), ("10-20%", "0.20"), ("20-30%", "0.30")]


def discount_band(c: str | Column = "discount") -> Column:
    """The discount band label; the first matching band wins."""
    c = _col(c)
    expr = F.when(c == F.lit(0).cast("decimal(4,2)"), F.lit("0%"))
    for label, upper in DISCOUNT_BANDS:
        expr = expr.when(c <= F.lit(upper).cast("decimal(4,2)"), F.lit(label))
    return expr.otherwise(F.lit("30%+"))


def ship_days(order_date: str = "order_date", ship_date: str = "ship_date") -> Column:
    """Days from order to shipment; negative when the ship date is earlier."""
    return F.datediff(F.col(ship_date), F.col(order_date))
