"""From delivered export lines to the star's three tables.

The export repeats every customer and product attribute on every line, as
text.  ``conform_sales_export`` types it; ``build_fact_lines`` projects the
order-line columns; ``build_dim_customers`` and ``build_dim_products`` keep,
for each key, the attributes of its first line in delivery order.

First-row-wins is an aggregate (``min_by`` over the delivery order), not a
window: it aggregates partially on every map task, so a customer holding a
large share of all lines never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.parsing import (
    parse_date, parse_discount, parse_int, parse_money, parse_row_id)
from starsales.schema import (
    CUSTOMER_ATTRIBUTES, DELIVERY_COLUMNS, DELIVERY_ORDER, EXPORT_COLUMNS, FACT_COLUMNS,
    PRODUCT_ATTRIBUTES)
from starsales.sources.star import read_export

# How each typed column is converted from export text.
CONVERSIONS = {
    "row_id": parse_row_id,
    "order_date": parse_date,
    "ship_date": parse_date,
    "sales": parse_money,
    "quantity": parse_int,
    "discount": parse_discount,
    "profit": parse_money,
}


def typed_value(column: str) -> Column:
    """The typed value of export column ``column`` (text columns pass through)."""
    convert = CONVERSIONS.get(column)
    return convert(F.col(column)) if convert else F.col(column)


def converted(column: str) -> Column:
    """``typed_value`` under the column's own name."""
    return typed_value(column).alias(column)


def conform_sales_export(raw: DataFrame) -> DataFrame:
    """Type the raw export text, one output row per input row.

    Dates are month-first ``M/d/yyyy``; money and discounts are rounded half
    away from zero to cents; integers must be plain digits.  Values that do not
    convert become NULL (``check_domains`` reports them).  Text columns and the
    delivery columns are copied unchanged.
    """
    delivery = [c for c in DELIVERY_COLUMNS if c in raw.columns]
    return raw.select(*[converted(c) for c in EXPORT_COLUMNS], *delivery)


def build_fact_lines(raw: DataFrame) -> DataFrame:
    """The eleven order-line columns of every export row, converted; no filter."""
    return raw.select(*[converted(c) for c in FACT_COLUMNS])


def _delivery_key() -> Column:
    return F.struct(*[F.col(c) for c in DELIVERY_ORDER])


def first_by_key(rows: DataFrame, key: str, attributes: list[str],
                 order: Column | None = None) -> DataFrame:
    """One row per non-null ``key`` with the attributes of its first row.

    The attributes are taken together from the row with the smallest ``order``
    (delivery order by default), NULLs included.
    """
    order = _delivery_key() if order is None else order
    first = F.min_by(F.struct(*[F.col(c) for c in attributes]), order).alias("_first")
    return (rows.where(F.col(key).isNotNull()).groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in attributes]))


def build_dim_customers(raw: DataFrame) -> DataFrame:
    """One customer row per customer id, attributes from its first export line."""
    return first_by_key(raw, "customer_id", CUSTOMER_ATTRIBUTES)


def build_dim_products(raw: DataFrame) -> DataFrame:
    """One product row per product id, attributes from its first export line."""
    return first_by_key(raw, "product_id", PRODUCT_ATTRIBUTES)


def conform_sales_export_job(spark: SparkSession, source: str) -> DataFrame:
    return conform_sales_export(read_export(spark, source))


def build_fact_lines_job(spark: SparkSession, source: str) -> DataFrame:
    return build_fact_lines(read_export(spark, source))


def build_dim_customers_job(spark: SparkSession, source: str) -> DataFrame:
    return build_dim_customers(read_export(spark, source))


def build_dim_products_job(spark: SparkSession, source: str) -> DataFrame:
    return build_dim_products(read_export(spark, source))
