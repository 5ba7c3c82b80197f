"""Every subtotal of a pivot table by month, region and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.functions.measures import margin_pct, month_start, totals
from starsales.schema import TOTAL
from starsales.sources.star import read_star

PIVOT = ("order_month", "region", "category")


def _in_grouping(place: Column, grouping: int) -> Column:
    """``place`` with the columns that ``grouping`` sums over left out, as ``grouping_id`` numbers them."""
    return F.struct(F.lit(grouping).cast("bigint").alias("grouping"), *(
        F.when(F.lit(not grouping & 4 >> i), place[name]).alias(name) for i, name in enumerate(PIVOT)))


def _distinct_in_all_groupings(rows: DataFrame, key: str, name: str) -> DataFrame:
    """How many values of ``key`` occur for every choice of the pivot columns, as column ``name``.

    A key's places are brought together once and are few, so every grouping is made from them
    within the key's own row; after that there is only counting.
    """
    places = (rows.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.collect_set(F.struct(*PIVOT)).alias("places")))
    found = F.flatten(F.array(*(
        F.array_distinct(F.transform("places", lambda place: _in_grouping(place, grouping))) for grouping in range(8))))
    return places.select(F.explode(found).alias("at")).groupBy("at").agg(F.count("*").alias(name))


def sales_subtotals(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, buyers, totals and margin for all eight groupings by month, region and category.

    Lines whose customer or product isn't stored drop out.  Null months, regions and categories are
    groups of their own; ``by_month``, ``by_region`` and ``by_category`` tell them from subtotals.

    Distinct orders and buyers can't be added up from finer rows, but need no more than the places in
    the pivot table where each order and each buyer occurs.  Sums are added up from the finest ones.
    The joins build tables of customers and products and pass the lines by, so a key account's lines
    need not be held together.
    """
    lines = computed_once(
        fact.select("customer_id", "product_id", "order_id", month_start("order_date").alias("order_month"), "sales", "profit")
        .join(products.select("product_id", "category").hint("shuffle_hash"), "product_id")
        .join(customers.select("customer_id", "region").hint("shuffle_hash"), "customer_id")
        .select("customer_id", "order_id", *PIVOT, "sales", "profit"))
    sums = (lines.groupBy(*PIVOT).agg(*totals()).cube(*PIVOT)
            .agg(F.grouping_id().alias("grouping"), *(F.sum(c).cast(TOTAL).alias(c) for c in ("total_sales", "total_profit"))))
    # Orders are dealt out before their places are collected: few lines share one, so tasks couldn't cut them beforehand.
    orders = _distinct_in_all_groupings(lines.select("order_id", *PIVOT).repartition("order_id"), "order_id", "order_count")
    buyers = _distinct_in_all_groupings(lines.select("customer_id", *PIVOT).distinct(), "customer_id", "customer_count")
    at = F.struct("grouping", *PIVOT)
    # The id has one bit for each column that is summed over, the first column's being the highest.
    used = [(F.col("grouping").bitwiseAND(F.lit(4 >> i)) == 0).alias(name)
            for i, name in enumerate(("by_month", "by_region", "by_category"))]
    return (sums.withColumn("at", at).join(orders, "at", "left").join(buyers, "at", "left")
            .select(*used, *PIVOT, F.coalesce("order_count", F.lit(0)).alias("order_count"),
                    F.coalesce("customer_count", F.lit(0)).alias("customer_count"), "total_sales", "total_profit",
                    margin_pct("total_profit", "total_sales").alias("profit_margin_pct")))


def sales_subtotals_job(spark: SparkSession, source: str) -> DataFrame:
    star = read_star(spark, source)
    return sales_subtotals(star.fact, star.customers, star.products)
