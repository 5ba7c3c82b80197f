"""The twelve dashboard reports over the star.

Every report is a function of the star tables returning a lazy DataFrame with
its rows in presentation order.  Measures are exact decimals:
``total_sales`` and ``total_profit`` are sums of the non-null line values
(``decimal(20,2)``, NULL when no value is present), and margins and means are
rounded once, half away from zero.

Joins are inner equi-joins from the fact to a dimension key, so a line with a
NULL or unknown key drops out of a report that joins on it and stays in the
rest.  Reports that group by dimension attributes first aggregate the fact by
its foreign key: the dimension keys are unique, so this gives the same result,
and the join then sees one row per key instead of one per line.  The partial
aggregation before that shuffle also collapses a hot key (one account holding
a large share of all lines) on every map task, so no task receives it whole.

Sort orders follow the dashboard: descending sorts put NULL first, ascending
sorts put it last, and ties break on the group key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.functions.measures import (
    decimal_mean, discount_band, margin_pct, month_start, pct_change, ship_days, totals)
from starsales.schema import TOTAL
from starsales.sources.star import read_customers, read_fact, read_products


def _resum(*cols: str) -> list:
    """Re-aggregate pre-aggregated sums, keeping the total's type."""
    return [F.sum(c).cast(TOTAL).alias(c) for c in cols]


def _by_key(fact: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    """Per-key line count and exact totals, the first step of a star report."""
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count"), *totals(),
                                   *(extra or []))


def monthly_sales_trend(fact: DataFrame) -> DataFrame:
    """Distinct orders, totals and margin per calendar month of ``order_date``.

    All lines count, joined or not.  ``order_month`` is the month's first day;
    lines without a date form one row with a NULL month.  Months without lines
    give no row.  Sorted by month, NULL last.
    """
    return (fact.groupBy(month_start("order_date").alias("order_month"))
                .agg(F.count_distinct("order_id").alias("order_count"), *totals())
                .withColumn("profit_margin_pct", margin_pct("total_profit", "total_sales"))
                .orderBy(F.asc_nulls_last("order_month")))


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Exact sales and profit totals per calendar month (unsorted)."""
    return fact.groupBy(month_start("order_date").alias("order_month")).agg(*totals())


def mom_sales_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month sales growth in percent, rounded to two places.

    Growth is positional: each month is compared with the previous month that
    has lines, so after a month without lines it reaches back further.  NULL
    for the first month, a NULL total or a zero base.  The ordered window runs
    after aggregation, over one row per month.
    """
    return mom_sales_growth_from(monthly_sales(fact))


def mom_sales_growth_from(monthly: DataFrame) -> DataFrame:
    """``mom_sales_growth`` of an already aggregated monthly series."""
    w = Window.orderBy(F.asc_nulls_last("order_month"))
    return (monthly
            .select("order_month", "total_sales",
                    F.lag("total_sales").over(w).alias("prev_month_sales"))
            .withColumn("mom_growth_pct", pct_change("total_sales", "prev_month_sales"))
            .orderBy(F.asc_nulls_last("order_month")))


def product_totals(fact: DataFrame) -> DataFrame:
    """Line count and exact totals per non-null product id."""
    return _by_key(fact.where(F.col("product_id").isNotNull()), ["product_id"])


def category_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, totals and margin per product category; margin descending."""
    return category_margin_from(product_totals(fact), products)


def category_margin_from(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """``category_margin`` from per-product totals."""
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category")
            .agg(F.sum("line_count").alias("order_line_count"), *_resum("total_sales", "total_profit"))
            .withColumn("profit_margin_pct", margin_pct("total_profit", "total_sales"))
            .orderBy(F.desc_nulls_first("profit_margin_pct"), F.asc_nulls_last("category")))


def subcategory_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Totals and margin per category and sub-category.

    Sorted by category, then margin descending.
    """
    return subcategory_margin_from(product_totals(fact), products)


def subcategory_margin_from(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """``subcategory_margin`` from per-product totals."""
    return (per_product.join(products.select("product_id", "category", "sub_category"), "product_id")
            .groupBy("category", "sub_category")
            .agg(*_resum("total_sales", "total_profit"))
            .withColumn("profit_margin_pct", margin_pct("total_profit", "total_sales"))
            .orderBy(F.asc_nulls_last("category"), F.desc_nulls_first("profit_margin_pct"),
                     F.asc_nulls_last("sub_category")))


def regional_performance(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders and buyers, totals and margin per customer region.

    Each line counts under its customer's stored region, whatever address the
    line once had.  The fact is first reduced to one row per customer, so a
    key account is one row before the join.  Sales descending.
    """
    per_customer = customer_totals(fact).join(customers.select("customer_id", "region"), "customer_id")
    by_region = per_customer.groupBy("region").agg(
        F.count(F.lit(1)).alias("customer_count"), *_resum("total_sales", "total_profit"))
    return (with_order_counts(by_region, fact, customers, [])
            .select("region", "order_count", "customer_count", "total_sales", "total_profit",
                    margin_pct("total_profit", "total_sales").alias("profit_margin_pct"))
            .orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_last("region")))


def with_order_counts(by_region: DataFrame, fact: DataFrame, customers: DataFrame, keys: list[str]) -> DataFrame:
    """Add the distinct orders of each region (and of ``keys``, columns of ``fact``) to a regional table.

    Only distinct (customer, order) pairs go through this count; the totals
    need no more than one row per customer.
    """
    group = ["region", *keys]
    orders = (fact.where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull())
              .select("customer_id", "order_id", *keys).distinct()
              .join(customers.select("customer_id", "region"), "customer_id")
              .groupBy(*group).agg(F.count_distinct("order_id").alias("order_count"))
              .withColumnsRenamed({name: f"of_{name}" for name in group}))
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in group]
    return (by_region.join(orders, same, "left").drop(*(f"of_{name}" for name in group))
            .withColumn("order_count", F.coalesce("order_count", F.lit(0))))


def region_category_performance(fact: DataFrame, customers: DataFrame,
                                products: DataFrame) -> DataFrame:
    """Totals for each (customer region, product category) pair that occurs.

    The (customer, product) pairs are nearly as many as the lines, so the
    fact is reduced by (customer, category) instead: the category is attached
    first (the product dimension is the smaller one), the lines collapse to a
    few rows per customer, and only those meet the customer dimension.
    Sorted by region, then sales descending.
    """
    per_customer_category = (
        fact.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id", "sales", "profit")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "category").agg(*totals()))
    return (per_customer_category.join(customers.select("customer_id", "region"), "customer_id")
            .groupBy("region", "category")
            .agg(*_resum("total_sales", "total_profit"))
            .orderBy(F.asc_nulls_last("region"), F.desc_nulls_first("total_sales"),
                     F.asc_nulls_last("category")))


def segment_performance(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers, totals and mean sales per buyer for each customer segment.

    Only customers with lines count.  ``avg_sales_per_customer`` is total
    sales over buyers, to two places.  Sales descending.
    """
    return segment_performance_from(customer_totals(fact), customers)


def segment_performance_from(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """``segment_performance`` from per-customer totals."""
    return (per_customer.join(customers.select("customer_id", "segment"), "customer_id")
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customer_count"), *_resum("total_sales", "total_profit"))
            .withColumn("avg_sales_per_customer",
                        decimal_mean("total_sales", "customer_count", 2, 2))
            .orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_last("segment")))


def customer_totals(fact: DataFrame) -> DataFrame:
    """Line count and exact totals per non-null customer id."""
    return _by_key(fact.where(F.col("customer_id").isNotNull()), ["customer_id"])


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total sales.

    Ranked by sales descending, a NULL total first, ties by id.  Only
    customers in the dimension rank.  The final sort and limit run as one
    top-k step, so no full sort happens.
    """
    return top_customers_from(customer_totals(fact), customers, k)


def top_customers_from(per_customer: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """``top_customers`` from per-customer totals."""
    return (per_customer
            .join(customers.select("customer_id", "customer_name", "segment"), "customer_id")
            .orderBy(F.desc_nulls_first("total_sales"), F.asc("customer_id"))
            .limit(k)
            .select("customer_id", "customer_name", "segment", "total_sales", "total_profit"))


def loss_making_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with profit below zero, with its category; worst loss first.

    No limit; lines of one order each give a row.  The profit filter reaches
    the Parquet scan.
    """
    return (fact.where(F.col("profit") < 0)
            .select("row_id", "order_id", "order_date", "product_id", "sales", "discount", "profit")
            .join(products.select("product_id", "category", "sub_category"), "product_id")
            .select("row_id", "order_id", "order_date", "category", "sub_category",
                    "sales", "discount", "profit")
            .orderBy(F.asc("profit"), F.asc("row_id")))


def discount_profitability(fact: DataFrame) -> DataFrame:
    """Lines, totals and mean profit per line in five discount bands.

    Bands are matched in order (see ``discount_band``); a NULL discount falls
    in ``30%+``.  Empty bands give no row.  Sorted by label as text.
    """
    return (fact.groupBy(discount_band("discount").alias("discount_bucket"))
            .agg(F.count(F.lit(1)).alias("order_line_count"), *totals(),
                 F.count("profit").alias("_profit_lines"))
            .withColumn("avg_profit_per_line",
                        decimal_mean("total_profit", "_profit_lines", 2, 2))
            .drop("_profit_lines")
            .orderBy("discount_bucket"))


def ship_mode_performance(fact: DataFrame) -> DataFrame:
    """Lines, mean days to ship (one place) and totals per ship mode.

    Days are averaged per line over lines with both dates; negative gaps
    count.  Line count descending.
    """
    days = ship_days()
    return (fact.groupBy("ship_mode")
            .agg(F.count(F.lit(1)).alias("order_line_count"),
                 F.sum(days).alias("_days"), F.count(days).alias("_dated"),
                 *totals())
            .withColumn("avg_ship_days", decimal_mean("_days", "_dated", 0, 1))
            .select("ship_mode", "order_line_count", "avg_ship_days", "total_sales", "total_profit")
            .orderBy(F.desc("order_line_count"), F.asc_nulls_last("ship_mode")))


def year_category_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Totals per calendar year and product category, in long format."""
    per_year_product = _by_key(fact.where(F.col("product_id").isNotNull()),
                               [F.year("order_date").alias("order_year"), "product_id"])
    return (per_year_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("order_year", "category")
            .agg(*_resum("total_sales", "total_profit"))
            .orderBy(F.asc_nulls_last("order_year"), F.asc_nulls_last("category")))


# Path-taking entry points: each reads the star stored at ``source``.

def monthly_sales_trend_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_sales_trend(read_fact(spark, source))


def mom_sales_growth_job(spark: SparkSession, source: str) -> DataFrame:
    return mom_sales_growth(read_fact(spark, source))


def category_margin_job(spark: SparkSession, source: str) -> DataFrame:
    return category_margin(read_fact(spark, source), read_products(spark, source))


def subcategory_margin_job(spark: SparkSession, source: str) -> DataFrame:
    return subcategory_margin(read_fact(spark, source), read_products(spark, source))


def regional_performance_job(spark: SparkSession, source: str) -> DataFrame:
    return regional_performance(read_fact(spark, source), read_customers(spark, source))


def region_category_performance_job(spark: SparkSession, source: str) -> DataFrame:
    return region_category_performance(read_fact(spark, source), read_customers(spark, source),
                                       read_products(spark, source))


def segment_performance_job(spark: SparkSession, source: str) -> DataFrame:
    return segment_performance(read_fact(spark, source), read_customers(spark, source))


def top_customers_job(spark: SparkSession, source: str) -> DataFrame:
    return top_customers(read_fact(spark, source), read_customers(spark, source))


def loss_making_lines_job(spark: SparkSession, source: str) -> DataFrame:
    return loss_making_lines(read_fact(spark, source), read_products(spark, source))


def discount_profitability_job(spark: SparkSession, source: str) -> DataFrame:
    return discount_profitability(read_fact(spark, source))


def ship_mode_performance_job(spark: SparkSession, source: str) -> DataFrame:
    return ship_mode_performance(read_fact(spark, source))


def year_category_sales_job(spark: SparkSession, source: str) -> DataFrame:
    return year_category_sales(read_fact(spark, source), read_products(spark, source))
