"""Further breakdowns of the star: by month, customer, product, order and band.

Same conventions as the dashboard reports: exact decimal totals, ratios
rounded once half away from zero, inner joins from the fact to a dimension
key.  The fact is first aggregated by its foreign key (plus any fact-side
grouping column) so the join with a dimension sees one row per key, and a hot
key is collapsed by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.functions.measures import (
    decimal_mean, discount_band, margin_pct, month_start, pct_change, ship_days, totals)
from starsales.operators.reports import with_order_counts
from starsales.schema import CUSTOMER_ATTRIBUTES, FACT_COLUMNS, PRODUCT_ATTRIBUTES, TOTAL
from starsales.session import output_root
from starsales.sources.star import read_customers, read_fact, read_products, write_table


def _resum(*cols: str) -> list:
    return [F.sum(c).cast(TOTAL).alias(c) for c in cols]


def sales_star_flat(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One wide row per stored line with its customer and product attributes.

    No line is dropped: attributes are NULL when the id is NULL or unknown.
    The joins build tables of the dimensions and pass the lines by, so the
    lines of a key account, or without a customer, need not be sorted together.
    """
    return (fact.select(*FACT_COLUMNS)
            .join(products.select("product_id", *PRODUCT_ATTRIBUTES).hint("shuffle_hash"), "product_id", "left")
            .join(customers.select("customer_id", *CUSTOMER_ATTRIBUTES).hint("shuffle_hash"), "customer_id", "left")
            .select(*FACT_COLUMNS, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES))


def region_monthly_trend(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders, totals and margin per customer region and calendar month."""
    dated = fact.withColumn("order_month", month_start("order_date"))
    per_customer = (dated.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", "order_month").agg(*totals()))
    by_region = (per_customer.join(customers.select("customer_id", "region"), "customer_id")
                 .groupBy("region", "order_month").agg(*_resum("total_sales", "total_profit")))
    return (with_order_counts(by_region, dated, customers, ["order_month"])
            .select("region", "order_month", "order_count", "total_sales", "total_profit",
                    margin_pct("total_profit", "total_sales").alias("profit_margin_pct"))
            .orderBy(F.asc_nulls_last("region"), F.asc_nulls_last("order_month")))


def category_monthly_trend(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, totals and margin per product category and calendar month."""
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id", month_start("order_date").alias("order_month"))
                   .agg(F.count(F.lit(1)).alias("order_line_count"), *totals()))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category", "order_month")
            .agg(F.sum("order_line_count").alias("order_line_count"),
                 *_resum("total_sales", "total_profit"))
            .withColumn("profit_margin_pct", margin_pct("total_profit", "total_sales"))
            .orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("order_month")))


def customer_order_history(fact: DataFrame) -> DataFrame:
    """Orders, lines, totals and first and last order dates per customer id.

    From the fact alone, so customers missing from the dimension count.
    """
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.count(F.lit(1)).alias("line_count"), *totals(),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def _product_totals(fact: DataFrame) -> DataFrame:
    return (fact.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("quantity").cast("bigint").alias("units"), *totals()))


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stored products with the highest total sales (NULL totals first)."""
    return (_product_totals(fact)
            .join(products.select("product_id", *PRODUCT_ATTRIBUTES), "product_id")
            .orderBy(F.desc_nulls_first("total_sales"), F.asc("product_id"))
            .limit(k)
            .select("product_id", *PRODUCT_ATTRIBUTES, "line_count", "total_sales", "total_profit"))


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units, totals and margin for every stored product with lines."""
    return (_product_totals(fact)
            .join(products.select("product_id", "category", "sub_category"), "product_id")
            .withColumn("profit_margin_pct", margin_pct("total_profit", "total_sales"))
            .select("product_id", "category", "sub_category", "line_count", "units",
                    "total_sales", "total_profit", "profit_margin_pct"))


def loss_making_orders(fact: DataFrame) -> DataFrame:
    """Orders whose lines together lose money, with the order's earliest date."""
    return (fact.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.min("order_date").alias("order_date"),
                 F.count(F.lit(1)).alias("line_count"), *totals())
            .where(F.col("total_profit") < 0))


def ship_delay_by_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean (one place) and longest days to ship per customer region and ship mode."""
    days = ship_days()
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", "ship_mode")
                    .agg(F.count(F.lit(1)).alias("line_count"),
                         F.sum(days).alias("_days"), F.count(days).alias("_dated"),
                         F.max(days).alias("max_ship_days")))
    return (per_customer.join(customers.select("customer_id", "region"), "customer_id")
            .groupBy("region", "ship_mode")
            .agg(F.sum("line_count").alias("line_count"), F.sum("_days").alias("_days"),
                 F.sum("_dated").alias("_dated"), F.max("max_ship_days").alias("max_ship_days"))
            .select("region", "ship_mode", "line_count",
                    decimal_mean("_days", "_dated", 0, 1).alias("avg_ship_days"),
                    F.col("max_ship_days").cast("int").alias("max_ship_days")))


def discount_band_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Discount profitability bands broken down by product category."""
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_id", discount_band("discount").alias("discount_bucket"))
                   .agg(F.count(F.lit(1)).alias("order_line_count"), *totals(),
                        F.count("profit").alias("_profit_lines")))
    return (per_product.join(products.select("product_id", "category"), "product_id")
            .groupBy("category", "discount_bucket")
            .agg(F.sum("order_line_count").alias("order_line_count"),
                 *_resum("total_sales", "total_profit"),
                 F.sum("_profit_lines").alias("_profit_lines"))
            .select("category", "discount_bucket", "order_line_count", "total_sales",
                    "total_profit",
                    decimal_mean("total_profit", "_profit_lines", 2, 2).alias("avg_profit_per_line"))
            .orderBy(F.asc_nulls_last("category"), "discount_bucket"))


def category_yoy_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales per category with growth against the category's previous year present.

    Positional within each category: a missing year is skipped, not filled.
    The window runs over one row per (category, year).
    """
    per_product = (fact.where(F.col("product_id").isNotNull() & F.col("order_date").isNotNull())
                   .groupBy("product_id", F.year("order_date").alias("order_year"))
                   .agg(F.sum("sales").alias("total_sales")))
    yearly = (per_product.join(products.select("product_id", "category"), "product_id")
              .groupBy("category", "order_year")
              .agg(*_resum("total_sales")))
    w = Window.partitionBy("category").orderBy("order_year")
    return (yearly.withColumn("prev_year_sales", F.lag("total_sales").over(w))
            .withColumn("yoy_growth_pct", pct_change("total_sales", "prev_year_sales"))
            .orderBy(F.asc_nulls_last("category"), "order_year"))


def sales_star_flat_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the wide table (``sales_star_flat`` under ``target``) and return it."""
    root = target or output_root(spark)
    flat = sales_star_flat(read_fact(spark, source), read_customers(spark, source),
                           read_products(spark, source))
    path = write_table(flat, root, "sales_star_flat")
    return spark.read.parquet(path)


def region_monthly_trend_job(spark: SparkSession, source: str) -> DataFrame:
    return region_monthly_trend(read_fact(spark, source), read_customers(spark, source))


def category_monthly_trend_job(spark: SparkSession, source: str) -> DataFrame:
    return category_monthly_trend(read_fact(spark, source), read_products(spark, source))


def customer_order_history_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_order_history(read_fact(spark, source))


def top_products_job(spark: SparkSession, source: str) -> DataFrame:
    return top_products(read_fact(spark, source), read_products(spark, source))


def product_performance_job(spark: SparkSession, source: str) -> DataFrame:
    return product_performance(read_fact(spark, source), read_products(spark, source))


def loss_making_orders_job(spark: SparkSession, source: str) -> DataFrame:
    return loss_making_orders(read_fact(spark, source))


def ship_delay_by_region_job(spark: SparkSession, source: str) -> DataFrame:
    return ship_delay_by_region(read_fact(spark, source), read_customers(spark, source))


def discount_band_by_category_job(spark: SparkSession, source: str) -> DataFrame:
    return discount_band_by_category(read_fact(spark, source), read_products(spark, source))


def category_yoy_growth_job(spark: SparkSession, source: str) -> DataFrame:
    return category_yoy_growth(read_fact(spark, source), read_products(spark, source))
