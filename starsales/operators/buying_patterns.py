"""What customers buy together and next, and for how long they keep buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.functions.measures import month_start, rounded_ratio
from starsales.schema import TOTAL
from starsales.sources.star import read_fact, read_products


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much oftener than chance they do.

    ``lift`` compares the shared orders with what independent products would
    share; above 1 is more often than chance.  A product counts once per order,
    and lines without an order or product id are ignored.  ``product_a`` is the
    smaller id.
    """
    baskets = fact.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("order_id").cast("double").alias("n")).scalar()
    per_product = baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("orders"))
    a, b = (baskets.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = (a.join(b, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("order_count")))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.withColumnsRenamed({"product_id": f"product_{side}", "orders": f"orders_{side}"}),
                           f"product_{side}")
    return pairs.select("product_a", "product_b", "order_count",
                        (F.col("order_count") * orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


def customer_retention_cohorts(fact: DataFrame) -> DataFrame:
    """For customers won in each month, how many buy again in each later month, and for how much.

    A customer belongs to the month of their first dated line.  Lines are first
    reduced to one row per customer and month, so a key account weighs no more
    than any other.
    """
    monthly = (fact.where("customer_id is not null and order_date is not null")
               .groupBy("customer_id", month_start("order_date").alias("month")).agg(F.sum("sales").alias("sales")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (monthly.withColumn("cohort_month", first)
              .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("sales").cast(TOTAL).alias("total_sales")))
    # All of a cohort's customers are active in its first month.
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    rounded_ratio(F.col("active_customers"), F.col("cohort_size"), 2, factor=100).alias("retention_pct"),
                    "total_sales")
            .orderBy("cohort_month", "months_since"))


def next_product_sequences(fact: DataFrame, products: DataFrame) -> DataFrame:
    """What kind of product customers buy on their next day of buying after each product, and how soon.

    One row per product and sub-category that followed it: in how many of the ``purchase_count`` days on
    which a customer bought the product and came back later (``followed_count``, ``followed_pct``), how much
    oftener than after any purchase (``lift``), and after how many days (``median_days``).  A product counts
    once per customer and day.  Lines without a customer, date or stored product are ignored.

    Days meet the next day's sub-categories, of which there are few, rather than its products.  So an account
    that buys thousands of products a day adds no more than a few rows for each of them.
    """
    bought = computed_once(fact.where("customer_id is not null and order_date is not null")
                           .select("customer_id", "order_date", "product_id").distinct()
                           .join(products.select("product_id", "sub_category"), "product_id"))
    days = bought.groupBy("customer_id", "order_date").agg(F.collect_set("sub_category").alias("kinds"))
    in_turn = Window.partitionBy("customer_id").orderBy("order_date")
    returns = computed_once(days.select(
        "customer_id", "order_date", F.lead("kinds").over(in_turn).alias("next_kinds"),
        F.date_diff(F.lead("order_date").over(in_turn), "order_date").alias("days")).where("days is not null"))
    every = returns.agg(F.count("*").cast("double").alias("n")).scalar()
    usual = (returns.select(F.explode("next_kinds").alias("next_sub_category"))
             .groupBy("next_sub_category").agg(F.count("*").alias("usual_count")))
    followed = bought.join(returns, ["customer_id", "order_date"])
    purchases = followed.groupBy("product_id").agg(F.count("*").alias("purchase_count"))
    return (followed.select("product_id", F.explode("next_kinds").alias("next_sub_category"), "days")
            .groupBy("product_id", "next_sub_category")
            .agg(F.count("*").alias("followed_count"), F.median("days").alias("median_days"))
            .join(purchases, "product_id").join(usual, "next_sub_category")
            .select("product_id", "next_sub_category", "purchase_count", "followed_count",
                    rounded_ratio(F.col("followed_count"), F.col("purchase_count"), 2, factor=100).alias("followed_pct"),
                    (F.col("followed_count") * every / (F.col("purchase_count") * F.col("usual_count"))).alias("lift"),
                    "median_days"))


def products_bought_together_job(spark: SparkSession, source: str) -> DataFrame:
    return products_bought_together(read_fact(spark, source))


def customer_retention_cohorts_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_retention_cohorts(read_fact(spark, source))


def next_product_sequences_job(spark: SparkSession, source: str) -> DataFrame:
    return next_product_sequences(read_fact(spark, source), read_products(spark, source))
