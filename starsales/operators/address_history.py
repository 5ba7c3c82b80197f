"""Crediting sales to the region a customer belonged to when they ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsales.functions.measures import margin_pct, totals
from starsales.schema import TOTAL


def region_by_order_date(days: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``region`` to rows with one ``customer_id`` and ``order_date`` each.

    ``history`` has the customers' dated versions.  The last version that had begun by the order date
    counts; before all of them, and without a date, the first.  Customers without a version drop out.

    Both sides are cut to one row per customer and day before they meet, so an account with any number
    of lines and moves is a few thousand rows, which one ordered pass puts in place.
    """
    begun = (history.groupBy("customer_id", F.to_date("valid_from").alias("order_date"))
             .agg(F.max_by(F.struct("region"), "version").alias("address"),
                  F.max(F.when(F.col("version") == 1, F.struct("region"))).alias("first_address"))
             .withColumn("ordered", F.lit(False)))
    rows = begun.unionByName(days.withColumn("ordered", F.lit(True)), allowMissingColumns=True)
    customer = Window.partitionBy("customer_id")
    so_far = customer.orderBy(F.asc_nulls_first("order_date"), "ordered")
    found = F.coalesce(F.when(F.col("order_date").isNotNull(), F.last("address", ignorenulls=True).over(so_far)),
                       F.max("first_address").over(customer))
    return (rows.where("customer_id is not null").withColumn("found", found)
            .where(F.col("ordered") & F.col("found").isNotNull())
            .select(*days.columns, F.col("found.region").alias("region")))


def sales_by_address_at_order_date(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Orders, buyers, totals and margin per region, by the customers' addresses on the order dates.

    A customer who moved counts in each region they bought from.  ``fact`` is read twice.
    """
    days = region_by_order_date(fact.groupBy("customer_id", "order_date").agg(*totals()), history)
    sales = days.groupBy("region").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        *(F.sum(c).cast(TOTAL).alias(c) for c in ("total_sales", "total_profit")))
    # Customer and day together keep a key account's orders apart in the join.
    placed = days.select("customer_id", F.col("order_date").alias("day"), F.struct("region").alias("of"))
    orders = (fact.where("order_id is not null").select("customer_id", "order_date", "order_id").distinct()
              .join(placed.withColumnRenamed("customer_id", "buyer"),
                    (F.col("customer_id") == F.col("buyer")) & F.col("order_date").eqNullSafe(F.col("day")))
              .groupBy("of").agg(F.count_distinct("order_id").alias("order_count")))
    return (sales.join(orders, F.col("region").eqNullSafe(F.col("of.region")), "left")
            .select("region", F.coalesce("order_count", F.lit(0)).alias("order_count"), "customer_count",
                    "total_sales", "total_profit", margin_pct("total_profit", "total_sales").alias("profit_margin_pct"))
            .orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_last("region")))
