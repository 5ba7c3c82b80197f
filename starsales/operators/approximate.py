"""Cheap distinct counts for dashboards, with exact sales.

An exact distinct count must shuffle every distinct (group, value) pair.  These
operators estimate instead, with mergeable HyperLogLog sketches (exact-list
mode while a group is small, HLL buckets beyond) that aggregate
partially on every map task, so only one small sketch per group and task
crosses the network.  Estimates stay well within 5% of the exact count
(relative standard error about 0.8% at the precision used).  Where the
pre-aggregation a join needs anyway already yields one row per counted value,
the count is exact at no extra cost, and is returned exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.measures import month_start
from starsales.schema import TOTAL
from starsales.sources.star import read_customers, read_fact

# log2 of the number of HLL buckets in a sketch (14: error about 0.8%).
SKETCH_LG_K = 14


def approx_monthly_order_count(fact: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct orders and exact sales per calendar month."""
    return (fact.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k))
                 .alias("order_count_estimate"),
                 F.sum("sales").cast(TOTAL).alias("total_sales"))
            .orderBy(F.asc_nulls_last("order_month")))


def approx_regional_reach(fact: DataFrame, customers: DataFrame,
                          lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct orders, buyers and exact sales per customer region.

    Lines get their region first, so each task keeps one sketch of orders and
    one of buyers per region, and only these travel.
    """
    return (fact.where(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "sales")
            .join(customers.select("customer_id", "region"), "customer_id")
            .groupBy("region")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("order_count_estimate"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).alias("customer_count_estimate"),
                 F.sum("sales").cast(TOTAL).alias("total_sales")))


def approx_segment_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyers and exact sales per customer segment and month.

    The fact is reduced to one row per (customer, month) before the join; the
    buyer count per (segment, month) is then a plain row count, exact.
    """
    per_customer_month = (fact.where(F.col("customer_id").isNotNull()
                                     & F.col("order_date").isNotNull())
                          .groupBy("customer_id", month_start("order_date").alias("order_month"))
                          .agg(F.sum("sales").alias("total_sales")))
    return (per_customer_month.join(customers.select("customer_id", "segment"), "customer_id")
            .groupBy("segment", "order_month")
            .agg(F.count(F.lit(1)).alias("customer_count_estimate"),
                 F.sum("total_sales").cast(TOTAL).alias("total_sales")))


def approx_monthly_order_count_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_monthly_order_count(read_fact(spark, source))


def approx_regional_reach_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_regional_reach(read_fact(spark, source), read_customers(spark, source))


def approx_segment_customers_job(spark: SparkSession, source: str) -> DataFrame:
    return approx_segment_customers(read_fact(spark, source), read_customers(spark, source))
