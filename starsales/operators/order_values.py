"""Quantiles of order value for any span of months, from one small summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.measures import month_start
from starsales.session import output_root
from starsales.sources.star import read_fact, write_table

#: Size of a summary: ranks read from it are off by about 0.1 % of the orders.
SKETCH_SIZE = 4096
QUANTILES = {"p10_value": 0.10, "median_value": 0.50, "p90_value": 0.90, "p99_value": 0.99}


def monthly_order_values(fact: DataFrame) -> DataFrame:
    """``order_month``, ``order_count`` and ``values``, a mergeable summary of the month's order values.

    An order's value is the sum of its lines' sales, and its month that of its earliest line.  Orders
    without an id, a date or any sales are left out.
    """
    orders = (fact.where("order_id is not null").groupBy("order_id")
              .agg(F.sum("sales").cast("double").alias("value"), month_start(F.min("order_date")).alias("order_month"))
              .where("value is not null and order_month is not null"))
    return orders.groupBy("order_month").agg(F.count("*").alias("order_count"),
                                             F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("values"))


def order_value_quantiles(monthly: DataFrame, *span: str) -> DataFrame:
    """The order count and value quantiles of the months in ``monthly`` together, or for each ``span``.

    ``monthly`` has the rows of ``monthly_order_values`` for the months wanted; order lines aren't needed.
    """
    merged = monthly.groupBy(*span).agg(F.sum("order_count").alias("order_count"),
                                        F.kll_merge_agg_double("values", F.lit(SKETCH_SIZE)).alias("values"))
    return merged.where("order_count > 0").select(
        *span, "order_count", *(F.kll_sketch_get_quantile_double("values", F.lit(q)).alias(c) for c, q in QUANTILES.items()))


def order_values_by_span(monthly: DataFrame) -> DataFrame:
    """Quantiles for every calendar month, every calendar year and all time."""
    spans = F.array(F.struct(F.lit("month").alias("span"), F.col("order_month").alias("span_start")),
                    F.struct(F.lit("year").alias("span"), F.trunc("order_month", "year").alias("span_start")),
                    F.struct(F.lit("all").alias("span"), F.lit(None).cast("date").alias("span_start")))
    return (order_value_quantiles(monthly.select("order_count", "values", F.inline(spans)), "span", "span_start")
            .orderBy("span", "span_start"))


def order_value_quantiles_job(spark: SparkSession, source: str) -> DataFrame:
    """Store the monthly summaries and answer all spans from them alone."""
    monthly = write_table(monthly_order_values(read_fact(spark, source)), f"{output_root(spark)}/order_values", "monthly_order_values")
    return order_values_by_span(spark.read.parquet(monthly))
