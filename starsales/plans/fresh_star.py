"""What a freshly loaded star shows: quick checks, and how regions are credited."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.operators import reports
from starsales.operators.modelling import build_dim_customers, conform_sales_export
from starsales.plans.load import load_export_with_quarantine, quarantine_split
from starsales.schema import TOTAL
from starsales.session import scratch_dir
from starsales.sources.star import Star, read_export, read_star


def smoke_reports(star: Star) -> DataFrame:
    """Three quick checks of a star as one table: by month, by category and by region."""
    columns = {"order_count": "bigint", "total_sales": TOTAL, "total_profit": TOTAL, "profit_margin_pct": "decimal(20,2)"}

    def check(name: str, report: DataFrame, group, *unused: str) -> DataFrame:
        return report.select(F.lit(name).alias("check_name"), group.alias("group_value"), *(
            (F.lit(None) if c in unused else F.col(c)).cast(kind).alias(c) for c, kind in columns.items()))

    trend = reports.monthly_sales_trend(star.fact)
    return (check("1. Monthly Sales Trend", trend, F.date_format("order_month", "yyyy-MM-dd"))
            .union(check("2. Profit Margin by Category", reports.category_margin(star.fact, star.products),
                         F.col("category"), "order_count"))
            .union(check("3. Regional Performance", reports.regional_performance(star.fact, star.customers),
                         F.col("region"), "profit_margin_pct")))


def region_credit_shift(raw: DataFrame) -> DataFrame:
    """Sales by the region a customer is stored under and the region each line was delivered to.

    A star keeps one address per customer, the first one delivered.  Where the
    two regions differ, the regional report credits the sales elsewhere.
    """
    kept, _ = quarantine_split(raw, checkpoint=True)
    customers = build_dim_customers(kept).select("customer_id", F.col("region").alias("stored_region"))
    per_customer = (conform_sales_export(kept).where("customer_id is not null")
                    .groupBy("customer_id", F.col("region").alias("delivered_region"))
                    .agg(F.count("*").alias("line_count"), F.sum("sales").alias("sales"), F.sum("profit").alias("profit")))
    return (per_customer.join(customers, "customer_id").groupBy("stored_region", "delivered_region")
            .agg(F.sum("line_count").alias("line_count"), F.sum("sales").cast(TOTAL).alias("total_sales"),
                 F.sum("profit").cast(TOTAL).alias("total_profit")))


def smoke_reports_job(spark: SparkSession, source: str) -> DataFrame:
    """Load the export into a fresh star, then check what was stored."""
    target = scratch_dir(spark, "smoke-star")
    load_export_with_quarantine(spark, read_export(spark, source), target)
    return smoke_reports(read_star(spark, target))


def region_credit_shift_job(spark: SparkSession, source: str) -> DataFrame:
    return region_credit_shift(read_export(spark, source))
