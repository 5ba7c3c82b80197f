"""Reports over the stored star with all delivered lines merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.functions.measures import month_start, totals
from starsales.operators.address_history import sales_by_address_at_order_date
from starsales.operators.history import customer_dim_history
from starsales.plans.merge import latest_versions, merge_fact, qualifying_rows
from starsales.schema import DELIVERY_ORDER
from starsales.sources.star import read_customers, read_export, read_fact


def sales_by_address_at_order_date_job(spark: SparkSession, source: str) -> DataFrame:
    raw = read_export(spark, source)
    columns = ["customer_id", "order_date", "order_id", "sales", "profit"]
    fact = merge_fact(read_fact(spark, source), latest_versions(qualifying_rows(raw), ["row_id", *columns]))
    regions = customer_dim_history(read_customers(spark, source), raw, attributes=["region"])
    return sales_by_address_at_order_date(computed_once(fact.select(*columns)), regions)


def monthly_figure_sources(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Each month's lines, sales and profit by the delivery that the lines came from.

    A restated line belongs to the delivery that restated it last; stored lines that no delivery
    replaced have a null ``source_file``.  Late lines count in the month of their order.
    """
    figures = F.struct("source_file", "order_date", "sales", "profit")
    latest = computed_once(qualifying_rows(raw).groupBy("row_id")
                           .agg(F.max_by(figures, F.struct(*DELIVERY_ORDER)).alias("line")).select("row_id", "line.*"))
    kept = fact.select("row_id", F.lit(None).cast("string").alias("source_file"), "order_date", "sales", "profit").join(
        latest.select("row_id"), "row_id", "left_anti")
    return (kept.unionByName(latest).groupBy(month_start("order_date").alias("order_month"), "source_file")
            .agg(F.count("*").alias("line_count"), *totals())
            .orderBy(F.asc_nulls_last("order_month"), F.asc_nulls_first("source_file")))


def monthly_figure_sources_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_figure_sources(read_fact(spark, source), read_export(spark, source))
