"""Refreshing the stored dashboard reports.

All twelve reports are computed from one state of the star: the three tables
are opened once, and every report plans over those same DataFrames, so they
share one listing of the stored files.  Each refresh writes a new snapshot
folder holding one table per report, and only when every table is written
does it add the snapshot's manifest.  Readers take the newest snapshot with a
manifest, so a failed refresh leaves the previous reports readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.operators import reports
from starsales.session import checkpoint_root, output_root
from starsales.sources.star import Star, read_star, table_path, write_table

MANIFEST = "manifest.json"


def dashboard_reports(star: Star) -> dict[str, DataFrame]:
    """The twelve dashboard reports over one state of the star.

    Three aggregates feed two reports each (the monthly series, per-product
    and per-customer totals); they are computed once and saved to the
    session's checkpoint folder, so the fact is aggregated nine times, not
    twelve.
    """
    fact, cust, prod = star.fact, star.customers, star.products
    checkpoint_root(fact.sparkSession)
    trend = reports.monthly_sales_trend(fact).checkpoint(eager=True)
    per_product = reports.product_totals(fact).checkpoint(eager=True)
    per_customer = reports.customer_totals(fact).checkpoint(eager=True)
    return {
        "monthly_sales_trend": trend,
        "mom_sales_growth": reports.mom_sales_growth_from(
            trend.select("order_month", "total_sales")),
        "category_margin": reports.category_margin_from(per_product, prod),
        "subcategory_margin": reports.subcategory_margin_from(per_product, prod),
        "regional_performance": reports.regional_performance(fact, cust),
        "region_category_performance": reports.region_category_performance(fact, cust, prod),
        "segment_performance": reports.segment_performance_from(per_customer, cust),
        "top_customers": reports.top_customers_from(per_customer, cust),
        "loss_making_lines": reports.loss_making_lines(fact, prod),
        "discount_profitability": reports.discount_profitability(fact),
        "ship_mode_performance": reports.ship_mode_performance(fact),
        "year_category_sales": reports.year_category_sales(fact, prod),
    }


def refresh_dashboard_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Recompute every report from the star at ``source`` into a new snapshot under ``target``.

    Returns the snapshot's manifest: one row per report with its stored row count.
    """
    snapshot = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    folder = f"{target.rstrip('/')}/{snapshot}"
    star = read_star(spark, source)
    counts = []
    for name, report in dashboard_reports(star).items():
        path = write_table(report, folder, name)
        counts.append((name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(counts, "report_name string, row_count bigint")
    manifest.coalesce(1).write.mode("overwrite").json(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).json(f"{folder}/{MANIFEST}")


def latest_snapshot(spark: SparkSession, target: str) -> str | None:
    """Folder of the newest snapshot that has a manifest, or None."""
    try:
        manifests = (spark.read.schema("report_name string, row_count bigint")
                     .json(f"{target.rstrip('/')}/*/{MANIFEST}")
                     .select(F.col("_metadata.file_path").alias("path")))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    newest = manifests.agg(F.max("path")).first()[0]
    if newest is None:
        return None
    return newest[:newest.rindex(f"/{MANIFEST}")]


def read_dashboard_reports(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The reports of the newest complete snapshot under ``target``."""
    folder = latest_snapshot(spark, target)
    if folder is None:
        return {}
    names = [r[0] for r in spark.read.json(f"{folder}/{MANIFEST}").select("report_name").collect()]
    return {name: spark.read.parquet(table_path(folder, name)) for name in names}


def refresh_dashboard_reports_job(spark: SparkSession, source: str) -> DataFrame:
    return refresh_dashboard_reports(spark, source, f"{output_root(spark)}/dashboard")
