"""The current dashboard reports, each under a fixed name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.session import output_root
from starsales.sources.star import published_together, read_table, table_path, write_table

REPORTS = ("monthly_sales_trend", "mom_sales_growth", "category_margin", "subcategory_margin", "regional_performance",
           "region_category_performance", "segment_performance", "top_customers", "loss_making_lines",
           "discount_profitability", "ship_mode_performance", "year_category_sales")


def current_snapshot(snapshots: DataFrame) -> DataFrame:
    """The stored rows of the newest refresh that holds all twelve reports.

    A refresh that stopped half-way doesn't count, however new it is.
    """
    known = snapshots.where(F.col("report_name").isin(*REPORTS))
    newest = (known.groupBy("snapshot_id").agg(F.count_distinct("report_name").alias("reports"))
              .where(F.col("reports") == len(REPORTS)).select(F.max("snapshot_id")))
    return known.where(F.col("snapshot_id") == newest.scalar())


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], target: str) -> None:
    """Store each report as ``<target>/<name>.parquet``, all taking the place of the earlier ones together.

    Dashboards read these fixed names.  A failed run leaves the earlier reports readable.
    """
    with published_together(spark, target) as folder:
        for name, report in reports.items():
            write_table(report, folder, name)


def publish_current_dashboard(spark: SparkSession, snapshots: DataFrame, target: str) -> DataFrame:
    """Publish the newest complete refresh and return its rows; without one, nothing is published."""
    current = current_snapshot(snapshots)
    if current.isEmpty():
        return current
    publish_reports(spark, {name: current.where(F.col("report_name") == name) for name in REPORTS}, target)
    return spark.read.parquet(*(table_path(target, name) for name in REPORTS))


def current_dashboard_job(spark: SparkSession, source: str) -> DataFrame:
    return publish_current_dashboard(spark, read_table(spark, source, "dashboard_snapshots"), f"{output_root(spark)}/current_dashboard")
