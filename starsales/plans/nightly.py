"""The nightly run: merge the delivered export, then rebuild everything that is read from the star."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.operators.summary import analysis_summary
from starsales.plans.merge import upsert_export_into_star
from starsales.plans.refresh import dashboard_reports
from starsales.schema import STAR_TABLES, TOTAL
from starsales.session import output_root
from starsales.sources.star import read_star, read_table, write_table
from starsales.sources.summary_json import write_summary_json

PUBLISHED = "published"


def nightly_refresh(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge the export stored at ``source`` into its star, and rebuild reports and summary from it.

    A run writes a folder of its own under ``target``.  The list of its tables is
    written last, so a failed run leaves the previous results as the newest
    published ones.  Returns that list with each table's rows and sales.
    """
    folder = f"{target.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    upsert_export_into_star(spark, source, folder)
    star = read_star(spark, folder)
    reports = dashboard_reports(star)
    for name, report in reports.items():
        write_table(report, folder, name)
    write_summary_json(analysis_summary(star.fact), f"{folder}/analysis_summary.json")

    def figures(name: str) -> DataFrame:
        table = read_table(spark, folder, name)
        sales = next((c for c in ("total_sales", "sales") if c in table.columns), None)
        return table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                         (F.sum(sales) if sales else F.max(F.lit(None))).cast(TOTAL).alias("total_sales"))

    listed = spark.createDataFrame([("analysis_summary", 1, None)], "table_name string, row_count bigint, total_sales decimal(20,2)")
    for name in (*STAR_TABLES, *reports):
        listed = listed.union(figures(name))
    return spark.read.parquet(write_table(listed.coalesce(1), folder, PUBLISHED))


def nightly_refresh_job(spark: SparkSession, source: str) -> DataFrame:
    return nightly_refresh(spark, source, f"{output_root(spark)}/nightly")
