"""Forecasting the coming months' sales from the monthly series.

Extends the growth figures: each coming month is forecast as the same
calendar month one year earlier, scaled by the series' recent year-over-year
growth.  That growth is the median, over the last twelve calendar months, of
each month's sales against the same month a year before (months missing in
either year are skipped), so one unusual month or a month without lines does
not distort it.  Seasonality comes from last year, the level from the recent
growth.  A base month without lines falls back to the mean of the last twelve
months present, scaled the same way.

Everything runs after the monthly aggregation, over one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.operators.statistics import monthly_totals
from starsales.schema import TOTAL
from starsales.sources.star import read_fact


def monthly_sales_forecast(fact: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast sales for the ``horizon`` months after the latest month present.

    Columns: ``forecast_month``, ``base_month`` (the same month a year
    earlier), ``base_sales``, ``growth_factor`` and ``forecast_sales``.
    """
    months = monthly_totals(fact).where(F.col("order_month").isNotNull())
    latest = months.agg(F.max("order_month").alias("latest"))
    year_before = months.select(F.add_months("order_month", 12).alias("order_month"),
                                F.col("total_sales").alias("year_before_sales"))
    newest = latest.scalar()
    recent = (months.join(year_before, "order_month")
              .where((F.col("order_month") > F.add_months(newest, -12))
                     & (F.col("year_before_sales") != 0))
              .agg(F.median(F.col("total_sales").cast("double")
                            / F.col("year_before_sales").cast("double")).alias("growth")))
    recent_mean = (months.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("order_month"))))
                   .where(F.col("_rank") <= 12).agg(F.avg("total_sales").alias("recent_mean")))
    summary = latest.select("latest", recent.scalar().alias("growth"), recent_mean.scalar().alias("recent_mean"))
    ahead = (summary.where(F.col("latest").isNotNull())
             .select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "latest",
                     F.coalesce("growth", F.lit(1.0)).alias("growth_factor"), "recent_mean")
             .withColumn("forecast_month", F.add_months("latest", F.col("step")))
             .withColumn("base_month", F.add_months("forecast_month", -12)))
    joined = ahead.join(months.select(F.col("order_month").alias("base_month"),
                                      F.col("total_sales").alias("base_sales")),
                        "base_month", "left")
    base = F.coalesce(F.col("base_sales").cast("double"), F.col("recent_mean").cast("double"))
    return (joined.select("forecast_month", "base_month", "base_sales", "growth_factor",
                          F.round(base * F.col("growth_factor"), 2).cast(TOTAL).alias("forecast_sales"))
            .orderBy("forecast_month"))


def monthly_sales_forecast_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_sales_forecast(read_fact(spark, source))
