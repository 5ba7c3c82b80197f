"""Outlier and growth statistics over the order lines.

Two series are scored:

* the monthly series (one row per calendar month with lines), small enough that
  its ordered windows and whole-series statistics run in one partition after
  the aggregation, and
* the lines themselves (or per-customer totals), which are never moved: their
  mean and deviation are one global aggregate attached as a scalar subquery.

Growth is positional: rates compare a row with the row one or twelve places
earlier in month order, so after a month without lines "previous month" is the
previous month present and "a year earlier" is twelve rows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.functions.measures import month_start, totals
from starsales.functions.zscore import with_group_zscore, with_zscore
from starsales.schema import TOTAL
from starsales.session import checkpoint_root
from starsales.sources.star import read_customers, read_fact

LINE_COLUMNS = ["row_id", "order_id", "order_date", "sales", "discount", "profit"]


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Exact sales and profit per calendar month of ``order_date``.

    Months without lines give no row and are not filled; lines without a date
    form one row with a NULL month.  Sorted by month, NULL last.
    """
    return (fact.groupBy(month_start("order_date").alias("order_month")).agg(*totals())
            .orderBy(F.asc_nulls_last("order_month")))


def _score_months(monthly: DataFrame, threshold: float = 2.0) -> DataFrame:
    scored = with_group_zscore(monthly, "total_sales", [], threshold)
    return with_group_zscore(scored, "total_profit", [], threshold)


def monthly_outliers(fact: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Flag months whose sales or profit lie more than ``threshold`` deviations out.

    Sales and profit are scored independently against all month rows, with no
    trend or seasonal adjustment.
    """
    return (_score_months(monthly_totals(fact), threshold)
            .orderBy(F.asc_nulls_last("order_month")))


def _growth_rate(x, lag_rows: int, w):
    base = F.lag(x, lag_rows).over(w)
    return F.when(base != 0, (x / base - F.lit(1.0)) * F.lit(100.0))


def with_growth(monthly: DataFrame) -> DataFrame:
    """Add unrounded ``mom_growth_pct`` and ``yoy_growth_pct`` to a monthly series.

    Rates are ``(x / x_n - 1) * 100`` with ``x`` the month's sales as a double
    and ``x_n`` the sales one or twelve rows earlier; NULL without such a row,
    with a NULL value or a zero base.
    """
    w = Window.orderBy(F.asc_nulls_last("order_month"))
    x = F.col("total_sales").cast("double")
    return (monthly.withColumn("mom_growth_pct", _growth_rate(x, 1, w))
                   .withColumn("yoy_growth_pct", _growth_rate(x, 12, w)))


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year sales growth, counting back by rows."""
    return with_growth(monthly_totals(fact)).orderBy(F.asc_nulls_last("order_month"))


def line_profit_outliers(fact: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Score every line's profit against all lines; no line is dropped."""
    return with_zscore(fact.select(*LINE_COLUMNS), "profit", threshold=threshold)


def extreme_losses(fact: DataFrame, k: int = 10, threshold: float = 2.0) -> DataFrame:
    """The ``k`` worst loss-making lines among the flagged profit outliers.

    Lines are scored against all lines first, then filtered, so a positive
    outlier never appears and fewer than ``k`` rows may qualify.  Worst first,
    ties by ``row_id``.
    """
    return (line_profit_outliers(fact, threshold)
            .where(F.col("profit_is_outlier") & (F.col("profit") < 0))
            .orderBy(F.asc("profit"), F.asc("row_id"))
            .limit(k))


def _month_text(c: str = "order_month"):
    return F.date_format(F.col(c), "yyyy-MM")


def _flagged_months(flag: str):
    listed = F.when(F.col(flag) & F.col("order_month").isNotNull(), _month_text())
    return F.sort_array(F.collect_list(listed))


def outlier_months(fact: DataFrame, threshold: float = 2.0) -> DataFrame:
    """One row: the ``yyyy-MM`` months flagged by sales and by profit, ascending."""
    return (_score_months(monthly_totals(fact), threshold)
            .agg(_flagged_months("total_sales_is_outlier").alias("outlier_months_sales"),
                 _flagged_months("total_profit_is_outlier").alias("outlier_months_profit")))


def _latest() -> list:
    """The latest dated month's text and rounded rates, as aggregate columns.

    Months are unique, so the row with the greatest non-null month is unique;
    a NULL month never wins.
    """
    latest = F.max_by(
        F.struct(_month_text().alias("month"),
                 F.bround("mom_growth_pct", 2).alias("mom"),
                 F.bround("yoy_growth_pct", 2).alias("yoy")),
        F.when(F.col("order_month").isNotNull(), F.col("order_month")))
    return [latest["month"].alias("latest_month"),
            latest["mom"].alias("latest_mom_growth_pct"),
            latest["yoy"].alias("latest_yoy_growth_pct")]


def latest_growth(fact: DataFrame) -> DataFrame:
    """One row: the latest month present and its growth rates to two places.

    The latest month counts even if it is incomplete.  Rates are rounded half
    to even; with no lines every column is NULL.
    """
    return with_growth(monthly_totals(fact)).agg(*_latest())


def customer_sales_outliers(fact: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Flag customers whose total sales lie more than ``threshold`` deviations out.

    From the fact alone, so customers missing from the dimension count.  The
    per-customer totals feed both the scores and their mean and deviation, so
    they are computed once and saved to the session's checkpoint folder
    rather than aggregating the fact twice.
    """
    per_customer = (fact.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("line_count"),
                         F.sum("sales").cast(TOTAL).alias("total_sales")))
    checkpoint_root(fact.sparkSession)
    return with_zscore(per_customer.checkpoint(eager=True), "total_sales", threshold=threshold)


def region_month_outliers(fact: DataFrame, customers: DataFrame,
                          threshold: float = 2.0) -> DataFrame:
    """Flag months whose sales in a customer region stand out from that region's months.

    Lines are credited to their customer's stored region.  Each region's months
    are scored against that region's own mean and deviation.
    """
    per_customer_month = (fact.where(F.col("customer_id").isNotNull()
                                     & F.col("order_date").isNotNull())
                          .groupBy("customer_id", month_start("order_date").alias("order_month"))
                          .agg(F.sum("sales").alias("total_sales")))
    per_region_month = (per_customer_month
                        .join(customers.select("customer_id", "region"), "customer_id")
                        .groupBy("region", "order_month")
                        .agg(F.sum("total_sales").cast(TOTAL).alias("total_sales")))
    return (with_group_zscore(per_region_month, "total_sales", ["region"], threshold)
            .orderBy(F.asc_nulls_last("region"), "order_month"))


def monthly_totals_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_totals(read_fact(spark, source))


def monthly_outliers_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_outliers(read_fact(spark, source))


def monthly_growth_job(spark: SparkSession, source: str) -> DataFrame:
    return monthly_growth(read_fact(spark, source))


def line_profit_outliers_job(spark: SparkSession, source: str) -> DataFrame:
    return line_profit_outliers(read_fact(spark, source))


def extreme_losses_job(spark: SparkSession, source: str) -> DataFrame:
    return extreme_losses(read_fact(spark, source))


def outlier_months_job(spark: SparkSession, source: str) -> DataFrame:
    return outlier_months(read_fact(spark, source))


def latest_growth_job(spark: SparkSession, source: str) -> DataFrame:
    return latest_growth(read_fact(spark, source))


def customer_sales_outliers_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_sales_outliers(read_fact(spark, source))


def region_month_outliers_job(spark: SparkSession, source: str) -> DataFrame:
    return region_month_outliers(read_fact(spark, source), read_customers(spark, source))
