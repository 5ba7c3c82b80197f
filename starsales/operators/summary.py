"""The one-record analysis summary.

Reduces all order lines to: the number of months present, the months flagged
as sales and profit outliers, the latest month with its growth rates, and the
ten worst flagged losses as ``(order_id, profit)`` records.  Two branches meet
here: the monthly series (aggregated, then scored and compared in one small
partition) and the scored lines (filtered to flagged losses, then a top-k), so
the lines never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.operators.statistics import (
    _flagged_months, _latest, _score_months, extreme_losses, monthly_totals, with_growth)
from starsales.session import output_root
from starsales.sources.star import read_fact, read_products
from starsales.sources.summary_json import write_summary_json

SUMMARY_FIELDS = ["total_months", "outlier_months_sales", "outlier_months_profit", "latest_month",
                  "latest_mom_growth_pct", "latest_yoy_growth_pct", "top_10_worst_orders"]


def analysis_summary(fact: DataFrame, k: int = 10, threshold: float = 2.0) -> DataFrame:
    """One row summarising the fact table; see the module docstring.

    With no lines: zero months, empty lists and NULL month and rates.
    """
    months = with_growth(_score_months(monthly_totals(fact), threshold))
    worst = (extreme_losses(fact, k, threshold)
             .agg(F.transform(
                 F.sort_array(F.collect_list(F.struct("profit", "row_id", "order_id"))),
                 lambda r: F.struct(r["order_id"].alias("order_id"), r["profit"].alias("profit")))
                 .alias("top_10_worst_orders")))
    record = months.agg(
        F.count(F.lit(1)).alias("total_months"),
        _flagged_months("total_sales_is_outlier").alias("outlier_months_sales"),
        _flagged_months("total_profit_is_outlier").alias("outlier_months_profit"),
        *_latest())
    return record.select(
        "total_months", "outlier_months_sales", "outlier_months_profit",
        "latest_month", "latest_mom_growth_pct", "latest_yoy_growth_pct",
        worst.scalar().alias("top_10_worst_orders"))


def analysis_summary_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Summarise the star at ``source`` and save the record as JSON at ``output``.

    ``output`` defaults to ``analysis_summary.json`` under the session's output
    root.  Returns the saved record.
    """
    target = output or f"{output_root(spark)}/analysis_summary.json"
    summary = analysis_summary(read_fact(spark, source))
    write_summary_json(summary, target)
    return spark.read.schema(summary.schema).json(target)


def executive_brief(summary: DataFrame) -> DataFrame:
    """The figures that a management report is written from, one row each, from a summary record.

    Lists are unfolded with their positions; of the worst orders, the first three.
    """
    def row(item: str, position, text=None, number=None):
        return F.struct(F.lit(item).alias("item"), position.cast("int").alias("position"),
                        (F.lit(None) if text is None else text).cast("string").alias("text_value"),
                        (F.lit(None) if number is None else number).cast("double").alias("number_value"))

    one = F.lit(1)
    single = F.array(
        row("total_months", one, number=F.col("total_months")), row("latest_month", one, text=F.col("latest_month")),
        *(row(name, one, number=F.col(name)) for name in ("latest_mom_growth_pct", "latest_yoy_growth_pct")))
    listed = lambda name: F.transform(name, lambda month, at: row(name, at + 1, text=month))
    worst = F.transform(F.slice("top_10_worst_orders", 1, 3), lambda order, at: row(
        "top_10_worst_orders", at + 1, text=order["order_id"], number=order["profit"]))
    return summary.select(F.inline(F.concat(
        single, listed("outlier_months_sales"), listed("outlier_months_profit"), worst)))


def worst_losses_with_discounts(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The summary's worst flagged losses with what they may have in common: discount and category."""
    worst = extreme_losses(fact, k)
    ranked = worst.withColumn("loss_rank", F.row_number().over(Window.orderBy("profit", "row_id")))
    # The scored lines have no product id; the few that remain fetch theirs.
    named = ranked.join(fact.select("row_id", "product_id"), "row_id").join(
        products.select("product_id", "category", "sub_category"), "product_id", "left")
    return named.select("row_id", "loss_rank", "order_id", "order_date", "category", "sub_category",
                        "sales", "discount", "profit").orderBy("loss_rank")


def executive_brief_job(spark: SparkSession, source: str) -> DataFrame:
    """Save the summary and take the brief's figures from the saved file."""
    return executive_brief(analysis_summary_job(spark, source))


def worst_losses_with_discounts_job(spark: SparkSession, source: str) -> DataFrame:
    """Save the worst losses beside the summary and return them."""
    target = f"{output_root(spark)}/worst_losses.json"
    losses = worst_losses_with_discounts(read_fact(spark, source), read_products(spark, source))
    write_summary_json(losses, target)
    return spark.read.schema(losses.schema).json(target)
