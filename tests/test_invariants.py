"""Laws that hold across operators, and the shape of their physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starsales.operators import breakdowns, history, reports, statistics
from starsales.sources.star import read_export, read_star
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return read_star(spark, data_dir("sf0.01"))


def total(df, col="total_sales"):
    return df.agg(F.sum(col)).first()[0]


def test_totals_agree_across_reports(star):
    fact, cust, prod = star.fact, star.customers, star.products
    every_line = total(fact, "sales")
    for df in (reports.monthly_sales_trend(fact), reports.discount_profitability(fact),
               reports.ship_mode_performance(fact)):
        assert total(df) == every_line
    joined_products = total(fact.join(prod.select("product_id"), "product_id"), "sales")
    for df in (reports.category_margin(fact, prod), reports.subcategory_margin(fact, prod),
               breakdowns.category_monthly_trend(fact, prod)):
        assert total(df) == joined_products
    joined_customers = total(fact.join(cust.select("customer_id"), "customer_id"), "sales")
    for df in (reports.regional_performance(fact, cust), reports.segment_performance(fact, cust),
               breakdowns.region_monthly_trend(fact, cust)):
        assert total(df) == joined_customers


def test_results_survive_repartitioning(star):
    shuffled = star.fact.repartition(13, "row_id")
    for build in (lambda f: reports.regional_performance(f, star.customers),
                  lambda f: reports.top_customers(f, star.customers),
                  lambda f: statistics.monthly_growth(f)):
        assert build(shuffled).collect() == build(star.fact).collect()


def test_line_scores_are_standardised(star):
    scored = statistics.line_profit_outliers(star.fact)
    stats = scored.agg(F.avg("profit_zscore"), F.stddev_samp("profit_zscore")).first()
    assert stats[0] == pytest.approx(0.0, abs=1e-9) and stats[1] == pytest.approx(1.0, rel=1e-9)


def test_extreme_losses_are_loss_lines(star):
    worst = {r.row_id for r in statistics.extreme_losses(star.fact).collect()}
    losses = {r.row_id for r in star.fact.where(F.col("profit") < 0).select("row_id").collect()}
    assert worst and worst <= losses


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(star):
    text = plan(reports.loss_making_lines(star.fact, star.products))
    assert "LessThan(profit,0.00)" in text
    text = plan(reports.category_margin(star.fact, star.products))
    assert "ReadSchema: struct<product_id:string,sales:decimal(10,2),profit:decimal(10,2)>" in text


def test_top_k_and_single_statistics_scan(star):
    assert "TakeOrderedAndProject" in plan(reports.top_customers(star.fact, star.customers))
    assert "TakeOrderedAndProject" in plan(statistics.extreme_losses(star.fact))
    scored = plan(statistics.line_profit_outliers(star.fact))
    assert scored.count("Subquery subquery") == 2 and "Window" not in scored


def test_history_windows_only_within_chunks(spark, star):
    raw = read_export(spark, data_dir("sf0.01"))
    text = plan(history.customer_dim_history(star.customers, raw, checkpoint=False))
    row_level = [line for line in text.split("\n") if "lag(attrs#" in line]
    assert row_level
    for line in row_level:
        spec = line.split("lag(attrs#")[1].split("windowspecdefinition(")[1]
        assert spec.startswith("customer_id#") and spec.split(", ")[1].startswith("chunk#")
