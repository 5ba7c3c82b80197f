"""Approximate counts against exact ones, the loss model on held-out lines, and the forecast."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from starsales.operators import approximate, forecast, risk
from starsales.sources.star import read_customers, read_fact
from tests.compare import duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_five_percent(spark, folder):
    source = data_dir(folder)
    fact, customers = read_fact(spark, source), read_customers(spark, source)

    def close(estimate, exact):
        return abs(estimate - exact) <= 0.05 * exact

    got = {r.order_month: r.order_count_estimate
           for r in approximate.approx_monthly_order_count(fact).collect()}
    _, exact = duckdb_rows("SELECT CAST(date_trunc('month', order_date) AS DATE), "
                           "count(DISTINCT order_id) FROM fact_orders GROUP BY 1", source)
    assert len(got) == len(exact) and all(close(got[m], n) for m, n in exact)

    got = {r.region: r for r in approximate.approx_regional_reach(fact, customers).collect()}
    _, exact = duckdb_rows("SELECT c.region, count(DISTINCT f.order_id), count(DISTINCT f.customer_id), "
                           "CAST(sum(f.sales) AS DECIMAL(20,2)) FROM fact_orders f "
                           "JOIN dim_customers c USING (customer_id) GROUP BY 1", source)
    assert len(got) == len(exact)
    for region, orders, buyers, sales in exact:
        r = got[region]
        assert close(r.order_count_estimate, orders) and close(r.customer_count_estimate, buyers)
        assert r.total_sales == sales

    got = {(r.segment, r.order_month): r.customer_count_estimate
           for r in approximate.approx_segment_customers(fact, customers).collect()}
    _, exact = duckdb_rows("SELECT c.segment, CAST(date_trunc('month', order_date) AS DATE), "
                           "count(DISTINCT f.customer_id) FROM fact_orders f "
                           "JOIN dim_customers c USING (customer_id) WHERE order_date IS NOT NULL "
                           "GROUP BY 1, 2", source)
    assert len(got) == len(exact) and all(close(got[(s, m)], n) for s, m, n in exact)


def test_loss_model_ranks_held_out_lines(spark, scratch):
    source = data_dir("sf0.01")
    scored = risk.loss_risk_model(spark, source, scratch)
    fact = read_fact(spark, source)
    period = fact.where(F.year("order_date") == 2021)
    assert scored.count() == period.count() == scored.select("row_id").distinct().count()
    assert scored.where((F.col("loss_probability") < 0) | (F.col("loss_probability") > 1)
                        | F.col("loss_probability").isNull()).count() == 0
    labelled = scored.join(period.where(F.col("profit").isNotNull())
                           .select("row_id", (F.col("profit") < 0).cast("double").alias("label")),
                           "row_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="loss_probability",
                                        labelCol="label").evaluate(labelled)
    assert auc >= 0.80
    assert os.path.isdir(os.path.join(scratch, "loss_model"))
    again = risk.score_with_stored_model(spark, os.path.join(scratch, "loss_model"), source,
                                         dt.date(2021, 1, 1), dt.date(2022, 1, 1))
    first = {r.row_id: r.loss_probability for r in scored.collect()}
    assert {r.row_id: r.loss_probability for r in again.collect()} == pytest.approx(first)


def add_months(d, n):
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def monthly_sales(source, before=None):
    where = f"WHERE order_date < DATE '{before}'" if before else "WHERE order_date IS NOT NULL"
    _, months = duckdb_rows("SELECT CAST(date_trunc('month', order_date) AS DATE) m, sum(sales) "
                            f"FROM fact_orders {where} GROUP BY 1 ORDER BY 1", source)
    return {m: float(s) for m, s in months}


def test_forecast_matches_its_rule(spark):
    source = data_dir("sf0.01")
    got = forecast.monthly_sales_forecast(read_fact(spark, source), horizon=14).collect()
    sales = monthly_sales(source)
    ordered = sorted(sales)
    latest = ordered[-1]
    ratios = sorted(sales[m] / sales[add_months(m, -12)] for m in ordered
                    if m > add_months(latest, -12) and add_months(m, -12) in sales
                    and sales[add_months(m, -12)] != 0)
    n = len(ratios)
    growth = ratios[n // 2] if n % 2 else (ratios[n // 2 - 1] + ratios[n // 2]) / 2
    mean = sum(sales[m] for m in ordered[-12:]) / 12
    assert [r.forecast_month for r in got] == [add_months(latest, i) for i in range(1, 15)]
    for r in got:
        assert r.growth_factor == pytest.approx(growth, rel=1e-12)
        base = sales.get(r.base_month, mean)
        assert float(r.forecast_sales) == pytest.approx(base * growth, abs=0.011)


def test_forecast_on_held_out_year(spark):
    source = data_dir("sf0.1")
    history_only = read_fact(spark, source).where(F.col("order_date") < F.lit(dt.date(2021, 1, 1)))
    got = {r.forecast_month: float(r.forecast_sales)
           for r in forecast.monthly_sales_forecast(history_only, horizon=12).collect()}
    actual = {m: s for m, s in monthly_sales(source).items() if m.year == 2021}
    assert sorted(got) == sorted(actual)
    error = sum(abs(got[m] - s) / s for m, s in actual.items()) / len(actual)
    assert error <= 0.30


def test_loss_model_takes_any_number_of_labels(spark):
    # Made-up lines over 100 sub-categories; half of them lose money when discounted.
    lines = spark.range(4000).select(
        F.col("id").alias("row_id"), F.to_date(F.lit("2020-01-01")).alias("order_date"), F.lit("Ground").alias("ship_mode"),
        F.lit("C").alias("customer_id"), (F.col("id") % 100).cast("string").alias("product_id"),
        F.when(F.col("id") % 7 > 0, F.lit(10)).cast("decimal(10,2)").alias("sales"), F.lit(1).alias("quantity"),
        (F.col("id") % 3 / 10).cast("decimal(4,2)").alias("discount"),
        F.when((F.col("id") % 3 == 2) & (F.col("id") % 2 == 0), -1).otherwise(1).cast("decimal(10,2)").alias("profit"))
    products = spark.range(100).select(F.col("id").cast("string").alias("product_id"), F.lit("X").alias("category"),
                                       F.concat(F.lit("sub "), "id").alias("sub_category"))
    customers = spark.createDataFrame([("C", "Retail", "East")], "customer_id string, segment string, region string")
    features = risk.line_features(lines, customers, products)
    assert features.where("sales_bucket is null").count() == lines.where("sales is null").count() > 0
    model = risk.fit_loss_model(features, dt.date(2021, 1, 1))
    assert risk.score_lines(model, features).where("loss_probability is not null").count() == 4000
