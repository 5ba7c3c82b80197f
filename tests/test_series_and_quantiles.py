"""Seasonal outliers and order value quantiles against plain computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from starsales.operators.order_values import monthly_order_values, order_value_quantiles, order_values_by_span
from starsales.operators.seasons import seasonal_month_outliers
from starsales.operators.statistics import monthly_totals
from starsales.sources.star import read_fact
from tests.conftest import data_dir


def lines(spark, rows):
    return spark.createDataFrame([(f"o{i}", day, Decimal(s), Decimal(p)) for i, (day, s, p) in enumerate(rows)],
                                 "order_id string, order_date date, sales decimal(10,2), profit decimal(10,2)")


def made_up_months(years=5):
    """A strong December every year, a rising level, and one odd June."""
    for year in range(2010, 2010 + years):
        for month in range(1, 13):
            usual = 1000 + 200 * (year - 2010) + 50 * month + (3000 if month == 12 else 0)
            odd = 2500 if (year, month) == (2012, 6) else 0
            yield dt.date(year, month, 3), usual + odd, (year * month) % 7


def test_only_the_month_that_breaks_the_season_is_an_outlier(spark):
    got = seasonal_month_outliers(lines(spark, made_up_months())).collect()
    assert [r["order_month"] for r in got if r["total_sales_is_outlier"]] == [dt.date(2012, 6, 1)]
    assert len(got) == 60


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_values_leave_no_pattern_by_year_or_season(spark, folder):
    """A least-squares fit is the one whose misses add up to zero in every year and calendar month."""
    fact = read_fact(spark, data_dir(folder))
    got = seasonal_month_outliers(fact).toPandas()
    assert len(got) == monthly_totals(fact).where("order_month is not null").count()
    for total, expected in (("total_sales", "expected_sales"), ("total_profit", "expected_profit")):
        missed = got[total].astype(float) - got[expected]
        month = got["order_month"].astype("datetime64[ns]")
        for part in (month.dt.year, month.dt.month):
            assert missed.groupby(part).sum().abs().max() < 1e-6 * got[total].astype(float).abs().max()
        assert ((missed.abs() > 2 * missed.std()) == got[f"{total}_is_outlier"]).all()


def test_a_series_that_fits_exactly_has_no_outliers(spark):
    got = seasonal_month_outliers(lines(spark, list(made_up_months(1)))).collect()
    assert len(got) == 12 and not any(r["total_sales_is_outlier"] or r["total_profit_is_outlier"] for r in got)
    assert seasonal_month_outliers(lines(spark, [(None, 1, 1)])).collect() == []


def exact_orders(fact):
    """Every order's value by its month, and all of them by span."""
    values, first = defaultdict(Decimal), {}
    for order, day, sales in fact.select("order_id", "order_date", "sales").collect():
        if order is not None:
            if sales is not None:
                values[order] += sales
            if day is not None:
                first[order] = min(day, first.get(order, day))
    spans = defaultdict(list)
    for order in values.keys() & first.keys():
        for span in (("month", first[order].replace(day=1)), ("year", first[order].replace(day=1, month=1)), ("all", None)):
            spans[span].append(float(values[order]))
    return spans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_are_close_in_rank(spark, folder):
    fact = read_fact(spark, data_dir(folder))
    spans = exact_orders(fact)
    got = order_values_by_span(monthly_order_values(fact)).collect()
    assert {(r["span"], r["span_start"]): r["order_count"] for r in got} == {s: len(v) for s, v in spans.items()}
    for r in got:
        values = np.array(spans[r["span"], r["span_start"]])
        for column, q in (("p10_value", 0.1), ("median_value", 0.5), ("p90_value", 0.9), ("p99_value", 0.99)):
            assert (values < r[column]).mean() <= q + 0.005 and (values <= r[column]).mean() >= q - 0.005


def test_stored_summaries_answer_any_span(spark):
    monthly = monthly_order_values(lines(spark, [(dt.date(2020, m, 1), m, 0) for m in range(1, 13)]))
    summer = order_value_quantiles(monthly.where("month(order_month) between 6 and 8")).collect()
    assert [(r["order_count"], r["median_value"]) for r in summer] == [(3, 7.0)]
