"""Hand-computed cases for the rules the operators follow.

All rows here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starsales.functions.zscore import with_zscore
from starsales.operators import modelling, quality, reports, statistics, summary
from starsales.schema import EXPORT_COLUMNS, EXPORT_SCHEMA, FACT_SCHEMA
from starsales.sources.summary_json import write_summary_json

# A six-line export, made up for the tests: quoting, mixed date padding,
# rounding on load, a customer who moves, a renamed product, a missing month,
# zero sales and NULLs.
SIX_LINES = [
    ["1", "O-1", "1/5/2020", "1/8/2020", "Ground", "C-1", "Acme", "Retail", "US", "Alton", "MA", "01234", "East",
     "P-1", "Desks", "Wide", '48" desk, oak', "100.005", "1", "0", "20.004"],
    ["2", "O-1", "01/05/2020", "1/9/2020", "Ground", "C-1", "Acme", "Retail", "US", "Alton", "MA", "01234", "East",
     "P-2", "Paper", "Plain", "Ream", "50", "2", "0.104", "-5.005"],
    ["3", "O-2", "2/10/2020", "2/10/2020", "Air", "C-1", "Acme", "Retail", "US", "Bend", "OR", "97701", "West",
     "P-1", "Desks", "Wide", "Renamed desk", "200", "1", "0.2", "40"],
    ["4", "O-3", "2/29/2020", "3/2/2020", "Air", "C-2", "Café Ltd", "Trade", "US", None, "OR", "97702", "West",
     "P-2", "Paper", "Plain", "Ream", "100", "4", "0.3", "-30"],
    ["5", "O-4", "4/1/2020", None, "Ground", "C-2", "Café Ltd", "Trade", "US", "Bend", "OR", "97702", "West",
     "P-3", "Samples", "Free", "Swatch", "0", "1", "0.31", "-2"],
    ["6", "O-5", "5/1/2020", "5/6/2020", "Ground", "C-3", "Zed", "Trade", "US", "Cary", "NC", "27511", "NA",
     "P-1", "Desks", "Wide", "Renamed desk", "80", "1", None, "8"],
]

T0 = dt.datetime(2022, 1, 3, 6, 0, 0)


def export_rows(spark, lines, source_file="landing/f1.csv"):
    rows = [tuple(v) + (source_file, i + 2, T0 + dt.timedelta(minutes=i)) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, EXPORT_SCHEMA)


@pytest.fixture(scope="module")
def six(spark):
    raw = export_rows(spark, SIX_LINES)
    return {"raw": raw, "fact": modelling.build_fact_lines(raw),
            "customers": modelling.build_dim_customers(raw),
            "products": modelling.build_dim_products(raw)}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_conform_rounds_half_away(six):
    fact = {r.row_id: r for r in six["fact"].collect()}
    assert fact[1].sales == D("100.01") and fact[1].profit == D("20.00")
    assert fact[2].discount == D("0.10") and fact[2].profit == D("-5.01")
    assert fact[2].order_date == dt.date(2020, 1, 5)
    assert fact[5].ship_date is None and fact[6].discount is None


def test_first_row_wins_whole(six):
    cust = {r.customer_id: r for r in six["customers"].collect()}
    assert len(cust) == 3
    assert cust["C-1"].region == "East" and cust["C-1"].postal_code == "01234"
    assert cust["C-2"].city is None
    assert cust["C-3"].region == "NA"
    prod = {r.product_id: r for r in six["products"].collect()}
    assert len(prod) == 3 and prod["P-1"].product_name == '48" desk, oak'


def test_first_row_survives_repartitioning(spark, six):
    shuffled = six["raw"].repartition(5, "line_no")
    assert sorted(rows(modelling.build_dim_customers(shuffled))) == sorted(rows(six["customers"]))


def test_monthly_sales_trend(six):
    assert rows(reports.monthly_sales_trend(six["fact"])) == [
        (dt.date(2020, 1, 1), 1, D("150.01"), D("14.99"), D("9.99")),
        (dt.date(2020, 2, 1), 2, D("300.00"), D("10.00"), D("3.33")),
        (dt.date(2020, 4, 1), 1, D("0.00"), D("-2.00"), None),
        (dt.date(2020, 5, 1), 1, D("80.00"), D("8.00"), D("10.00")),
    ]


def test_mom_growth_is_positional(six):
    got = [r.mom_growth_pct for r in reports.mom_sales_growth(six["fact"]).collect()]
    assert got == [None, D("99.99"), D("-100.00"), None]


def test_category_margin_order(six):
    assert rows(reports.category_margin(six["fact"], six["products"])) == [
        ("Samples", 1, D("0.00"), D("-2.00"), None),
        ("Desks", 3, D("380.01"), D("68.00"), D("17.89")),
        ("Paper", 2, D("150.00"), D("-35.01"), D("-23.34")),
    ]


def test_regional_performance_credits_first_region(six):
    assert rows(reports.regional_performance(six["fact"], six["customers"])) == [
        ("East", 2, 1, D("350.01"), D("54.99"), D("15.71")),
        ("West", 2, 1, D("100.00"), D("-32.00"), D("-32.00")),
        ("NA", 1, 1, D("80.00"), D("8.00"), D("10.00")),
    ]


def test_segment_performance(six):
    assert rows(reports.segment_performance(six["fact"], six["customers"])) == [
        ("Retail", 1, D("350.01"), D("54.99"), D("350.01")),
        ("Trade", 2, D("180.00"), D("-24.00"), D("90.00")),
    ]


def test_top_customers_and_losses(six):
    assert [r.customer_id for r in reports.top_customers(six["fact"], six["customers"]).collect()] == \
        ["C-1", "C-2", "C-3"]
    assert [r.row_id for r in reports.loss_making_lines(six["fact"], six["products"]).collect()] == [4, 2, 5]


def test_discount_bands(six):
    assert rows(reports.discount_profitability(six["fact"])) == [
        ("0%", 1, D("100.01"), D("20.00"), D("20.00")),
        ("0-10%", 1, D("50.00"), D("-5.01"), D("-5.01")),
        ("10-20%", 1, D("200.00"), D("40.00"), D("40.00")),
        ("20-30%", 1, D("100.00"), D("-30.00"), D("-30.00")),
        ("30%+", 2, D("80.00"), D("6.00"), D("3.00")),
    ]


def test_ship_mode_performance(six):
    assert rows(reports.ship_mode_performance(six["fact"])) == [
        ("Ground", 4, D("4.0"), D("230.01"), D("20.99")),
        ("Air", 2, D("1.0"), D("300.00"), D("10.00")),
    ]


def test_summary_of_six_lines(six):
    s = summary.analysis_summary(six["fact"]).first()
    assert s.total_months == 4 and s.latest_month == "2020-05"
    assert s.latest_mom_growth_pct is None and s.latest_yoy_growth_pct is None
    assert s.outlier_months_sales == [] and s.outlier_months_profit == []
    assert s.top_10_worst_orders == []


def fact_of(spark, entries):
    """Fact lines from (row_id, order_date, sales, profit[, customer_id[, discount]]) tuples."""
    out = []
    for e in entries:
        row_id, day, sales, profit = e[:4]
        customer = e[4] if len(e) > 4 else "C"
        discount = e[5] if len(e) > 5 else D("0.00")
        out.append((row_id, f"O-{row_id}", day, day, "Ground", customer, "P",
                    None if sales is None else D(sales), 1, discount,
                    None if profit is None else D(profit)))
    return spark.createDataFrame(out, FACT_SCHEMA)


def test_margin_rounds_once(spark):
    day = dt.date(2020, 1, 1)
    tie = reports.monthly_sales_trend(fact_of(spark, [(1, day, "200.00", "2.01")])).first()
    assert tie.profit_margin_pct == D("1.01")
    big = reports.monthly_sales_trend(fact_of(spark, [(1, day, "10000000.00", "1234496.00")])).first()
    assert big.profit_margin_pct == D("12.34")


def test_mean_profit_rounds_once(spark):
    day = dt.date(2020, 1, 1)
    lines = [(1, day, "1.00", "100.00")] + [(i, day, "1.00", "0.00") for i in range(2, 20002)]
    band = reports.discount_profitability(fact_of(spark, lines)).first()
    assert band.order_line_count == 20001 and band.avg_profit_per_line == D("0.00")


def test_negative_discount_band(spark):
    day = dt.date(2020, 1, 1)
    band = reports.discount_profitability(fact_of(spark, [(1, day, "1.00", "1.00", "C", D("-0.05"))]))
    assert band.first().discount_bucket == "0-10%"


def test_top_customers_ties_and_nulls(spark):
    from starsales.schema import CUSTOMER_SCHEMA
    day = dt.date(2020, 1, 1)
    ids = [f"C-{i:02d}" for i in range(11)]
    fact = fact_of(spark, [(i, day, "5.00", "1.00", c) for i, c in enumerate(ids)]
                   + [(99, day, None, "1.00", "C-zz")])
    dims = spark.createDataFrame([(c, c, "Retail", None, None, None, None, None)
                                  for c in ids + ["C-zz"]], CUSTOMER_SCHEMA)
    got = [r.customer_id for r in reports.top_customers(fact, dims).collect()]
    assert got == ["C-zz"] + ids[:9]


def scores(spark, values, threshold=2.0):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "i int, x double")
    out = with_zscore(df, "x", threshold=threshold).orderBy("i").collect()
    return [r.x_zscore for r in out], [r.x_is_outlier for r in out]


def test_zscore_cases(spark):
    z, flag = scores(spark, [0, 0, 0, 0, 0, -6])
    assert z[-1] == pytest.approx(-2.041241, abs=1e-6) and flag == [False] * 5 + [True]
    z, flag = scores(spark, [-1, 0, 1], threshold=1)
    assert z == pytest.approx([-1, 0, 1]) and flag == [False, False, False]
    assert scores(spark, [5, 5, 5]) == ([None] * 3, [False] * 3)
    assert scores(spark, [5]) == ([None], [False])
    z, flag = scores(spark, [0, 0, 0, 0, 0, -6, None, float("nan")])
    assert z[-2:] == [None, None] and flag[-2:] == [False, False]
    assert z[-3] == pytest.approx(-2.041241, abs=1e-6)


def test_extreme_losses_skip_positive_outliers(spark):
    day = dt.date(2020, 1, 1)
    fact = fact_of(spark, [(i, day, "1.00", p) for i, p in
                           enumerate(["100", "100", "100", "100", "100", "94"])])
    assert statistics.extreme_losses(fact).count() == 0


def test_growth_counts_rows(spark):
    months = [dt.date(2020 + (m // 12), m % 12 + 1, 1) for m in range(13)]
    fact = fact_of(spark, [(i, d, f"{100 + 10 * i}.00", "1.00") for i, d in enumerate(months)])
    latest = statistics.latest_growth(fact).first()
    assert latest.latest_month == "2021-01"
    assert latest.latest_mom_growth_pct == pytest.approx(4.76)
    assert latest.latest_yoy_growth_pct == pytest.approx(120.0)
    gap = fact.where(F.col("order_date") != F.lit(months[6]))
    assert all(r.yoy_growth_pct is None for r in statistics.monthly_growth(gap).collect())


def test_empty_summary_writes_explicit_nulls(spark, scratch):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    s = summary.analysis_summary(empty)
    record = s.first()
    assert record.total_months == 0 and record.outlier_months_sales == []
    assert record.latest_month is None and record.top_10_worst_orders == []
    path = os.path.join(scratch, "summary.json")
    write_summary_json(s, path)
    write_summary_json(s, path)                            # replaces the earlier file
    with open(path, encoding="utf-8") as fh:
        saved = json.loads(fh.read())
    assert list(saved) == summary.SUMMARY_FIELDS
    assert saved["latest_month"] is None and "latest_mom_growth_pct" in saved


def test_domain_checks_find_each_fault(spark):
    bad = list(SIX_LINES[0])
    bad[1] = "O-" + "9" * 19          # 21 characters
    bad[17] = "100000000"              # does not fit decimal(10,2)
    bad[18] = "x"
    bad[2] = "2/30/2020"
    raw = export_rows(spark, [bad] + SIX_LINES[1:])
    found = {(r.column_name, r.problem) for r in quality.check_domains(raw).collect()}
    assert found == {("order_id", "too_long"), ("sales", "invalid"), ("quantity", "invalid"),
                     ("order_date", "invalid")}
    assert quality.check_domains(export_rows(spark, SIX_LINES)).count() == 0


def test_primary_key_checks(spark, six):
    copy = list(SIX_LINES[0])
    no_id = list(SIX_LINES[1])
    no_id[0] = None
    raw = export_rows(spark, SIX_LINES + [copy, no_id])
    got = {(r.table_name, r.key_value, r.problem, r.row_count)
           for r in quality.check_primary_keys(raw, six["fact"].limit(0), six["customers"].limit(0),
                                               six["products"].limit(0)).collect()}
    assert got == {("fact_orders", "1", "repeated", 2), ("fact_orders", None, "null", 1)}


def test_foreign_key_checks(spark, six):
    fact = six["fact"].withColumn(
        "customer_id", F.when(F.col("row_id") == 6, F.lit(None)).otherwise(F.col("customer_id")))
    products = six["products"].where(F.col("product_id") != "P-2")
    got = sorted(rows(quality.check_foreign_keys(fact, six["customers"], products)))
    assert got == [(2, "product_id", "P-2"), (4, "product_id", "P-2")]


def test_report_plans_stay_in_the_jvm(six):
    plan = reports.top_customers(six["fact"], six["customers"])._jdf.queryExecution() \
        .executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for df in (reports.regional_performance(six["fact"], six["customers"]),
               statistics.line_profit_outliers(six["fact"])):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_export_columns_are_the_business_columns():
    assert len(EXPORT_COLUMNS) == 21 and Row(*EXPORT_COLUMNS)


def test_number_text_must_end_where_the_number_ends(spark):
    # Made-up values: a line break after the number makes it another text.
    from starsales.functions import parsing
    bad = spark.createDataFrame([("12.345\n", "123\n", "1/5/2020\n")], "money string, id string, day string")
    got = bad.select(parsing.parse_money("money"), parsing.parse_row_id("id"), parsing.parse_int("id"),
                     parsing.parse_date("day")).first()
    assert tuple(got) == (None, None, None, None)


def test_loss_lines_and_region_categories_by_hand(six):
    losses = reports.loss_making_lines(six["fact"], six["products"])
    assert [(r.row_id, r.category, r.profit) for r in losses.collect()] == [
        (4, "Paper", D("-30.00")), (2, "Paper", D("-5.01")), (5, "Samples", D("-2.00"))]
    cells = reports.region_category_performance(six["fact"], six["customers"], six["products"])
    # C-1 moved, but all of its lines count for its first region.
    assert {(r.region, r.category): (r.total_sales, r.total_profit) for r in cells.collect()} == {
        ("East", "Desks"): (D("300.01"), D("60.00")), ("East", "Paper"): (D("50.00"), D("-5.01")),
        ("West", "Paper"): (D("100.00"), D("-30.00")), ("West", "Samples"): (D("0.00"), D("-2.00")),
        ("NA", "Desks"): (D("80.00"), D("8.00"))}
