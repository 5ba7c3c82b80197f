"""How rows travel and where they are held, on tables too large to send to every task."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starsales.schema import CUSTOMER_COLUMNS, DELIVERY_ORDER, FACT_COLUMNS, PRODUCT_COLUMNS
from tests.test_invariants import plan


@pytest.fixture()
def large(spark):
    """Settings under which Spark plans as for large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    earlier = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in earlier.items():
        spark.conf.set(key, value)


def fact_lines(spark, ids=range(20)):
    return spark.createDataFrame(
        [(i, f"O{i // 2}", f"C{i % 3}", f"P{i % 2}") for i in ids],
        "row_id long, order_id string, customer_id string, product_id string").select(
        "row_id", "order_id", F.lit("2020-01-05").cast("date").alias("order_date"),
        F.lit("2020-01-07").cast("date").alias("ship_date"), F.lit("Air").alias("ship_mode"), "customer_id", "product_id",
        F.lit(2).cast("decimal(10,2)").alias("sales"), F.lit(1).alias("quantity"),
        F.lit(0).cast("decimal(4,2)").alias("discount"), F.lit(1).cast("decimal(10,2)").alias("profit"))


def dimension(spark, columns, letter, count):
    return spark.createDataFrame([tuple(f"{letter}{i}" for _ in columns) for i in range(count)], list(columns))


def test_versions_are_compared_after_they_are_dealt_out(large):
    from starsales.plans.merge import latest_versions
    rows = fact_lines(large).select("*", F.current_timestamp().alias("exported_at"), F.lit("a").alias("source_file"),
                                    F.col("row_id").alias("line_no"))
    assert set(DELIVERY_ORDER) <= set(rows.columns)
    text = plan(latest_versions(rows))
    assert text.index("partial_max_by") < text.index("Exchange") and text.count("Exchange") == 1


def test_subtotals_copy_no_order_or_buyer_for_each_grouping(large):
    from starsales.operators.subtotals import sales_subtotals
    found = sales_subtotals(fact_lines(large), dimension(large, CUSTOMER_COLUMNS, "C", 3), dimension(large, PRODUCT_COLUMNS, "P", 2))
    copied = [line for line in plan(found).split("\n") if "Expand" in line]
    assert copied and not any("order_id" in line or "customer_id" in line for line in copied)
    top = found.where("not by_month and not by_region and not by_category").first()
    assert (top.order_count, top.customer_count, top.total_sales) == (10, 3, 40)


def test_snapshot_figures_are_dealt_out_once(large):
    from starsales.operators.snapshots import dashboard_restatements
    rows = [(1, "r", "a", 1), (2, "r", "a", 2), (2, "r", "a", 3), (2, "r", "b", 1)]
    stored = large.createDataFrame(rows, "snapshot_id long, report_name string, group_label string, n int").select(
        "*", *(F.col("n").cast("decimal(20,2)").alias(c) for c in ("total_sales", "total_profit")))
    found = dashboard_restatements(stored)
    assert sorted((r.group_label, r.change, r.current_sales) for r in found.collect()) == [("a", "changed", 5), ("b", "added", 1)]
    assert "SortMergeJoin" not in plan(found)


def test_wide_lines_are_not_sorted_by_customer(large):
    from starsales.operators.breakdowns import sales_star_flat
    found = sales_star_flat(fact_lines(large), dimension(large, CUSTOMER_COLUMNS, "C", 2), dimension(large, PRODUCT_COLUMNS, "P", 2))
    assert "Sort" not in plan(found)
    assert found.count() == 20 and found.where("region is null").count() == 6


def test_the_refreshed_trend_takes_only_the_columns_it_needs(large):
    from starsales.plans.merge import latest_versions, merge_fact
    rows = fact_lines(large).select("*", F.current_timestamp().alias("exported_at"), F.lit("a").alias("source_file"),
                                    F.col("row_id").alias("line_no"))
    columns = ["row_id", "order_id", "sales"]
    merged = merge_fact(fact_lines(large, range(10, 30)), latest_versions(rows, columns))
    assert merged.columns == columns and merged.count() == 30


def test_stored_lines_stay_in_place_when_few_are_restated(large):
    from starsales.plans.merge import merge_fact
    merged = merge_fact(fact_lines(large, range(10, 30)), fact_lines(large))
    assert merged.columns == FACT_COLUMNS and merged.count() == 30
    assert "hashpartitioning" not in plan(merged)


def test_names_are_dealt_out_once_to_be_compared(large):
    from starsales.operators.identities import _alike
    first = large.createDataFrame([("1", "ada example", "a"), ("1", "ada exampel", "b"), ("1", "ada exampl", "c")],
                                  "place string, name string, first_id string")  # made-up people
    found = _alike(first)
    assert {frozenset(r) for r in found.collect()} == {frozenset("ac"), frozenset("bc")}
    assert "ReusedExchange" in plan(found)


def test_a_history_of_regions_has_no_version_for_another_street(large):
    from starsales.operators.history import customer_dim_history
    stored = dimension(large, CUSTOMER_COLUMNS, "C", 1)
    raw = stored.withColumn("city", F.lit("elsewhere")).select(
        "*", F.current_timestamp().alias("exported_at"), F.lit("a").alias("source_file"), F.lit(2).cast("long").alias("line_no"))
    assert customer_dim_history(stored, raw).count() == 2
    regions = customer_dim_history(stored, raw, attributes=["region"])
    assert regions.columns == ["customer_id", "version", "region", "valid_from", "valid_to", "is_current"]
    assert regions.count() == 1
