"""Star versions, withdrawn deliveries and figure sources against merges of whole exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starsales.operators.reports import monthly_sales_trend
from starsales.plans import versions
from starsales.plans.current_dashboard import REPORTS, current_snapshot, publish_current_dashboard, publish_reports
from starsales.plans.current_reports import monthly_figure_sources
from starsales.plans.merge import latest_versions, qualifying_rows, upsert_star
from starsales.plans.refresh import dashboard_reports
from starsales.plans.versions import merge_deliveries, read_version, version_history
from starsales.plans.withdrawal import withdraw_delivery
from starsales.schema import FACT_COLUMNS
from starsales.sources.star import published_together, read_export, read_fact, read_star, read_table
from tests.conftest import data_dir


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def files_in_order(raw):
    return [r[0] for r in raw.groupBy("source_file").agg(F.min("exported_at").alias("at")).orderBy("at", "source_file").collect()]


@pytest.fixture(scope="module")
def source():
    return data_dir("odd")


@pytest.fixture(scope="module")
def store(spark, source, tmp_path_factory):
    """A store that took the export in two runs, the first of them with half of the files."""
    folder, raw = str(tmp_path_factory.mktemp("versions")), read_export(spark, source)
    files = files_in_order(raw)
    merge_deliveries(spark, source, folder, raw.where(F.col("source_file").isin(files[:90])))
    merge_deliveries(spark, source, folder)
    return folder


def test_every_version_is_the_star_with_all_files_so_far(spark, source, store):
    raw, star = read_export(spark, source), read_star(spark, source)
    files, history = files_in_order(raw), version_history(spark, store).collect()
    assert [(r["version"], r["source_file"]) for r in history] == list(enumerate([None, *files], start=1))
    for version in (1, 2, 60, 95, len(files) + 1):
        wanted = upsert_star(star, raw.where(F.col("source_file").isin(files[:version - 1])))
        found, logged = read_version(spark, source, store, version), history[version - 1]
        assert rows(found.fact) == rows(wanted.fact)
        assert rows(found.customers) == rows(wanted.customers) and rows(found.products) == rows(wanted.products)
        assert (logged["line_count"], logged["total_sales"]) == tuple(found.fact.agg(F.count("*"), F.sum("sales")).first())
        assert sum(r["lines_added"] for r in history[:version]) == logged["line_count"]
        assert sum(r["customers_added"] for r in history[:version]) == found.customers.count()
        assert sum(r["products_added"] for r in history[:version]) == found.products.count()
    last = latest_versions(qualifying_rows(raw.where(F.col("source_file") == files[59]))).select("row_id")
    before = read_version(spark, source, store, 60).fact
    assert history[60]["lines_replaced"] == last.join(before, "row_id", "left_semi").count() > 0


def test_a_second_run_with_the_same_export_adds_nothing(spark, source, store):
    before = os.listdir(f"{store}/runs")
    assert merge_deliveries(spark, source, store).count() == len(files_in_order(read_export(spark, source))) + 1
    assert os.listdir(f"{store}/runs") == before


def test_a_stopped_merge_leaves_no_version(spark, source, scratch, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(versions, "_log", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        merge_deliveries(spark, source, scratch)
    assert version_history(spark, scratch).count() == 0
    one = read_export(spark, source).limit(1)
    assert merge_deliveries(spark, source, scratch, one).count() == 2


def test_a_withdrawn_file_leaves_the_star_without_it(spark, source, scratch):
    raw, star = read_export(spark, source), read_star(spark, source)
    new = qualifying_rows(raw).join(star.customers, "customer_id", "left_anti")
    only_there = new.groupBy("customer_id").agg(F.min("source_file").alias("file"), F.max("source_file").alias("last")).where("file = last")
    file, brought = only_there.groupBy("file").count().orderBy(F.desc("count"), "file").first()
    changed = {r["row_id"]: r for r in withdraw_delivery(spark, source, f"{scratch}/star", file).collect()}
    before = {r["row_id"]: r for r in upsert_star(star, raw).fact.collect()}
    written = read_star(spark, f"{scratch}/star")
    after = {r["row_id"]: r for r in written.fact.collect()}
    wanted = {i: (("removed", None, None) if i not in after else ("reverted", after[i]["sales"], after[i]["profit"]))
              for i, line in before.items() if after.get(i) != line}
    assert {i: (r["change"], r["new_sales"], r["new_profit"]) for i, r in changed.items()} == wanted
    assert {c for c, *_ in wanted.values()} == {"removed", "reverted"} and not after.keys() - before.keys()
    assert all((r["old_sales"], r["old_profit"]) == (before[i]["sales"], before[i]["profit"]) for i, r in changed.items())
    assert written.customers.count() == upsert_star(star, raw).customers.count() - brought


def test_figure_sources_add_up_to_the_trend_and_name_the_last_delivery(spark, source):
    raw, star = read_export(spark, source), read_star(spark, source)
    found = monthly_figure_sources(star.fact, raw).collect()
    fact = upsert_star(star, raw).fact
    wanted = {r["order_month"]: (r["total_sales"] or 0, r["total_profit"] or 0) for r in monthly_sales_trend(fact).collect()}
    sums = {}
    for r in found:
        sales, profit = sums.get(r["order_month"], (0, 0))
        sums[r["order_month"]] = sales + (r["total_sales"] or 0), profit + (r["total_profit"] or 0)
    assert sums == wanted
    last = {}
    delivery = ("exported_at", "source_file", "line_no")
    for r in qualifying_rows(raw).select("row_id", *delivery).collect():
        last[r["row_id"]] = max(last.get(r["row_id"], r[1:]), r[1:])
    origins = {}
    for row_id in [r[0] for r in fact.select("row_id").collect()]:
        file = last[row_id][1] if row_id in last else None
        origins[file] = origins.get(file, 0) + 1
    assert {f: sum(r["line_count"] for r in found if r["source_file"] == f) for f in origins} == origins


def test_the_newest_complete_refresh_is_published_under_fixed_names(spark, source, scratch):
    stored = read_table(spark, source, "dashboard_snapshots")
    complete = {}
    for r in stored.select("snapshot_id", "report_name").distinct().collect():
        complete.setdefault(r[0], set()).add(r[1])
    newest = max(s for s, names in complete.items() if set(REPORTS) <= names)
    wanted = stored.where((F.col("snapshot_id") == newest) & F.col("report_name").isin(*REPORTS))
    assert rows(publish_current_dashboard(spark, stored, f"{scratch}/now")) == rows(wanted)
    trend = wanted.where("report_name = 'monthly_sales_trend'")
    assert rows(read_table(spark, f"{scratch}/now", "monthly_sales_trend")) == rows(trend)
    half = stored.where("report_name <> 'top_customers'")
    assert publish_current_dashboard(spark, half, f"{scratch}/now").count() == 0
    assert rows(read_table(spark, f"{scratch}/now", "monthly_sales_trend")) == rows(trend)
    assert current_snapshot(stored.limit(0)).count() == 0


def test_published_reports_are_those_of_a_refresh(spark, source, scratch):
    reports = dashboard_reports(read_star(spark, source))
    assert set(reports) == set(REPORTS)
    publish_reports(spark, {"ship_mode_performance": reports["ship_mode_performance"]}, f"{scratch}/now")
    assert rows(read_table(spark, f"{scratch}/now", "ship_mode_performance")) == rows(reports["ship_mode_performance"])


def test_a_failed_move_is_an_error_and_leaves_the_earlier_store(spark, source, scratch):
    """The folder to publish is gone, so the move into place fails after the earlier one was set aside."""
    target, fact = f"{scratch}/star", read_fact(spark, source).select(*FACT_COLUMNS)
    with published_together(spark, target) as folder:
        fact.write.parquet(f"{folder}/fact_orders.parquet")
    with pytest.raises(Exception, match="star"), published_together(spark, target):
        pass
    assert read_fact(spark, target).count() == fact.count()
