"""Batch jobs: loads, merges, history and report snapshots.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from starsales.operators import history, modelling
from starsales.plans import load, merge, refresh
from starsales.schema import CUSTOMER_ATTRIBUTES, CUSTOMER_SCHEMA, EXPORT_SCHEMA
from starsales.sources.star import read_star
from tests.test_semantics import SIX_LINES, export_rows


def stored_star(spark, root, lines):
    raw = export_rows(spark, lines)
    modelling.build_fact_lines(raw).write.parquet(f"{root}/fact_orders.parquet")
    modelling.build_dim_customers(raw).write.parquet(f"{root}/dim_customers.parquet")
    modelling.build_dim_products(raw).write.parquet(f"{root}/dim_products.parquet")
    return root


def test_load_rejects_and_writes_nothing(spark, scratch):
    raw = export_rows(spark, SIX_LINES + [SIX_LINES[0]])
    target = os.path.join(scratch, "star")
    status = load.load_sales_export(spark, raw, target)
    assert {tuple(r) for r in status.collect()} == {
        ("dim_customers", "rejected", 0), ("dim_products", "rejected", 0), ("fact_orders", "rejected", 0)}
    assert not os.path.exists(target)


def test_load_accepts_clean_export(spark, scratch):
    status = load.load_sales_export(spark, export_rows(spark, SIX_LINES), os.path.join(scratch, "star"))
    assert {tuple(r) for r in status.collect()} == {
        ("dim_customers", "loaded", 3), ("dim_products", "loaded", 3), ("fact_orders", "loaded", 6)}
    star = read_star(spark, os.path.join(scratch, "star"))
    assert star.fact.count() == 6


def test_quarantine_sets_aside_bad_and_superseded(spark, scratch):
    bad = list(SIX_LINES[4])
    bad[17] = "N/A"
    newer = list(SIX_LINES[0])
    newer[17] = "999"
    rows = SIX_LINES[:4] + [bad, SIX_LINES[5], newer, SIX_LINES[5]]
    raw = export_rows(spark, rows)
    # The last row repeats file line 7 exactly: same file, line and time.
    raw = raw.unionByName(raw.where("line_no = 7"))
    kept, quarantine = load.quarantine_split(raw)
    reasons = {(r.line_no, tuple(r.reasons)) for r in quarantine.collect()}
    assert reasons == {(6, ("invalid:sales",)), (2, ("superseded",)), (7, ("superseded",))}
    assert sorted(r.line_no for r in kept.collect()) == [3, 4, 5, 8, 9]


def test_upsert_twice_changes_nothing(spark, scratch):
    source = stored_star(spark, os.path.join(scratch, "s0"), SIX_LINES[:3])
    newer = list(SIX_LINES[1])
    newer[17] = "75"
    export = export_rows(spark, [newer, SIX_LINES[4], SIX_LINES[5]])
    once = os.path.join(scratch, "s1")
    merge.upsert_export_into_star(spark, source, once, export)
    twice = os.path.join(scratch, "s2")
    merge.upsert_export_into_star(spark, once, twice, export)
    a, b = read_star(spark, once), read_star(spark, twice)
    for x, y in ((a.fact, b.fact), (a.customers, b.customers), (a.products, b.products)):
        assert sorted(map(tuple, x.collect())) == sorted(map(tuple, y.collect()))
    fact = {r.row_id: r for r in a.fact.collect()}
    assert sorted(fact) == [1, 2, 3, 5, 6] and str(fact[2].sales) == "75.00"
    assert a.customers.count() == 3 and a.products.count() == 3


def brute_force_history(stored, events):
    """Versions per customer, walking each customer's rows one by one."""
    out = []
    by_customer = {}
    for cid, attrs in stored:
        by_customer.setdefault(cid, []).append(((0, None, None, None), attrs, None))
    for cid, attrs, at, file, line in events:
        by_customer.setdefault(cid, []).append(((1, at, file, line), attrs, at))
    for cid, seq in by_customer.items():
        seq.sort(key=lambda e: (e[0][0], e[0][1] or dt.datetime.min, e[0][2] or "", e[0][3] or 0))
        versions = []
        for _, attrs, at in seq:
            if not versions or versions[-1][0] != attrs:
                versions.append((attrs, at))
        for i, (attrs, at) in enumerate(versions):
            nxt = versions[i + 1][1] if i + 1 < len(versions) else None
            out.append((cid, i + 1) + attrs + (at, nxt, i + 1 == len(versions)))
    return sorted(out, key=str)


def test_history_matches_a_row_by_row_walk(spark):
    stored = [("K", ("Key", "Retail", "US", "A", "S", "1", "East")),
              ("Q", ("Quiet", None, "US", "B", "S", "2", "West"))]
    t0 = dt.datetime(2022, 1, 3, 6)
    cities = ["A", "A", "B", "B", "A", "C", "C", "A"]
    events = []
    # One hot customer spread over many delivery hours, moving back and forth.
    for i, city in enumerate(cities * 3):
        at = t0 + dt.timedelta(minutes=37 * i)
        events.append(("K", ("Key", "Retail", "US", city, "S", "1", "East"), at, f"f{at:%H}", i))
    events.append(("N", ("New", None, None, None, None, None, None), t0, "f06", 900))
    events.append(("N", ("New", None, None, None, None, None, None), t0, "f06", 900))
    events.append(("N", ("New", "Retail", None, None, None, None, None), t0 + dt.timedelta(hours=5), "f11", 1))
    customers = spark.createDataFrame([(c,) + a for c, a in stored], CUSTOMER_SCHEMA)
    raw_rows = []
    for cid, attrs, at, file, line in events:
        values = {c: None for c in EXPORT_SCHEMA.names}
        values.update(dict(zip(["customer_id"] + CUSTOMER_ATTRIBUTES, (cid,) + attrs)))
        values.update(source_file=file, line_no=line, exported_at=at)
        raw_rows.append(tuple(values[c] for c in EXPORT_SCHEMA.names))
    raw = spark.createDataFrame(raw_rows, EXPORT_SCHEMA)
    got = sorted(map(tuple, history.customer_dim_history(customers, raw).collect()), key=str)
    assert got == brute_force_history(stored, events)


def test_failed_refresh_keeps_previous_reports(spark, scratch):
    source = stored_star(spark, os.path.join(scratch, "s0"), SIX_LINES)
    target = os.path.join(scratch, "reports")
    manifest = refresh.refresh_dashboard_reports(spark, source, target)
    assert manifest.count() == 12
    first = refresh.latest_snapshot(spark, target)
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    try:
        refresh.refresh_dashboard_reports(spark, broken, target)
    except Exception:
        pass
    assert refresh.latest_snapshot(spark, target) == first
    reports = refresh.read_dashboard_reports(spark, target)
    assert set(reports) == set(r.report_name for r in manifest.collect())
    assert reports["monthly_sales_trend"].count() == 4
    counts = {r.report_name: r.row_count for r in manifest.collect()}
    assert counts["loss_making_lines"] == 3 and counts["top_customers"] == 3


def test_trend_refresh_uses_merged_lines(spark, scratch):
    source = stored_star(spark, os.path.join(scratch, "s0"), SIX_LINES[:3])
    export = export_rows(spark, SIX_LINES[3:])
    export.write.parquet(f"{source}/sales_export.parquet")
    trend = merge.refresh_monthly_trend(spark, source, os.path.join(scratch, "t"))
    assert [r.order_month for r in trend.collect()] == [
        dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 4, 1), dt.date(2020, 5, 1)]
    assert trend.agg(F.sum("total_sales")).first()[0] is not None


def test_star_key_check_and_catalog_tables(spark, scratch):
    from starsales.operators.quality import check_star_keys
    from starsales.sources.star import read_star_tables, write_star_tables
    source = stored_star(spark, os.path.join(scratch, "s0"), SIX_LINES)
    star = read_star(spark, source)
    assert check_star_keys(star.fact, star.customers, star.products).count() == 0
    doubled = star.fact.unionByName(star.fact.where("row_id = 3"))
    got = [tuple(r) for r in check_star_keys(doubled, star.customers, star.products).collect()]
    assert got == [("fact_orders", "3", "repeated", 2)]
    write_star_tables(star, "star_test")
    again = read_star_tables(spark, "star_test")
    assert sorted(map(tuple, again.fact.collect())) == sorted(map(tuple, star.fact.collect()))


def test_refreshed_reports_equal_standalone_reports(spark, scratch):
    from starsales.operators import reports
    source = stored_star(spark, os.path.join(scratch, "s0"), SIX_LINES)
    target = os.path.join(scratch, "reports")
    refresh.refresh_dashboard_reports(spark, source, target)
    stored = refresh.read_dashboard_reports(spark, target)
    star = read_star(spark, source)
    standalone = {
        "monthly_sales_trend": reports.monthly_sales_trend(star.fact),
        "mom_sales_growth": reports.mom_sales_growth(star.fact),
        "category_margin": reports.category_margin(star.fact, star.products),
        "subcategory_margin": reports.subcategory_margin(star.fact, star.products),
        "segment_performance": reports.segment_performance(star.fact, star.customers),
        "top_customers": reports.top_customers(star.fact, star.customers),
    }
    for name, df in standalone.items():
        assert sorted(map(str, stored[name].collect())) == sorted(map(str, df.collect())), name
