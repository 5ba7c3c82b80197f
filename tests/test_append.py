"""Appending files one by one, against a plain loop over made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os

from starsales.operators import modelling
from starsales.plans.append import append_export_files
from starsales.schema import EXPORT_SCHEMA
from starsales.sources.star import read_star, write_table
from tests.test_semantics import SIX_LINES, export_rows


def line(row_id, customer, product):
    made = list(SIX_LINES[0])
    made[0], made[5], made[13] = row_id, customer, product
    return made


# Files in order of delivery: the star holds rows 1 to 3 with customer C-1 and products P-1 and P-2.
FILES = {
    "z-first": [line("10", "C-10", "P-10"), line("11", "C-10", None)],
    "shares customer": [line("12", "C-10", "P-12")],
    "after a refused one": [line("13", "C-13", "P-12"), line("14", None, None)],
    "stored product": [line("15", "C-15", "P-1")],
    "bad row": [line("16", "C-16", "P-16"), line("x", "C-17", "P-17")],
    "repeated row": [line("18", "C-18", "P-18")] * 2,
    "free again": [line("16", "C-16", "P-16")],
}


def test_files_are_appended_whole_or_not_at_all(spark, scratch):
    old, start = export_rows(spark, SIX_LINES[:3]), dt.datetime(2022, 1, 3)
    rows = [(*made, name, n + 2, start + dt.timedelta(days=day, minutes=n))
            for day, (name, lines) in enumerate(FILES.items()) for n, made in enumerate(lines)]
    source = os.path.join(scratch, "star")
    write_table(spark.createDataFrame(rows, EXPORT_SCHEMA), source, "sales_export")
    for name, table in (("fact_orders", modelling.build_fact_lines(old)), ("dim_customers", modelling.build_dim_customers(old)),
                        ("dim_products", modelling.build_dim_products(old))):
        write_table(table, source, name)
    found = {r.source_file: tuple(r)[1:] for r in append_export_files(spark, source, f"{scratch}/longer").collect()}
    assert found == {
        "z-first": ("appended", 0, 1, 1, 2), "shares customer": ("rejected", 1, 0, 0, 0),
        "after a refused one": ("appended", 0, 1, 1, 2), "stored product": ("rejected", 1, 0, 0, 0),
        "bad row": ("rejected", 0, 0, 0, 0), "repeated row": ("rejected", 0, 0, 0, 0),
        "free again": ("appended", 0, 1, 1, 1)}
    longer = read_star(spark, f"{scratch}/longer")
    assert sorted(r.row_id for r in longer.fact.collect()) == [1, 2, 3, 10, 11, 13, 14, 16]
    assert longer.customers.count() == 4 and longer.products.count() == 5
