"""Delivered files: the CSV reader and the streaming jobs, on small files the tests write.

Every row here is made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsales.schema import EXPORT_COLUMNS, EXPORT_HEADERS, EXPORT_SCHEMA
from starsales.sources.export_csv import read_delivered_csv, read_sales_csv
from tests.test_semantics import SIX_LINES

HEADERS = list(EXPORT_HEADERS)


def write_csv(path, header_order, lines, extra=None):
    with open(path, "w", encoding="utf-8-sig", newline="") as fh:
        w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        w.writerow(header_order + (["Note"] if extra else []))
        for line in lines:
            by_header = dict(zip(HEADERS, line))
            row = ["" if by_header[h] is None else by_header[h] for h in header_order]
            w.writerow(row + ([extra] if extra else []))


def test_csv_reader_maps_each_file_by_its_header(spark, scratch):
    odd = list(SIX_LINES[0])
    odd[16] = 'Desk, "large"\nsecond line'
    write_csv(os.path.join(scratch, "a.csv"), HEADERS, [odd] + SIX_LINES[1:3])
    write_csv(os.path.join(scratch, "b.csv"), list(reversed(HEADERS)), SIX_LINES[3:], extra="x, y")
    got = sorted(tuple(r) for r in read_sales_csv(spark, scratch).collect())
    want = sorted(tuple(v) for v in [odd] + SIX_LINES[1:])
    assert got == want
    delivered = read_delivered_csv(spark, scratch)
    assert delivered.columns == EXPORT_COLUMNS + ["source_file", "line_no", "exported_at"]
    assert delivered.where(F.col("source_file").endswith("b.csv")).count() == 3
    numbers = sorted((r.source_file.rsplit("/", 1)[-1], r.line_no, r.row_id)
                     for r in delivered.collect())
    assert numbers == [("a.csv", 2, "1"), ("a.csv", 3, "2"), ("a.csv", 4, "3"),
                       ("b.csv", 2, "4"), ("b.csv", 3, "5"), ("b.csv", 4, "6")]


def test_csv_reader_takes_names_that_look_like_patterns(spark, scratch):
    for name, line in zip(("a[1].csv", "b*.csv", "c{x}?.csv", "d e%20.csv"), SIX_LINES):
        write_csv(os.path.join(scratch, name), HEADERS, [line])
    assert sorted(map(tuple, read_sales_csv(spark, scratch).collect())) == sorted(map(tuple, SIX_LINES[:4]))


def test_csv_reader_rejects_missing_headers(spark, scratch):
    write_csv(os.path.join(scratch, "a.csv"), HEADERS[:-1], [])
    with pytest.raises(ValueError):
        read_sales_csv(spark, scratch).collect()


def landing_file(folder, name, lines, start, first_line=2, copy=""):
    rows = []
    for i, line in enumerate(lines):
        rows.append(dict(zip(EXPORT_COLUMNS, line), source_file=name, line_no=first_line + i,
                         exported_at=pd.Timestamp(start + dt.timedelta(minutes=i), tz="UTC")))
    schema = pa.schema([pa.field(c, pa.string()) for c in EXPORT_COLUMNS]
                       + [pa.field("source_file", pa.string()), pa.field("line_no", pa.int64()),
                          pa.field("exported_at", pa.timestamp("us", tz="UTC"))])
    table = pa.Table.from_pandas(pd.DataFrame(rows), schema=schema, preserve_index=False)
    pq.write_table(table, os.path.join(folder, name.replace("/", "_") + copy + ".parquet"))


def batch_export(spark, folder):
    return spark.read.schema(EXPORT_SCHEMA).parquet(folder)


@pytest.fixture()
def star_dir(spark, scratch):
    from starsales.operators import modelling
    from tests.test_semantics import export_rows
    raw = export_rows(spark, SIX_LINES[:3])
    root = os.path.join(scratch, "star")
    modelling.build_fact_lines(raw).write.parquet(f"{root}/fact_orders.parquet")
    modelling.build_dim_customers(raw).write.parquet(f"{root}/dim_customers.parquet")
    modelling.build_dim_products(raw).write.parquet(f"{root}/dim_products.parquet")
    return root


def restated(line, sales, profit):
    out = list(line)
    out[17], out[20] = sales, profit
    return out


def deliveries():
    day = dt.datetime(2022, 1, 3, 6)
    bad = list(SIX_LINES[5])
    bad[18] = "x"
    return [
        ("d1.csv", SIX_LINES[3:5] + [SIX_LINES[3]], day),
        ("d2.csv", [restated(SIX_LINES[0], "110", "-3"), bad], day + dt.timedelta(days=1)),
        ("d3.csv", [restated(SIX_LINES[3], "90", "-40"), SIX_LINES[5]], day + dt.timedelta(days=2)),
    ]


def test_rows_do_not_depend_on_how_files_are_packed(spark, scratch):
    for i in range(12):
        order = HEADERS[i % 5:] + HEADERS[:i % 5]
        write_csv(os.path.join(scratch, f"{i:02d}.csv"), order, SIX_LINES)
    read = read_delivered_csv(spark, scratch)
    want = sorted((f"{i:02d}.csv", n + 2, *line) for i in range(12) for n, line in enumerate(SIX_LINES))
    for tasks in ("1", "7", "40"):
        spark.conf.set("spark.sql.files.minPartitionNum", tasks)
        try:
            got = sorted((os.path.basename(r.source_file), r.line_no, *tuple(r)[:21]) for r in read.collect())
        finally:
            spark.conf.unset("spark.sql.files.minPartitionNum")
        assert got == want


def test_extra_columns_are_ignored_however_many(spark, scratch):
    # Made-up file: 130 columns that nobody asked for stand before the business columns.
    with open(os.path.join(scratch, "wide.csv"), "w", encoding="utf-8-sig", newline="") as fh:
        w = csv.writer(fh, lineterminator="\n")
        w.writerow([f"Extra {i % 100}" for i in range(130)] + HEADERS)
        w.writerows([["?"] * 130 + ["" if v is None else v for v in line] for line in SIX_LINES])
    assert sorted(tuple(r) for r in read_sales_csv(spark, scratch).collect()) == sorted(map(tuple, SIX_LINES))


def test_clean_files_load_through_to_a_star(spark, scratch):
    from starsales.plans.load import load_sales_export_files
    from starsales.sources.star import read_star
    clean = [list(line) for line in SIX_LINES]
    clean[1][19] = "0.1"                                   # three places would be refused
    for name, lines in (("a.csv", clean[:2]), ("b.csv", clean[2:])):
        os.makedirs(os.path.join(scratch, "in"), exist_ok=True)
        write_csv(os.path.join(scratch, "in", name), HEADERS, lines)
    status = load_sales_export_files(spark, os.path.join(scratch, "in"), os.path.join(scratch, "star"))
    assert [tuple(r) for r in status.collect()] == [
        ("dim_customers", "loaded", 3), ("dim_products", "loaded", 3), ("fact_orders", "loaded", 6)]
    assert read_star(spark, os.path.join(scratch, "star")).fact.count() == 6


def test_only_a_missing_path_counts_as_not_stored(spark, scratch):
    from starsales.sources.star import read_if_stored
    assert read_if_stored(spark, os.path.join(scratch, "nothing"), "a int") is None
    broken = os.path.join(scratch, "broken")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as fh:
        fh.write(b"not a Parquet file, made up for the test")
    with pytest.raises(Exception):
        read_if_stored(spark, broken).collect()


def stored_files(folder):
    return [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def many_small_files(folder, days=6, lines=40):
    """Made-up deliveries of lines that lose money, from eight months each."""
    os.makedirs(folder)
    for day in range(days):
        rows = [[str(100 * day + n), f"O{day}-{n}", f"{n % 8 + 1}/5/2020", "12/9/2020", *SIX_LINES[0][4:17],
                 "10", "1", "0", "-2"] for n in range(lines)]
        landing_file(folder, f"m{day}.csv", rows, dt.datetime(2022, 1, 3 + day, 6))
