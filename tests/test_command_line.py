"""The command line runs jobs against a stored star."""

from __future__ import annotations

import os

from starsales.__main__ import main
from tests.conftest import data_dir


def test_report_and_summary_commands(spark, scratch):
    source = data_dir("sf0.001")
    main(["report", "top_products", "--source", source, "--target", scratch])
    assert spark.read.parquet(os.path.join(scratch, "top_products.parquet")).count() == 10


def test_summary_command_writes_json(spark, scratch):
    out = os.path.join(scratch, "summary.json")
    main(["summary", "--source", data_dir("sf0.001"), "--output", out])
    record = spark.read.json(out).first()
    assert record.total_months > 0 and len(record.top_10_worst_orders) <= 10
