"""Command line: run one job against a stored star.

    python -m starsales summary  --source /data/star --output /data/out/summary.json
    python -m starsales load     --files /landing/sales --target /data/star
    python -m starsales upsert   --source /data/star --target /data/star-next
    python -m starsales refresh  --source /data/star --target /data/reports
    python -m starsales history  --source /data/star --target /data/history
    python -m starsales report   monthly_sales_trend --source /data/star --target /data/out

``report`` writes any read-only query of the library as Parquet under the
target (or prints it when no target is given).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starsales.operators import (
    approximate, breakdowns, export_audit, forecast, history, modelling, quality, reports,
    statistics, summary)
from starsales.plans import load, merge, refresh
from starsales.session import build_session
from starsales.sources.star import write_table

_QUERY_MODULES = [reports, breakdowns, statistics, approximate, modelling, quality, export_audit,
                  forecast]


def _query(name: str):
    for module in _QUERY_MODULES:
        job = getattr(module, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starsales", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["summary", "load", "load-quarantine", "upsert",
                                            "refresh", "history", "report"])
    parser.add_argument("query", nargs="?", help="query name for 'report'")
    parser.add_argument("--source", help="folder of the stored star (and sales_export)")
    parser.add_argument("--files", help="folder of delivered CSV export files")
    parser.add_argument("--target", help="folder to write tables into")
    parser.add_argument("--output", help="path of the summary JSON")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    spark = build_session(args.master)
    if args.command == "summary":
        summary.analysis_summary_job(spark, args.source, args.output).show(truncate=False)
    elif args.command == "load":
        load.load_sales_export_files(spark, args.files, args.target).show()
    elif args.command == "load-quarantine":
        from starsales.sources.export_csv import read_delivered_csv
        load.load_export_with_quarantine(spark, read_delivered_csv(spark, args.files), args.target).show()
    elif args.command == "upsert":
        print(merge.upsert_export_into_star(spark, args.source, args.target).count(), "lines")
    elif args.command == "refresh":
        refresh.refresh_dashboard_reports(spark, args.source, args.target).show(truncate=False)
    elif args.command == "history":
        history.write_customer_dim_history(spark, args.source, args.target).show()
    elif args.command == "report":
        result = _query(args.query)(spark, args.source)
        if args.target:
            print(write_table(result, args.target, args.query))
        else:
            result.show(50, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
