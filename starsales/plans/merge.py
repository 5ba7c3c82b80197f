"""Merging delivered export lines into a stored star.

An export row *qualifies* when no column fails its domain check and its row id
is present; exact copies (the same file line delivered twice) count once.  For
each row id the latest qualifying delivery wins (greatest ``exported_at``, then
``source_file``, then ``line_no``): it replaces the stored line with that id or
is added.  Stored lines the export does not mention are unchanged.  Customer
and product ids not yet stored are added with the attributes of their first
qualifying row in delivery order; stored dimension rows never change.

Applying the same export twice gives the same star as applying it once, so a
rerun after a stop, or a second run, changes nothing.

The export is reduced to one row per row id before it meets the stored fact.
Unless very many stored lines are restated, only the fact's row ids are
shuffled to find these, and its lines are only scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.operators.modelling import conform_sales_export, first_by_key
from starsales.operators.quality import has_violation
from starsales.operators.reports import monthly_sales_trend
from starsales.schema import (
    CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, DELIVERY_ORDER, FACT_COLUMNS, PRODUCT_ATTRIBUTES,
    PRODUCT_COLUMNS)
from starsales.session import output_root
from starsales.sources.star import Star, read_export, read_fact, read_star, write_table

#: So many row ids take some 250 MB in each executor.
FEW_IDS = 4_000_000


def qualifying_rows(raw: DataFrame) -> DataFrame:
    """Conformed export rows that pass every check.

    Exact copies of a file line are kept: they carry the same values and the
    same delivery key, so latest-wins and first-row-wins pick the same values
    whether one copy or several are present, and no shuffle is spent on
    removing them.
    """
    return (raw.where(~has_violation())
            .transform(conform_sales_export)
            .where(F.col("row_id").isNotNull()))


def latest_versions(rows: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """One row per row id: its latest delivery, as the eleven fact columns or those of them that are needed.

    Few lines are restated, so the rows are dealt out by row id before they are compared: comparing
    them in each input file first would sort whole files and drop next to nothing.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]),
                      F.struct(*[F.col(c) for c in DELIVERY_ORDER]))
    return rows.repartition("row_id").groupBy("row_id").agg(latest.alias("_v")).select("_v.*")


def merge_fact(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored lines not restated, plus the latest export version of every id, with the columns of ``latest``.

    Most deliveries are new lines.  So the row ids alone are compared first, and if few stored lines
    are restated, their ids go to every task and the stored lines stay where they are.
    """
    latest = computed_once(latest)
    restated = computed_once(fact.select("row_id").join(latest.select("row_id"), "row_id", "left_semi"))
    if restated.count() <= FEW_IDS:
        restated = F.broadcast(restated)
    return fact.select(*latest.columns).join(restated, "row_id", "left_anti").unionByName(latest)


def new_dimension_rows(rows: DataFrame, stored: DataFrame, key: str,
                       attributes: list[str]) -> DataFrame:
    """First-row attributes of the ids in ``rows`` that ``stored`` lacks."""
    first = first_by_key(rows, key, attributes)
    return first.join(stored.select(key), key, "left_anti")


def upsert_star(star: Star, raw: DataFrame) -> Star:
    """The star after merging the delivered export ``raw``."""
    return _merged(star, qualifying_rows(raw))


def write_upserted_star(star: Star, raw: DataFrame, target: str) -> None:
    """Merge the delivered export ``raw`` into ``star`` and write the result under ``target``.

    The fact and both dimensions read the qualifying rows; these are kept on the executors' disks,
    compressed by column, until all three are written, so that the export is parsed once.
    """
    rows = qualifying_rows(raw).persist(StorageLevel.DISK_ONLY)
    try:
        write_star(_merged(star, rows), target)
    finally:
        rows.unpersist()


def _merged(star: Star, rows: DataFrame) -> Star:
    fact = merge_fact(star.fact, latest_versions(rows))
    customers = star.customers.select(*CUSTOMER_COLUMNS).unionByName(
        new_dimension_rows(rows, star.customers, "customer_id", CUSTOMER_ATTRIBUTES))
    products = star.products.select(*PRODUCT_COLUMNS).unionByName(
        new_dimension_rows(rows, star.products, "product_id", PRODUCT_ATTRIBUTES))
    return Star(fact=fact, customers=customers, products=products)


def write_star(star: Star, target: str) -> None:
    """Write customers, then products, then order lines under ``target``."""
    write_table(star.customers, target, "dim_customers")
    write_table(star.products, target, "dim_products")
    write_table(star.fact, target, "fact_orders")


def upsert_export_into_star(spark: SparkSession, source: str, target: str,
                            export: DataFrame | None = None) -> DataFrame:
    """Merge the export into the star stored at ``source``; write the result to ``target``.

    The export defaults to the ``sales_export`` table stored with the star.
    ``target`` must differ from ``source`` (the stored tables are inputs); the
    merged star written there is what later runs read.  Returns the merged
    fact as written.
    """
    if target.rstrip("/") == source.rstrip("/"):
        raise ValueError("target must differ from source")
    raw = export if export is not None else read_export(spark, source)
    write_upserted_star(read_star(spark, source), raw, target)
    return read_star(spark, target).fact


def upsert_export_into_star_job(spark: SparkSession, source: str) -> DataFrame:
    """Merge the export stored at ``source``; the result goes to the output root."""
    return upsert_export_into_star(spark, source, f"{output_root(spark)}/upserted_star")


def refresh_monthly_trend(spark: SparkSession, source: str, target: str,
                          export: DataFrame | None = None) -> DataFrame:
    """Replace the stored monthly trend with that of the fact after the merge.

    The merged fact is planned, not written: the trend aggregates it directly.
    """
    raw = export if export is not None else read_export(spark, source)
    latest = latest_versions(qualifying_rows(raw), ["row_id", "order_id", "order_date", "sales", "profit"])
    fact = merge_fact(read_fact(spark, source), latest)
    path = write_table(monthly_sales_trend(fact), target, "monthly_sales_trend")
    return spark.read.parquet(path).orderBy(F.asc_nulls_last("order_month"))


def refresh_monthly_trend_job(spark: SparkSession, source: str) -> DataFrame:
    return refresh_monthly_trend(spark, source, f"{output_root(spark)}/trend")
