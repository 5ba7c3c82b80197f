"""Loading delivered exports into a fresh star.

Two policies:

* ``load_sales_export`` -- all or nothing.  Every row is validated before the
  first write; any domain violation or any missing or repeated row id rejects
  the whole load and nothing is written.
* ``load_export_with_quarantine`` -- bad and superseded rows are set aside in
  a quarantine table with their reasons, and the rest is loaded.

Both write customers, then products, then order lines, into a folder that takes
the target's place once all are written; a stop leaves the target as it was.
Only counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.functions.parsing import parse_row_id
from starsales.operators.modelling import (
    build_dim_customers, build_dim_products, build_fact_lines, conform_sales_export)
from starsales.operators.quality import has_violation, violation_reasons
from starsales.schema import DELIVERY_ORDER, EXPORT_COLUMNS, FACT_COLUMNS, STAR_TABLES
from starsales.session import checkpoint_root, output_root
from starsales.sources.export_csv import read_delivered_csv
from starsales.sources.star import published_together, read_export, write_table


def _status(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


def load_problems(raw: DataFrame) -> DataFrame:
    """One row of counts: rows with domain violations and row-id key problems."""
    violating = has_violation()
    per_key = (raw.select(parse_row_id("row_id").alias("key"), violating.alias("bad"))
               .groupBy("key").agg(F.count(F.lit(1)).alias("n"),
                                   F.sum(F.col("bad").cast("int")).alias("bad")))
    return per_key.agg(
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad_rows"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("missing_ids"),
        F.coalesce(F.sum(F.when(F.col("key").isNotNull() & (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).alias("repeated_id_rows"))


def load_sales_export(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Load the export into a fresh star at ``target``, all or nothing.

    Returns one row per star table: ``loaded`` with the rows written, or
    ``rejected`` with 0 when any row fails.
    """
    problems = load_problems(raw).first()
    if problems["bad_rows"] or problems["missing_ids"] or problems["repeated_id_rows"]:
        return _status(spark, [(name, "rejected", 0) for name in STAR_TABLES])
    counts = {}
    with published_together(spark, target) as folder:
        for name, build in (("dim_customers", build_dim_customers),
                            ("dim_products", build_dim_products),
                            ("fact_orders", build_fact_lines)):
            path = write_table(build(raw), folder, name)
            counts[name] = spark.read.parquet(path).count()
    return _status(spark, [(name, "loaded", counts[name]) for name in STAR_TABLES])


def load_sales_export_files(spark: SparkSession, path: str | list[str], target: str) -> DataFrame:
    """Read every export file by its header names, then ``load_sales_export``."""
    return load_sales_export(spark, read_delivered_csv(spark, path), target)


def load_sales_export_job(spark: SparkSession, source: str) -> DataFrame:
    """All-or-nothing load of the export table stored at ``source``."""
    return load_sales_export(spark, read_export(spark, source),
                             f"{output_root(spark)}/loaded_star")


def quarantine_split(raw: DataFrame, checkpoint: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split the export into rows to load and quarantined rows with reasons.

    A row is quarantined when a domain check fails or its row id is missing;
    exact copies count once.  Among the remaining rows, a row id on several
    rows keeps only its latest delivery and the others are ``superseded``.
    With ``checkpoint`` the de-duplicated lines and the ranked rows are saved
    once to the session's checkpoint folder, so the four tables written from
    them do not repeat those shuffles.
    """
    lines = raw.dropDuplicates(["source_file", "line_no"]).withColumn(
        "_set_aside", has_violation() | parse_row_id("row_id").isNull())
    if checkpoint:
        checkpoint_root(raw.sparkSession)
        lines = lines.checkpoint(eager=True)
    # Each row id has only its few restatements, so this window has no hot key.
    delivery = F.struct(*[F.col(c) for c in DELIVERY_ORDER])
    ranked = (lines.where(~F.col("_set_aside")).drop("_set_aside")
              .withColumn("_kept", delivery == F.max(delivery).over(
                  Window.partitionBy(parse_row_id("row_id")))))
    if checkpoint:
        ranked = ranked.checkpoint(eager=True)
    kept = ranked.where("_kept").drop("_kept")
    superseded = (ranked.where(~F.col("_kept")).drop("_kept")
                  .withColumn("reasons", F.array(F.lit("superseded"))))
    bad = (lines.where(F.col("_set_aside")).drop("_set_aside")
           .withColumn("reasons", violation_reasons()))
    quarantine = (bad.unionByName(superseded)
                  .select("source_file", "line_no", *EXPORT_COLUMNS, "exported_at", "reasons"))
    return kept, quarantine


def load_export_with_quarantine(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Load the export into a fresh star at ``target``, quarantining bad rows.

    Writes the quarantine first, then customers, products and order lines.
    Returns one row per written table with its row count.
    """
    kept, quarantine = quarantine_split(raw, checkpoint=True)
    counts = {}
    with published_together(spark, target) as folder:
        for name, df in (("quarantine", quarantine),
                         ("dim_customers", build_dim_customers(kept)),
                         ("dim_products", build_dim_products(kept)),
                         ("fact_orders", conform_sales_export(kept).select(*FACT_COLUMNS))):
            path = write_table(df, folder, name)
            counts[name] = spark.read.parquet(path).count()
    order = ["dim_customers", "dim_products", "fact_orders", "quarantine"]
    return spark.createDataFrame([(n, counts[n]) for n in order], "table_name string, row_count bigint")


def load_export_with_quarantine_job(spark: SparkSession, source: str) -> DataFrame:
    return load_export_with_quarantine(spark, read_export(spark, source),
                                       f"{output_root(spark)}/quarantine_load")
