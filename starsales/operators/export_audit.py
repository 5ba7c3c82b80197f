"""Audits of the delivered export files.

What arrived, how often, and where the export disagrees with itself or with
the stored star: the shape a fresh load would produce, lines delivered twice,
restated lines, attribute conflicts hidden by first-row-wins loading, and a
per-file delivery summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.functions.parsing import parse_date, parse_money, parse_row_id
from starsales.operators.quality import has_violation
from starsales.schema import (
    CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, DELIVERY_ORDER, EXPORT_COLUMNS, FACT_COLUMNS,
    PRODUCT_ATTRIBUTES, PRODUCT_COLUMNS)
from starsales.sources.star import read_export, read_fact

# Lines whose order date is more than this many days before their delivery
# date count as late.
LATE_AFTER_DAYS = 30


def export_load_audit(raw: DataFrame) -> DataFrame:
    """The export's shape and the rows each star table would get from a fresh load.

    Four rows: the export itself (all rows, its 21 business columns), the
    customer and product dimensions (distinct non-null ids) and the fact (all
    rows).  One pass over the export.
    """
    counts = raw.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct("customer_id").alias("customers"),
                     F.count_distinct("product_id").alias("products"))

    def entry(name: str, count_col: str, columns: list[str]):
        return F.struct(F.lit(name).alias("table_name"), F.col(count_col).alias("row_count"),
                        F.lit(len(columns)).alias("column_count"),
                        F.array(*[F.lit(c) for c in columns]).alias("columns"))

    return counts.select(F.inline(F.array(
        entry("sales_export", "rows", EXPORT_COLUMNS),
        entry("dim_customers", "customers", CUSTOMER_COLUMNS),
        entry("dim_products", "products", PRODUCT_COLUMNS),
        entry("fact_orders", "rows", FACT_COLUMNS))))


def duplicate_export_rows(raw: DataFrame) -> DataFrame:
    """File lines delivered more than once, with their number of copies.

    Restated lines (the same row id on another line) are not duplicates here.
    """
    return (raw.groupBy("source_file", "line_no")
            .agg(F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("source_file", "line_no", "row_id", "copies"))


def restated_export_lines(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored lines next to the export's latest restatement of the same row id.

    ``versions`` counts the distinct file lines carrying the id; the latest
    values come from the last delivery, converted as on load.  The export is
    reduced to one row per id before it meets the stored fact.
    """
    latest = F.max_by(F.struct("sales", "profit"), F.struct(*DELIVERY_ORDER))
    per_id = (raw.select(parse_row_id("row_id").alias("row_id"), "sales", "profit",
                         *DELIVERY_ORDER)
              .where(F.col("row_id").isNotNull())
              .groupBy("row_id")
              .agg(F.count_distinct("source_file", "line_no").alias("versions"),
                   latest.alias("_latest")))
    per_id = computed_once(per_id)
    return (fact.select("row_id", F.col("sales").alias("stored_sales"),
                        F.col("profit").alias("stored_profit"))
            .join(per_id, "row_id")
            .select("row_id", "versions", "stored_sales", "stored_profit",
                    parse_money(F.col("_latest.sales")).alias("latest_sales"),
                    parse_money(F.col("_latest.profit")).alias("latest_profit")))


def attribute_conflicts(raw: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """(key, attribute, value_count) where a key's rows carry several values.

    Values compare as exact text and NULL counts as one value.  The rows are
    unpivoted to (key, attribute, value) and de-duplicated before counting, so
    both steps aggregate partially and a hot key is never gathered whole.
    """
    values = (raw.where(F.col(key).isNotNull())
              .unpivot([key], attributes, "attribute", "value")
              .groupBy(key, "attribute", "value").agg(F.lit(1).alias("_one")))
    return (values.groupBy(key, "attribute").agg(F.count(F.lit(1)).alias("value_count"))
            .where(F.col("value_count") > 1))


def customer_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Customers whose export lines disagree on name, segment or address."""
    return attribute_conflicts(raw, "customer_id", CUSTOMER_ATTRIBUTES)


def product_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Products whose export lines disagree on category, sub-category or name."""
    return attribute_conflicts(raw, "product_id", PRODUCT_ATTRIBUTES)


def export_file_audit(raw: DataFrame) -> DataFrame:
    """One row per delivered file: size, repeats, bad and late lines, delivery times.

    ``bad_lines`` counts lines with any domain violation; ``late_lines`` counts
    lines whose order date is more than 30 days before the UTC date of
    delivery.  Rows are first reduced to one per file line, then per file.
    """
    delivered_on = F.to_date(F.to_utc_timestamp(F.col("exported_at"), F.current_timezone()))
    order_date = parse_date(F.col("order_date"))
    late = F.coalesce(F.datediff(delivered_on, order_date) > LATE_AFTER_DAYS, F.lit(False))
    per_line = (raw.groupBy("source_file", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max(has_violation().cast("int")).alias("bad"),
                     F.max(late.cast("int")).alias("late"),
                     F.min("exported_at").alias("first_at"),
                     F.max("exported_at").alias("last_at")))
    return (per_line.groupBy("source_file")
            .agg(F.sum("copies").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_lines"),
                 F.sum("bad").cast("bigint").alias("bad_lines"),
                 F.sum("late").cast("bigint").alias("late_lines"),
                 F.min("first_at").alias("first_exported_at"),
                 F.max("last_at").alias("last_exported_at"))
            .select("source_file", "row_count", "distinct_lines",
                    (F.col("row_count") - F.col("distinct_lines")).alias("repeated_rows"),
                    "bad_lines", "late_lines", "first_exported_at", "last_exported_at"))


def export_load_audit_job(spark: SparkSession, source: str) -> DataFrame:
    return export_load_audit(read_export(spark, source))


def duplicate_export_rows_job(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_export_rows(read_export(spark, source))


def restated_export_lines_job(spark: SparkSession, source: str) -> DataFrame:
    return restated_export_lines(read_export(spark, source), read_fact(spark, source))


def customer_attribute_conflicts_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_attribute_conflicts(read_export(spark, source))


def product_attribute_conflicts_job(spark: SparkSession, source: str) -> DataFrame:
    return product_attribute_conflicts(read_export(spark, source))


def export_file_audit_job(spark: SparkSession, source: str) -> DataFrame:
    return export_file_audit(read_export(spark, source))
