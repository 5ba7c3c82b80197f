"""Data-quality checks: the star's constraints as Spark jobs.

Parquet has no keys, length limits or typed text columns, so each constraint a
database would enforce on load is a query that lists its violations:

* ``check_domains`` -- export values the star's types and lengths cannot hold;
* ``check_primary_keys`` -- keys a load would leave NULL, repeated or stored twice;
* ``check_foreign_keys`` -- stored lines naming no dimension row.

Clean input gives no rows.  Only violations are produced; nothing is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.functions.parsing import parse_row_id
from starsales.operators.modelling import typed_value
from starsales.schema import LENGTH_LIMITS, TYPED_COLUMNS
from starsales.sources.star import read_customers, read_export, read_fact, read_products


def _domain_checks() -> list[tuple[str, str, Column]]:
    """(column, problem, failing condition) for every checked column."""
    checks = [(column, "too_long", F.length(F.col(column)) > limit)
              for column, limit in LENGTH_LIMITS.items()]
    checks += [(column, "invalid", F.col(column).isNotNull() & typed_value(column).isNull())
               for column in TYPED_COLUMNS]
    return checks


def domain_violations() -> list[Column]:
    """One struct per checked column: its problem, or NULL when the value is fine."""
    return [F.when(bad, F.struct(F.lit(column).alias("column_name"),
                                 F.lit(problem).alias("problem"),
                                 F.col(column).alias("value")))
            for column, problem, bad in _domain_checks()]


def has_violation() -> Column:
    """True when any column of the export row fails its domain check.

    A plain disjunction, so it stays inside whole-stage code generation.
    """
    out = F.lit(False)
    for _, _, bad in _domain_checks():
        out = out | F.coalesce(bad, F.lit(False))
    return out


def violation_reasons() -> Column:
    """``problem:column`` for each failed check, plus ``missing:row_id``."""
    return F.array_compact(F.array(
        *[F.when(bad, F.lit(f"{problem}:{column}")) for column, problem, bad in _domain_checks()],
        F.when(parse_row_id("row_id").isNull(), F.lit("missing:row_id"))))


def check_domains(raw: DataFrame) -> DataFrame:
    """Every export value the star's column types and length limits cannot hold.

    ``too_long`` for text over its limit in characters; ``invalid`` for a
    present typed value that does not convert.  NULLs are never violations.
    One row per (file, line, column); exact repeated rows are reported once.
    All checks run in one pass over the export: rows that pass are dropped
    first, and only failing rows are unfolded into one row per check.
    """
    return (raw.where(has_violation())
            .select("source_file", "line_no", "row_id", F.explode(F.array(*domain_violations())).alias("v"))
            .where(F.col("v").isNotNull())
            .select("source_file", "line_no", "row_id", "v.column_name", "v.problem", "v.value")
            .dropDuplicates(["source_file", "line_no", "column_name"]))


def check_primary_keys(raw: DataFrame, fact: DataFrame, customers: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Keys that loading the export into the stored star would break.

    Fact keys (row ids as converted on load): ``null`` for rows without one,
    ``repeated`` for an id on several export rows (exact copies count),
    ``stored`` for an id already in the fact.  Dimension keys: each distinct
    customer or product id already stored gives ``stored``.  ``row_count`` is
    the number of export rows carrying the key.

    The export is reduced to one row per key first; those key counts (small
    next to the stored star) are what meet the stored tables.
    """
    fact_keys = computed_once(raw.select(parse_row_id("row_id").alias("key"))
                              .groupBy("key").agg(F.count(F.lit(1)).alias("row_count")))
    null_keys = fact_keys.where(F.col("key").isNull()).select(
        F.lit("fact_orders").alias("table_name"), F.lit(None).cast("string").alias("key_value"),
        F.lit("null").alias("problem"), "row_count")
    repeated = fact_keys.where(F.col("key").isNotNull() & (F.col("row_count") > 1)).select(
        F.lit("fact_orders").alias("table_name"), F.col("key").cast("string").alias("key_value"),
        F.lit("repeated").alias("problem"), "row_count")
    stored_fact = (fact.select(F.col("row_id").alias("key")).join(fact_keys, "key")
                   .select(F.lit("fact_orders").alias("table_name"),
                           F.col("key").cast("string").alias("key_value"),
                           F.lit("stored").alias("problem"), "row_count"))

    def stored_dimension(name: str, key: str, dim: DataFrame) -> DataFrame:
        counts = (raw.where(F.col(key).isNotNull()).groupBy(key)
                  .agg(F.count(F.lit(1)).alias("row_count")))
        return (counts.join(dim.select(key), key, "left_semi")
                .select(F.lit(name).alias("table_name"), F.col(key).alias("key_value"),
                        F.lit("stored").alias("problem"), "row_count"))

    return (null_keys.unionByName(repeated).unionByName(stored_fact)
            .unionByName(stored_dimension("dim_customers", "customer_id", customers))
            .unionByName(stored_dimension("dim_products", "product_id", products)))


def check_star_keys(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Primary-key problems inside a stored star: NULL or repeated keys per table.

    One row per (table_name, key_value, problem) with the number of rows
    carrying it; a clean star gives none.
    """
    def problems(name: str, key: str, df: DataFrame) -> DataFrame:
        counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count"))
        return (counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))
                .select(F.lit(name).alias("table_name"), "key_value",
                        F.when(F.col("key_value").isNull(), F.lit("null"))
                        .otherwise(F.lit("repeated")).alias("problem"), "row_count"))

    return (problems("fact_orders", "row_id", fact)
            .unionByName(problems("dim_customers", "customer_id", customers))
            .unionByName(problems("dim_products", "product_id", products)))


def check_foreign_keys(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Stored lines whose non-null customer or product id names no dimension row.

    Ids compare as exact text.  A line can give two rows; NULL ids are not
    violations.  The distinct ids meet the dimension first; lines are fetched
    only for the few that it lacks.
    """
    def dangling(column: str, dim: DataFrame) -> DataFrame:
        lines = fact.select("row_id", column).where(F.col(column).isNotNull())
        unknown = lines.select(column).distinct().join(dim.select(column), column, "left_anti")
        return (lines.join(unknown, column, "left_semi")
                .select("row_id", F.lit(column).alias("column_name"), F.col(column).alias("value")))

    return dangling("customer_id", customers).unionByName(dangling("product_id", products))


def check_domains_job(spark: SparkSession, source: str) -> DataFrame:
    return check_domains(read_export(spark, source))


def check_primary_keys_job(spark: SparkSession, source: str) -> DataFrame:
    return check_primary_keys(read_export(spark, source), read_fact(spark, source),
                              read_customers(spark, source), read_products(spark, source))


def check_foreign_keys_job(spark: SparkSession, source: str) -> DataFrame:
    return check_foreign_keys(read_fact(spark, source), read_customers(spark, source),
                              read_products(spark, source))


def check_star_keys_job(spark: SparkSession, source: str) -> DataFrame:
    return check_star_keys(read_fact(spark, source), read_customers(spark, source),
                           read_products(spark, source))
