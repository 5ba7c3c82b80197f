"""A star that keeps every version: each delivered file is one merge, and none is lost.

A versioned store holds what each merge changed, not a copy of the star, and a log with one row per
version that says where it came from::

    <store>/runs/00000001/log.parquet            versions 1 and up, made by one run
    <store>/runs/00000001/lines.parquet          order lines that these versions added or replaced
    <store>/runs/00000001/dim_customers.parquet  customers first seen in them
    <store>/runs/00000001/dim_products.parquet

Version 1 is the star that the store starts from; it stays where it lies and must not change.  Every
run starts from the last finished version and takes the files that the log lacks.  Its folder gets
its name once all is written, so a stopped run leaves no version, and of two runs at the same time one
fails.  A run with nothing new adds nothing.

``read_version`` gives the star as it was after any version, which is how a changed figure is traced
to its delivery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.plans.merge import qualifying_rows
from starsales.schema import (
    CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, DELIVERY_ORDER, FACT_COLUMNS, PRODUCT_ATTRIBUTES, PRODUCT_COLUMNS, TOTAL)
from starsales.session import output_root
from starsales.sources.star import Star, published_new, read_export, read_if_stored, read_star, write_table

LOG = ("version int, operation string, source_file string, delivered_at timestamp, lines_added bigint, "
       "lines_replaced bigint, customers_added bigint, products_added bigint, line_count bigint, "
       "total_sales decimal(20,2)")
DIMENSIONS = {"dim_customers": ("customer_id", CUSTOMER_ATTRIBUTES), "dim_products": ("product_id", PRODUCT_ATTRIBUTES)}


def _stored(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """One table of all finished runs."""
    return read_if_stored(spark, f"{store.rstrip('/')}/runs/{'[0-9]' * 8}/{name}.parquet")


def version_history(spark: SparkSession, store: str) -> DataFrame:
    """One row per finished version: what made it, what it changed, and the star's size since."""
    log = _stored(spark, store, "log")
    return (spark.createDataFrame([], LOG) if log is None else log).orderBy("version")


def _changed_lines(spark: SparkSession, store: str) -> DataFrame | None:
    return _stored(spark, store, "lines")


def _first_version(star: Star) -> DataFrame:
    """The log of a new store: the star it starts from."""
    rows = star.fact.agg(F.count("*").alias("lines"), F.sum("sales").cast(TOTAL).alias("total_sales"))
    size = lambda table: table.select(F.count("*")).scalar()
    return rows.select(
        F.lit(1).alias("version"), F.lit("load").alias("operation"), F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("timestamp").alias("delivered_at"), F.col("lines").alias("lines_added"),
        F.lit(0).cast("long").alias("lines_replaced"), size(star.customers).alias("customers_added"),
        size(star.products).alias("products_added"), F.col("lines").alias("line_count"), "total_sales")


def _line_changes(pending: DataFrame, current: DataFrame) -> DataFrame:
    """The lines of ``pending`` that win over all earlier ones of their row id.

    ``pending`` has one row per row id and version, and ``current`` the line that each of these row ids
    has so far.  Adds ``before``, the line's sales so far, and ``is_new``.
    """
    earlier = Window.partitionBy("row_id").orderBy("version").rowsBetween(Window.unboundedPreceding, -1)
    rows = pending.withColumn("is_pending", F.lit(True)).unionByName(
        current.withColumn("is_pending", F.lit(False)), allowMissingColumns=True)
    # A row id has one row per delivery that restates it, so these windows have no hot key.
    ranked = rows.withColumns({
        "best": F.max("delivery").over(earlier), "so_far": F.count("*").over(earlier),
        "before": F.max_by("sales", F.struct(F.col("delivery").isNotNull(), "delivery")).over(earlier)})
    wins = F.col("best").isNull() | (F.col("delivery") > F.col("best"))
    return ranked.where(F.col("is_pending") & wins).withColumn("is_new", F.col("so_far") == 0).drop("is_pending", "best", "so_far")


def _known(spark: SparkSession, star: Star, store: str, name: str) -> DataFrame:
    key = DIMENSIONS[name][0]
    base = (star.customers if name == "dim_customers" else star.products).select(key)
    added = _stored(spark, store, name)
    return base if added is None else base.unionByName(added.select(key))


def merge_deliveries(spark: SparkSession, source: str, store: str, export: DataFrame | None = None) -> DataFrame:
    """Make one version of each delivered file that the store hasn't seen; returns the whole history.

    Files are taken by their first delivery time, then name.  All of them go through one pass: their lines
    are compared with those before them, in earlier files of the run as well as in the store.  A file makes
    a version even if it changes nothing.  ``export`` defaults to the table stored with the star.
    """
    star, raw = read_star(spark, source), export if export is not None else read_export(spark, source)
    log = version_history(spark, store)
    last = log.orderBy(F.desc("version")).first()
    start = None if last else _first_version(star)
    last_version = last["version"] if last else 1
    files = computed_once(
        raw.groupBy("source_file").agg(F.min("exported_at").alias("delivered_at")).join(log.select("source_file"), "source_file", "left_anti")
        .withColumn("version", F.row_number().over(Window.orderBy("delivered_at", "source_file")) + last_version))
    if last and files.isEmpty():
        return log

    rows = computed_once(qualifying_rows(raw.join(files.select("source_file"), "source_file", "left_semi"))
                         .join(files.select("source_file", "version"), "source_file"))
    # How a line ranks among those of its row id; a line of the first version has no delivery and ranks last.
    delivery = F.struct(*DELIVERY_ORDER)
    pending = rows.groupBy("row_id", "version").agg(
        F.max_by(F.struct(*FACT_COLUMNS[1:]), delivery).alias("line"), F.max(delivery).alias("delivery")).select(
        "row_id", "version", "line.*", "delivery")
    first = star.fact.select("row_id", F.lit(1).alias("version"), "sales", F.lit(None).cast(pending.schema["delivery"].dataType).alias("delivery"))
    merged = _changed_lines(spark, store)
    current = first if merged is None else first.unionByName(merged.select(first.columns))
    current = current.join(pending.select("row_id").distinct(), "row_id", "left_semi")

    with published_new(spark, f"{store.rstrip('/')}/runs/{last_version + 1 if last else 1:08d}") as folder:
        lines = spark.read.parquet(write_table(_line_changes(pending, current), folder, "lines"))
        added = {}
        for name, (key, attributes) in DIMENSIONS.items():
            seen = (rows.where(F.col(key).isNotNull()).groupBy(key, "version")
                    .agg(F.min_by(F.struct(*attributes), delivery).alias("row"), F.min(delivery).alias("delivery"))
                    .select(key, "version", "row.*", "delivery"))
            unseen = seen.join((star.customers if name == "dim_customers" else star.products).select(key), key, "left_anti")
            table = spark.read.parquet(write_table(unseen, folder, name))
            earlier = _known(spark, star, store, name)
            added[name] = (table.groupBy(key).agg(F.min("version").alias("version")).join(earlier, key, "left_anti")
                           .groupBy("version").agg(F.count("*").alias(name)))
        write_table(_log(files, lines, added, last, start), folder, "log")
    return version_history(spark, store)


def _log(files: DataFrame, lines: DataFrame, added: dict[str, DataFrame], last, start: DataFrame | None) -> DataFrame:
    """The run's log: one row per file, and the first version in a new store."""
    changes = lines.groupBy("version").agg(
        F.count_if("is_new").alias("lines_added"), F.count_if(~F.col("is_new")).alias("lines_replaced"),
        F.sum(F.when(F.coalesce("sales", "before").isNotNull(),
                     F.coalesce("sales", F.lit(0)) - F.coalesce("before", F.lit(0)))).alias("more_sales"))
    figures = files.join(changes, "version", "left")
    for table in added.values():
        figures = figures.join(table, "version", "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    # One row per file: small enough to be added up in order.
    so_far = Window.orderBy("version")
    first = start if start is not None else files.sparkSession.createDataFrame([last], LOG)
    steps = figures.select(
        "version", F.lit("merge").alias("operation"), "source_file", "delivered_at", number("lines_added").alias("lines_added"),
        number("lines_replaced").alias("lines_replaced"), number("dim_customers").alias("customers_added"),
        number("dim_products").alias("products_added"), number("lines_added").alias("line_count"),
        F.col("more_sales").cast(TOTAL).alias("total_sales"))
    totalled = first.unionByName(steps).withColumns({
        "line_count": F.sum("line_count").over(so_far), "total_sales": F.sum("total_sales").over(so_far).cast(TOTAL)})
    return (totalled if start is not None else totalled.where(F.col("version") > last["version"])).coalesce(1)


def read_version(spark: SparkSession, source: str, store: str, version: int) -> Star:
    """The star as it was after ``version``; ``source`` is the star that the store started from."""
    star, lines = read_star(spark, source), _changed_lines(spark, store)
    until: Column = F.col("version") <= version
    if lines is None:
        return star
    latest = (lines.where(until).groupBy("row_id").agg(F.max_by(F.struct(*FACT_COLUMNS[1:]), "version").alias("line"))
              .select("row_id", "line.*"))
    fact = (star.fact.select(*FACT_COLUMNS).join(latest.select("row_id"), "row_id", "left_anti").unionByName(latest))

    def dimension(name: str, stored: DataFrame, columns: list[str]) -> DataFrame:
        key, attributes = DIMENSIONS[name]
        first = (_stored(spark, store, name).where(until).groupBy(key)
                 .agg(F.min_by(F.struct(*attributes), "delivery").alias("row")).select(key, "row.*"))
        return stored.select(*columns).unionByName(first)

    return Star(fact, dimension("dim_customers", star.customers, CUSTOMER_COLUMNS),
                dimension("dim_products", star.products, PRODUCT_COLUMNS))


def star_version_history_job(spark: SparkSession, source: str) -> DataFrame:
    """The history of a new store to which all delivered files are merged."""
    return merge_deliveries(spark, source, f"{output_root(spark)}/star_versions/{uuid.uuid4().hex[:12]}")
