"""Appending delivered files to a stored star, each file whole or not at all.

Files are loaded in the order of their delivery.  A file is refused if any row fails a check or any of
its keys is stored already, be it in the star or by an earlier file.  That looks like one load after
the other, but only keys tie files together: a file goes in as soon as it comes first for each of its
keys among the files still open, and those that share a key with it are refused.  A few rounds over
the files' keys settle all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.functions.parsing import parse_row_id
from starsales.operators.modelling import build_dim_customers, build_dim_products, build_fact_lines
from starsales.operators.quality import has_violation
from starsales.schema import CUSTOMER_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS
from starsales.session import output_root
from starsales.sources.star import Star, published_together, read_export, read_star, write_table

KEY = ["kind", "key"]


def _file_keys(raw: DataFrame) -> DataFrame:
    """The distinct keys of each file: row, customer and product ids."""
    ids = {"row": parse_row_id("row_id").cast("string"), "customer": F.col("customer_id"), "product": F.col("product_id")}
    each = F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in ids.items())))
    return raw.select("source_file", each).where("key is not null").distinct()


def _stored_keys(star: Star) -> DataFrame:
    tables = (("row", star.fact, "row_id"), ("customer", star.customers, "customer_id"), ("product", star.products, "product_id"))
    parts = [table.select(F.lit(kind).alias("kind"), F.col(column).cast("string").alias("key")) for kind, table, column in tables]
    return parts[0].union(parts[1]).union(parts[2])


def _sound_files(raw: DataFrame) -> DataFrame:
    """Each file's place in the order of delivery, its rows, and whether all of them pass."""
    per_id = raw.groupBy("source_file", parse_row_id("row_id").alias("id")).agg(
        F.count("*").alias("rows"), F.bool_or(has_violation()).alias("bad"), F.min("exported_at").alias("first"))
    return per_id.groupBy("source_file").agg(
        F.struct(F.min("first").alias("first"), F.col("source_file")).alias("turn"), F.sum("rows").alias("lines"),
        F.bool_and(~F.col("bad") & F.col("id").isNotNull() & (F.col("rows") == 1)).alias("sound"))


def settle_files(raw: DataFrame, star: Star) -> DataFrame:
    """One row per delivered file: whether it is appended, and the keys that were stored before it."""
    files = computed_once(_sound_files(raw))
    keys = _file_keys(raw).join(files.select("source_file", "turn", "sound"), "source_file")
    in_star = _stored_keys(star).withColumn("in_star", F.lit(True))
    keys = computed_once(keys.join(in_star, KEY, "left").withColumn("in_star", F.coalesce("in_star", F.lit(False))))
    names = lambda rows: rows.select("source_file").distinct()
    open_ = computed_once(keys.where("sound").join(names(keys.where("in_star")), "source_file", "left_anti"))
    appended = open_.limit(0)
    while not open_.isEmpty():
        first = open_.groupBy(*KEY).agg(F.min("turn").alias("first"))
        next_ = (open_.join(first, KEY).groupBy("source_file")
                 .agg(F.bool_and(F.col("turn") == F.col("first")).alias("free")).where("free"))
        entered = computed_once(open_.join(next_, "source_file", "left_semi"))
        appended = computed_once(appended.union(entered))
        refused = names(open_.join(entered.select(*KEY), KEY, "left_semi"))
        open_ = computed_once(open_.join(refused, "source_file", "left_anti"))
    added = appended.select(*KEY, F.col("turn").alias("added"))
    stored = (keys.join(added, KEY, "left").groupBy("source_file").agg(
        F.count_if(F.col("in_star") | F.coalesce(F.col("added") < F.col("turn"), F.lit(False))).alias("stored_keys"),
        *(F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("customer", "product"))))
    entered = names(appended).withColumn("entered", F.lit(True))
    count = lambda column: F.when(F.col("entered"), F.col(column)).otherwise(0).cast("bigint")
    return (files.join(stored, "source_file", "left").join(entered, "source_file", "left").select(
        "source_file", F.when(F.col("entered"), "appended").otherwise("rejected").alias("status"),
        F.coalesce("stored_keys", F.lit(0)).alias("stored_keys"), count("customers").alias("customers_added"),
        count("products").alias("products_added"), count("lines").alias("lines_added")))


def append_export_files(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append the files of the export stored at ``source`` to its star; the longer star goes to ``target``.

    Appended files share no keys, so their dimension rows are built together.
    The three tables appear at ``target`` at once; ``source`` stays as it is.
    """
    raw, star = read_export(spark, source), read_star(spark, source)
    outcome = computed_once(settle_files(raw, star))
    rows = raw.join(outcome.where("status = 'appended'").select("source_file"), "source_file", "left_semi")
    with published_together(spark, target) as folder:
        for name, stored, new, columns in (("dim_customers", star.customers, build_dim_customers(rows), CUSTOMER_COLUMNS),
                                           ("dim_products", star.products, build_dim_products(rows), PRODUCT_COLUMNS),
                                           ("fact_orders", star.fact, build_fact_lines(rows), FACT_COLUMNS)):
            write_table(stored.select(*columns).unionByName(new.select(*columns)), folder, name)
    return outcome


def append_export_files_job(spark: SparkSession, source: str) -> DataFrame:
    return append_export_files(spark, source, f"{output_root(spark)}/appended_star")
