"""Customer attribute history as dated versions (slowly changing dimension).

First-row-wins loading keeps only a customer's first attributes.  This job
keeps every change instead.  Version 1 is the stored dimension row (with no
``valid_from``) or, for a customer not stored, its first export row.  Export
rows are then taken in delivery order (``exported_at``, ``source_file``,
``line_no``); each row whose attributes differ from the current version starts
the next version, valid from its delivery time.  ``valid_to`` is the next
version's ``valid_from``; only the last version is current.  Attributes
compare exactly, NULL equal to NULL, so exact copies and repeats of the
current version add nothing.

Scale: a key account can hold a large share of all lines, so the rows are
never gathered per customer.  They are split into chunks of one customer and
one delivery hour.  Changes are found inside each chunk by an ordered window;
a small per-chunk summary (first and last attributes, number of changes)
carries the comparison across chunk boundaries and numbers the versions.
Only that summary, one row per customer and hour, is windowed per customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.schema import CUSTOMER_ATTRIBUTES
from starsales.session import checkpoint_root, output_root
from starsales.sources.star import read_customers, read_export, write_table

# Width of a chunk of delivery time, in seconds.
CHUNK_SECONDS = 3600


def _events(customers: DataFrame, raw: DataFrame, attributes: Sequence[str]) -> DataFrame:
    attrs = F.struct(*[F.col(c) for c in attributes]).alias("attrs")
    stored = customers.select(
        "customer_id", attrs, F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(-1).cast("bigint").alias("chunk"),
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("at"),
                 F.lit(None).cast("string").alias("file"),
                 F.lit(None).cast("bigint").alias("line")).alias("seq"))
    delivered = raw.where(F.col("customer_id").isNotNull()).select(
        "customer_id", attrs, F.col("exported_at").alias("valid_from"),
        F.floor(F.unix_seconds("exported_at") / CHUNK_SECONDS).cast("bigint").alias("chunk"),
        F.struct(F.lit(1).alias("src"), F.col("exported_at").alias("at"),
                 F.col("source_file").alias("file"), F.col("line_no").alias("line")).alias("seq"))
    return stored.unionByName(delivered)


def customer_dim_history(customers: DataFrame, raw: DataFrame, checkpoint: bool = True,
                         attributes: Sequence[str] = CUSTOMER_ATTRIBUTES) -> DataFrame:
    """Every customer's attribute versions; see the module docstring.

    The chunk-windowed rows feed both the chunk summary and the final
    versions; with ``checkpoint`` they are computed and shuffled once, saved
    to the session's checkpoint folder, and read by both.  A change counts if it
    is in one of ``attributes``; the others are neither read nor returned.
    """
    in_chunk = Window.partitionBy("customer_id", "chunk").orderBy("seq")
    rows = (_events(customers, raw, attributes)
            .withColumn("_rn", F.row_number().over(in_chunk))
            .withColumn("_inner_start",
                        (F.col("_rn") > 1) & ~F.col("attrs").eqNullSafe(F.lag("attrs").over(in_chunk))))
    if checkpoint:
        checkpoint_root(rows.sparkSession)
        rows = rows.checkpoint(eager=True)

    summary = (rows.groupBy("customer_id", "chunk")
               .agg(F.min_by("attrs", "seq").alias("first_attrs"),
                    F.max_by("attrs", "seq").alias("last_attrs"),
                    F.min_by("valid_from", "seq").alias("first_from"),
                    F.min_by("valid_from", F.when(F.col("_inner_start"), F.col("seq")))
                    .alias("first_inner_from"),
                    F.sum(F.col("_inner_start").cast("int")).alias("inner_starts")))
    by_chunk = Window.partitionBy("customer_id").orderBy("chunk")
    prev_last = F.lag("last_attrs").over(by_chunk)
    summary = (summary
               .withColumn("first_is_start",
                           prev_last.isNull() | ~F.col("first_attrs").eqNullSafe(prev_last))
               .withColumn("starts", F.col("inner_starts") + F.col("first_is_start").cast("int"))
               .withColumn("offset", F.coalesce(F.sum("starts").over(
                   by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("total", F.sum("starts").over(Window.partitionBy("customer_id")))
               .withColumn("chunk_start_from",
                           F.when(F.col("first_is_start"), F.col("first_from"))
                           .otherwise(F.col("first_inner_from")))
               .withColumn("next_from", F.first(
                   F.when(F.col("starts") > 0, F.col("chunk_start_from")), ignorenulls=True)
                   .over(by_chunk.rowsBetween(1, Window.unboundedFollowing)))
               .select("customer_id", "chunk", "first_is_start", "offset", "total", "next_from"))

    starts = (rows.join(summary, ["customer_id", "chunk"])
              .where(F.col("_inner_start") | ((F.col("_rn") == 1) & F.col("first_is_start"))))
    versions = Window.partitionBy("customer_id", "chunk").orderBy("seq")
    return (starts
            .withColumn("version", (F.col("offset") + F.row_number().over(versions)).cast("int"))
            .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(versions),
                                               F.col("next_from")))
            .select("customer_id", "version", *[F.col(f"attrs.{c}").alias(c)
                                                for c in attributes],
                    "valid_from", "valid_to",
                    (F.col("version") == F.col("total")).alias("is_current")))


def write_customer_dim_history(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the history of the customers stored at ``source`` to ``target``.

    The table is rebuilt from its inputs and replaced, so a rerun with the same
    input leaves it unchanged.
    """
    history = customer_dim_history(read_customers(spark, source), read_export(spark, source))
    return spark.read.parquet(write_table(history, target, "customer_dim_history"))


def customer_dim_history_job(spark: SparkSession, source: str) -> DataFrame:
    return write_customer_dim_history(spark, source, f"{output_root(spark)}/history")
