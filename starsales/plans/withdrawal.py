"""Taking a faulty delivery back out of the stored star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once
from starsales.plans.merge import qualifying_rows, write_upserted_star
from starsales.schema import DELIVERY_ORDER, FACT_COLUMNS
from starsales.session import output_root
from starsales.sources.star import published_together, read_export, read_fact, read_star


def withdrawn_lines(fact: DataFrame, raw: DataFrame, source_file: str) -> DataFrame:
    """The order lines that change when ``source_file`` is withdrawn from the export ``raw``.

    A line goes back to its latest other delivery, or to the line stored before any delivery, or goes
    altogether.  Lines that a later delivery restated don't change.
    """
    delivery, line = F.struct(*DELIVERY_ORDER), F.struct(*FACT_COLUMNS)
    from_others = F.when(F.col("source_file") != source_file, delivery)
    lines = (qualifying_rows(raw).groupBy("row_id")
             .agg(F.max_by("source_file", delivery).alias("origin"), F.max_by(line, delivery).alias("old"),
                  F.max_by(line, from_others).alias("other"))
             .where(F.col("origin") == source_file))
    stored = fact.select("row_id", line.alias("stored"))
    change = F.when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "reverted")
    return (computed_once(lines).join(stored, "row_id", "left").withColumn("new", F.coalesce("other", "stored"))
            .withColumn("change", change).where("change is not null")
            .select("row_id", "change", F.col("old.sales").alias("old_sales"), F.col("new.sales").alias("new_sales"),
                    F.col("old.profit").alias("old_profit"), F.col("new.profit").alias("new_profit")))


def withdraw_delivery(spark: SparkSession, source: str, target: str, source_file: str,
                      export: DataFrame | None = None) -> DataFrame:
    """Write the star at ``source`` with all deliveries but ``source_file`` merged in to ``target``.

    Customers and products that only this file brought are left out too.  The new star takes the place of
    the one at ``target`` once it is whole, and withdrawing a file again gives the same star.  Returns the
    order lines that differ from the star with the file.
    """
    raw = export if export is not None else read_export(spark, source)
    with published_together(spark, target) as folder:
        write_upserted_star(read_star(spark, source), raw.where(F.col("source_file") != source_file), folder)
    return withdrawn_lines(read_fact(spark, source), raw, source_file)


def withdraw_export_file_job(spark: SparkSession, source: str) -> DataFrame:
    """Withdraw the delivery with the most lines, as after a file that held a whole archive."""
    largest = read_export(spark, source).groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()
    return withdraw_delivery(spark, source, f"{output_root(spark)}/withdrawn_star", largest["source_file"] if largest else "")
