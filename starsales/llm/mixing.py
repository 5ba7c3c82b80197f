"""Mixing of sources to target weights, along a schedule that changes over the training.

Every source gets a share of all words by its weight.  Its documents are laid out in a fixed random
order, again and again if the share exceeds the source.  Where in the training a document comes
follows from the source's schedule: the words wanted up to that moment equal those that stand
before the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.llm.tables import read_table, saved

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How a source's weight runs from the start to the end of the training, for the same sources:
#: the heaviest sources fade out while the lightest come in.  Only the ratio of the two counts.
SCHEDULES = ((3.0, 1.0), (1.0, 1.0), (1.0, 3.0))
#: A source is used this many times at most.
MOST_EPOCHS = 3
#: Documents of a source are ordered in groups, so that no task orders a whole source: at least this many,
ORDERING_GROUPS = 1024
#: and enough for about this many rows in each.
GROUP_ROWS = 1_000_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target``, and the schedule's ``starts`` and ``ends``, per source.

    ``sizes`` has ``source`` and ``size``.  Targets share the total by weight; what exceeds
    ``MOST_EPOCHS`` times a source is shared again among the others.  That ends at one common level
    of words per weight: the highest of those that result when the first 0, 1, 2, ... sources by
    limit per weight stand at their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (F.col("place") % len(values) + 1).cast("int"))
    everything = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", F.row_number().over(by_name) - 1)
            .select("source", "source_size", pick(WEIGHTS).alias("weight"),
                    pick([s for s, _ in SCHEDULES]).alias("starts"), pick([e for _, e in SCHEDULES]).alias("ends"),
                    (F.col("source_size") * float(MOST_EPOCHS)).alias("limit"))
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0.0)))
                        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .select("source", "source_size", "starts", "ends",
                    F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target")))


def training_moment(share: Column) -> Column:
    """When (0 to 1) a source with a linear schedule has given this share of its words."""
    starts, ends = F.col("starts"), F.col("ends")
    return share * (starts + ends) / (starts + F.sqrt(starts * starts + (ends * ends - starts * starts) * share))


def mix(rows: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``moments`` to rows with ``doc_id``, ``source``, ``size``.

    ``moments`` has one entry for each time the mix takes the row, in order, and ``taken`` the words
    of all of them.  A row without words is taken as often as its neighbours; if its whole source
    has none, never.  Sources may be null.  Repeated rows are rows of their own.  ``rows`` is read
    three times and counted; other columns pass through.
    """
    order_groups = max(ORDERING_GROUPS, rows.count() // GROUP_ROWS)
    spread = F.xxhash64("doc_id", F.lit(17))
    grouped = rows.withColumn("order_group", F.pmod(spread, F.lit(order_groups)))
    before = Window.partitionBy("source").orderBy("order_group")
    groups = (grouped.groupBy("source", "order_group").agg(F.sum("size").alias("group_size"))
              .withColumn("group_start", F.sum("group_size").over(before) - F.col("group_size"))
              .withColumnsRenamed({"source": "of_source", "order_group": "of_group"}))
    targets = source_targets(rows).withColumnRenamed("source", "of_source")
    plan = (groups.join(targets, groups["of_source"].eqNullSafe(targets["of_source"]))
            .select(groups["of_source"], "of_group", "group_start", "source_size", "target", "starts", "ends"))
    within = Window.partitionBy("source", "order_group").orderBy(spread, "doc_id", "size")
    laid_out = (grouped.withColumn("end_in_group", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
                .join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("order_group") == F.col("of_group"))))
    middle = F.col("group_start") + F.col("end_in_group") - F.col("size") / 2
    # The row's middle decides, so a source misses its target by half a row at most.
    epochs = F.sequence(F.lit(0), F.lit(MOST_EPOCHS - 1))
    shares = F.transform(epochs, lambda epoch: (epoch * F.col("source_size") + middle) / F.nullif("target", F.lit(0.0)))
    return (laid_out.withColumn("shares", F.filter(shares, lambda share: share < 1))
            .select(*rows.columns, "source_size", "target", (F.size("shares") * F.col("size")).alias("taken"),
                    F.transform("shares", training_moment).alias("moments")))


def source_mix_job(spark: SparkSession, source: str) -> DataFrame:
    """How much of every document the mix takes and when, in the order of the training."""
    sizes = saved(read_table(spark, source, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")))
    # Rows that the mix never takes have no moment; their hash keeps them from ending up in one task.
    return (mix(sizes).orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), F.xxhash64("doc_id"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "moments"))
