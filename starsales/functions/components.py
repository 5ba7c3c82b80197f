"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsales.functions.joins import computed_once


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of a link table.

    ``links`` has two columns of one type; direction doesn't matter.  Each pass takes the smallest
    label among a node's neighbours and then that label's own label, so the distance covered about
    doubles with every pass.  Links and labels stay distributed; each pass is a saved table.
    """
    a, b = links.columns
    both = computed_once(links.select(F.col(a).alias("node"), F.col(b).alias("next"))
                         .union(links.select(b, a)).distinct())
    labels = computed_once(both.groupBy("node").agg(F.least("node", F.min("next")).alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "next"), "next")
                .groupBy("node").agg(F.min("component").alias("near")))
        hop = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        reached = computed_once(hop.join(labels.select(F.col("node").alias("via"), F.col("component")), "via")
                                .select("node", "old", "component"))
        labels = reached.select("node", "component")
        if reached.where(F.col("old") != F.col("component")).isEmpty():
            return labels
