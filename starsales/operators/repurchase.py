"""How long customers take to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.sources.star import read_fact


def customer_repurchase_survival(fact: DataFrame) -> DataFrame:
    """The share of customers still waiting after each number of days (Kaplan-Meier estimate).

    Every day on which a customer buys starts a wait, which ends on their next one.  The last wait is
    still open and has lasted until the latest order date of all lines, so that customers who may yet
    return aren't taken for lost.  Lines without a customer or date are ignored.

    Lines are cut to one row per customer and day at once, so a key account is no hot key.  The curve
    itself has one row for each length of a wait.
    """
    days = fact.select("customer_id", "order_date").dropna().distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    last = days.select(F.max("order_date")).scalar()
    waits = (days.withColumn("next", following)
             .select(F.datediff(F.coalesce("next", last), "order_date").alias("days"), F.col("next").isNotNull().alias("ended"))
             .groupBy("days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("reordered")))
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (waits.withColumn("at_risk", F.sum("waits").over(longer)).where("reordered > 0")
            .withColumn("waiting_share", F.product(1 - F.col("reordered") / F.col("at_risk")).over(shorter))
            .select("days", "at_risk", "reordered", "waiting_share").orderBy("days"))


def customer_repurchase_survival_job(spark: SparkSession, source: str) -> DataFrame:
    return customer_repurchase_survival(read_fact(spark, source))
