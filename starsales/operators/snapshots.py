"""Looking back over the dashboard reports that past refreshes stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsales.schema import TOTAL
from starsales.sources.star import read_table


def dashboard_snapshot_history(snapshots: DataFrame) -> DataFrame:
    """One row per stored snapshot: when it was made and how many rows each report has.

    A refresh that stopped half-way shows by the reports it lacks.
    """
    per_report = snapshots.groupBy("snapshot_id", "report_name").agg(
        F.count("*").alias("row_count"), F.min("stored_at").alias("stored_at"))
    named = F.when(F.col("report_name").isNotNull(), F.struct("report_name", "row_count"))
    return (per_report.groupBy("snapshot_id")
            .agg(F.min("stored_at").alias("created_at"), F.count("report_name").alias("report_count"),
                 F.sum("row_count").alias("row_count"), F.sort_array(F.collect_list(named)).alias("report_rows"))
            .orderBy("snapshot_id"))


def dashboard_restatements(snapshots: DataFrame) -> DataFrame:
    """Figures that differ between a report and its previous stored version.

    Each figure counts for its own snapshot and, as the earlier value, for the
    next one that has the report.  Grouping the two finds every difference
    without a join of the figures.  Nearly every stored row is a figure of its
    own, so the rows are dealt out before they are added up.
    """
    rows = snapshots.where("report_name is not null")
    in_time = Window.partitionBy("report_name").orderBy("snapshot_id")
    # One row per stored report, few beside the reports' own rows.
    versions = rows.select("snapshot_id", "report_name").distinct().select(
        "*", F.lag("snapshot_id").over(in_time).alias("earlier"), F.lead("snapshot_id").over(in_time).alias("later"))
    placed = rows.join(F.broadcast(versions), ["snapshot_id", "report_name"])
    sides = placed.select("report_name", "group_label", "total_sales", "total_profit", F.inline(F.array(
        F.struct(F.col("snapshot_id").alias("at"), F.col("earlier").alias("previous"), F.lit(True).alias("current")),
        F.struct(F.col("later").alias("at"), F.col("snapshot_id").alias("previous"), F.lit(False).alias("current")))))
    of = lambda column, current: F.sum(F.when(F.col("current") == current, F.col(column))).cast(TOTAL)
    figure = ["at", "report_name", "group_label"]
    compared = sides.where("at is not null and previous is not null").repartition(*figure).groupBy(*figure).agg(
        F.max("previous").alias("previous_snapshot_id"), F.bool_or("current").alias("has_current"),
        F.bool_or(~F.col("current")).alias("has_previous"),
        of("total_sales", False).alias("previous_sales"), of("total_sales", True).alias("current_sales"),
        of("total_profit", False).alias("previous_profit"), of("total_profit", True).alias("current_profit"))
    same = (F.col("previous_sales").eqNullSafe(F.col("current_sales"))
            & F.col("previous_profit").eqNullSafe(F.col("current_profit")))
    change = (F.when(~F.col("has_previous"), "added").when(~F.col("has_current"), "removed").when(~same, "changed"))
    return (compared.withColumn("change", change).where("change is not null")
            .select(F.col("at").alias("snapshot_id"), "report_name", "group_label", "previous_snapshot_id", "change",
                    "previous_sales", "current_sales", "previous_profit", "current_profit"))


def dashboard_snapshot_history_job(spark: SparkSession, source: str) -> DataFrame:
    return dashboard_snapshot_history(read_table(spark, source, "dashboard_snapshots"))


def dashboard_restatements_job(spark: SparkSession, source: str) -> DataFrame:
    return dashboard_restatements(read_table(spark, source, "dashboard_snapshots"))
