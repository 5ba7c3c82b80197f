"""Z-scores against a whole column or against each group.

A z-score is ``(x - mean) / sd`` with ``x`` as a double and the mean and
sample standard deviation (divisor n-1) of all non-null values, the scored
row included.  It is NULL when ``x`` is NULL or NaN, when fewer than two values
are present, or when the deviation is zero.  A row is an outlier when
``|z| > threshold`` strictly; a NULL score is never an outlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_double(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _score(x: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd != 0, (x - mean) / sd)


def with_zscore(df: DataFrame, *cols: str, threshold: float = 2.0) -> DataFrame:
    """Add ``<col>_zscore`` and ``<col>_is_outlier`` for each column.

    The whole-table mean and deviation are one global aggregate, attached to
    every row as a scalar subquery: Spark runs the aggregate once (partial
    aggregation on every partition, one tiny final merge) and never moves the
    scored rows.
    """
    stats = df.select(F.struct(*[
        F.struct(F.avg(_as_double(c)).alias("mean"),
                 F.stddev_samp(_as_double(c)).alias("sd")).alias(c)
        for c in cols]).alias("stats"))
    # Bound to one column so the subquery is planned (and its scan run) once;
    # the scores below read the column.
    out = df.withColumn("_zstats", stats.scalar())
    for c in cols:
        z = _score(_as_double(c), F.col("_zstats")[c]["mean"], F.col("_zstats")[c]["sd"])
        out = out.withColumn(f"{c}_zscore", z)
        out = out.withColumn(f"{c}_is_outlier",
                             F.coalesce(F.abs(F.col(f"{c}_zscore")) > F.lit(threshold), F.lit(False)))
    return out.drop("_zstats")


def with_group_zscore(df: DataFrame, col: str, group_cols: list[str],
                      threshold: float = 2.0) -> DataFrame:
    """Add ``<col>_zscore`` and ``<col>_is_outlier`` scored within each group.

    Meant for already aggregated series (for example months per region), where
    each group holds a bounded number of rows.
    """
    w = Window.partitionBy(*group_cols)
    x = _as_double(col)
    z = _score(x, F.avg(x).over(w), F.stddev_samp(x).over(w))
    return (df.withColumn(f"{col}_zscore", z)
              .withColumn(f"{col}_is_outlier",
                          F.coalesce(F.abs(F.col(f"{col}_zscore")) > F.lit(threshold), F.lit(False))))
