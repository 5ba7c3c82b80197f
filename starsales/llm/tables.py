"""Reading corpus tables and cutting long lineages."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import starsales
from starsales.session import checkpoint_root


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """The table stored as Parquet under ``<source>/<name>.parquet``.

    Also tells Python workers where the driver found this package, for sessions on one machine that
    were started elsewhere.  On a cluster the package has to be installed or shipped.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(starsales.__file__).parents[1]))
    return spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")


def saved(rows: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
