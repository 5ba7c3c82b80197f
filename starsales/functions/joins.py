"""Sides of a join that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starsales.session import checkpoint_root


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, saved to the session's checkpoint folder so that later steps don't recompute them.

    Whether a side is broadcast is left to adaptive execution, which knows its size in bytes.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
