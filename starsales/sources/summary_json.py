"""Saving the analysis summary as one JSON file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_summary_json(summary: DataFrame, path: str) -> None:
    """Write the summary's records as one UTF-8 file of JSON lines, replacing an earlier file.

    Fields keep their order and NULL fields are written explicitly.  A summary is
    a few short records, so they pass through the driver; Spark's own writer
    would leave a folder, which readers of a plain file cannot open.
    """
    spark = summary.sparkSession
    lines = summary.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line")).collect()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = place.getFileSystem(spark._jsc.hadoopConfiguration()).create(place, True)
    try:
        out.write(bytearray("".join(f"{row.line}\n" for row in lines), "utf-8"))
    finally:
        out.close()
