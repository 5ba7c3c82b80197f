"""The stored star and the delivered export table as Parquet.

A store is a folder holding one Parquet table per name
(``<root>/<name>.parquet``): ``dim_customers``, ``dim_products``,
``fact_orders`` and, for delivered exports, ``sales_export``.  Reads are lazy,
so filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the store at ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Open one stored table."""
    return spark.read.parquet(table_path(root, name))


def read_if_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been stored yet.

    Only a missing path counts as not stored; any other failure is the caller's to see.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Star:
    """The three star tables."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame


def read_star(spark: SparkSession, root: str) -> Star:
    """Open the stored star at ``root``."""
    return Star(fact=read_table(spark, root, "fact_orders"),
                customers=read_table(spark, root, "dim_customers"),
                products=read_table(spark, root, "dim_products"))


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_orders")


def read_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_customers")


def read_products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_products")


def read_export(spark: SparkSession, root: str) -> DataFrame:
    """Open the delivered export table: raw text lines plus delivery columns."""
    return read_table(spark, root, "sales_export")


def read_star_tables(spark: SparkSession, database: str) -> Star:
    """Open the star from catalog tables ``<database>.<table>``."""
    return Star(fact=spark.table(f"{database}.fact_orders"),
                customers=spark.table(f"{database}.dim_customers"),
                products=spark.table(f"{database}.dim_products"))


def write_star_tables(star: Star, database: str, mode: str = "overwrite") -> None:
    """Save the star as catalog tables, customers, then products, then order lines.

    For a metastore-backed deployment where readers find the tables by name.
    """
    spark = star.fact.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    star.customers.write.mode(mode).format("parquet").saveAsTable(f"{database}.dim_customers")
    star.products.write.mode(mode).format("parquet").saveAsTable(f"{database}.dim_products")
    star.fact.write.mode(mode).format("parquet").saveAsTable(f"{database}.fact_orders")


def _move(spark: SparkSession, old: str, new: str) -> None:
    """Give a folder a new name, or raise an error.

    Some file systems report a failed move only by its result, and some move a folder *into* an
    existing one of the new name.  Neither may pass for success.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(old).getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path(new)):
        raise FileExistsError(f"{new} exists already")
    if not files.rename(path(old), path(new)):
        raise OSError(f"could not move {old} to {new}")


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


@contextmanager
def published_new(spark: SparkSession, target: str) -> Iterator[str]:
    """A folder to write tables into, which becomes ``target`` once all are written.

    A stop before that leaves no ``target``.  If another run has published one meanwhile, this one fails.
    """
    target = target.rstrip("/")
    staged = f"{target}.loading-{uuid.uuid4().hex[:12]}"
    yield staged
    _move(spark, staged, target)


@contextmanager
def published_together(spark: SparkSession, target: str) -> Iterator[str]:
    """A folder to write tables into, which takes the place of ``target`` once all are written.

    A stop before that leaves ``target`` as it was.  An earlier store there is
    kept beside it under another name; if the new one can't take its place, it comes back.
    """
    target, run = target.rstrip("/"), uuid.uuid4().hex[:12]
    staged, replaced = f"{target}.loading-{run}", f"{target}.replaced-{run}"
    yield staged
    earlier = _exists(spark, target)
    if earlier:
        _move(spark, target, replaced)
    try:
        _move(spark, staged, target)
    except Exception:
        if earlier:
            _move(spark, replaced, target)
        raise


def write_table(df: DataFrame, root: str, name: str, mode: str = "overwrite") -> str:
    """Write ``df`` as table ``name`` under ``root`` and return its path."""
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return path
