"""Readers for lake tables, catalog tables, change feeds and raw folders.

Every reader returns a lazy DataFrame, so filters and projections applied
afterwards reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schema import COMMIT_VERSION


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a lake folder holding one dataset per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def snapshot_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """All current rows of a lake table stored at ``path`` in format ``fmt``."""
    return spark.read.format(fmt).load(path)


def catalog_scan(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of a table registered in the session catalog."""
    return spark.table(f"{database}.{table}")


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Every Parquet file under ``path``; with ``schema``, no file footers are inferred."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def change_feed_scan(spark: SparkSession, path: str, start: int | None = None,
                     end: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Change rows with ``start <= _commit_version <= end``; either bound may be open.

    With ``fmt="delta"`` the table format's own change feed is read (needs the
    Delta package on the classpath); otherwise the feed is a dataset holding
    the table's columns plus the three change metadata columns, and the
    version bounds become pushed-down filters (partition filters when the
    feed is partitioned by version).
    """
    if fmt == "delta":
        reader = spark.read.format("delta").option("readChangeFeed", "true")
        reader = reader.option("startingVersion", 0 if start is None else start)
        if end is not None:
            reader = reader.option("endingVersion", end)
        return reader.load(path)
    return version_range(spark.read.format(fmt).load(path), start, end)


def version_range(feed: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Rows of a change feed inside an inclusive version range."""
    cond: Column | None = None
    if start is not None:
        cond = F.col(COMMIT_VERSION) >= F.lit(start)
    if end is not None:
        upper = F.col(COMMIT_VERSION) <= F.lit(end)
        cond = upper if cond is None else cond & upper
    return feed if cond is None else feed.where(cond)


class Lake:
    """The source tables of one lake folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def table(self, name: str) -> DataFrame:
        return snapshot_scan(self.spark, self.path(name))


class Catalog:
    """The source tables of one catalog database, read by name."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def table(self, name: str) -> DataFrame:
        return catalog_scan(self.spark, self.database, name)
