"""Exact duplicates found by sorting documents by content.

Texts are range-partitioned and sorted by their bytes, which puts equal texts
next to each other; neighbours are then compared in full. Only DataFrame
operations run, and the sort spills to disk when a partition is large.

Range boundaries are sampled rows that reach the Spark driver, so they must
stay small: they hold the first characters of a text, its digest and a salt
instead of the text. The salt also spreads a text that a large share of all
rows repeats over many partitions. The digest joins such parts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import set_aside, stored, table

HEAD_CHARS = 32
SALTS = 64


def content_runs(docs: DataFrame, normalise: Callable[[Column], Column] | None = None,
                 text: str = "text") -> DataFrame:
    """Every row, with the digest of its normalised text and its place in a run.

    A run is a stretch of equal neighbours in the content sort. ``run_place``
    is 1 for the row with the largest doc_id of a run, ``run_size`` the number
    of its rows. A null text counts as empty.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    if normalise is not None:
        content = F.coalesce(normalise(content), F.lit(""))
    keyed = docs.withColumns({
        "_content": content,
        "_head": F.substring(content, 1, HEAD_CHARS),
        "text_sha256": F.sha2(content, 256),
        "_salt": F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)),
    })
    sort_key = ["_head", "text_sha256", "_salt"]
    neighbours = Window.partitionBy(*sort_key, "_content").orderBy(F.col("doc_id").desc_nulls_last())
    return (keyed.repartitionByRange(*sort_key)
            .withColumn("run_place", F.row_number().over(neighbours))
            .withColumn("run_size", F.count(F.lit(1)).over(
                neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .drop("_content", "_head", "_salt"))


def duplicate_groups(docs: DataFrame,
                     normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per document with its group of equal texts.

    Returns doc_id, keep_id (largest doc_id of the group), group_size, kept and
    text_sha256. Exactly one row of a group has ``kept``, also when a doc_id is
    repeated. A row with a null doc_id stays only if its group has no other.
    The first rows of the runs, at most one per salt, make up the groups.
    """
    runs = stored(content_runs(docs.select("doc_id", "text"), normalise).drop("text"), "content-runs")
    groups = runs.where("run_place = 1").groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.sum("run_size").alias("group_size"))
    return runs.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("run_place") == 1)).alias("kept"),
        "text_sha256")


def deduplicate(docs: DataFrame,
                normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns kept.

    A group has at most one run per salt, so the second window is small for
    any size of group.
    """
    docs, own = set_aside(docs, ("text_sha256", "run_place", "run_size"))
    leaders = content_runs(docs, normalise).where("run_place = 1")
    group = Window.partitionBy("text_sha256").orderBy(F.col("doc_id").desc_nulls_last())
    return (leaders.withColumn("_place", F.row_number().over(group))
            .where("_place = 1").select(*own))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts among all documents; the largest doc_id stays."""
    return duplicate_groups(table(spark, folder, "documents"))
