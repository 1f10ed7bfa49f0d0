"""Shares and top-k over grouped counts, without gathering a hot group in one task.

* ``with_share`` divides each row's value by its group's total. The totals
  come from a grouped sum (partial aggregation per task) joined back on the
  group key, so adaptive execution can broadcast the small totals table
  instead of moving every row of a group to one window partition.
* ``top_k`` ranks in two stages: first within (group, bucket), where the
  bucket is a hash of the ranked item, keeping at most k rows per bucket;
  then within the group over those few survivors. A group holding a third
  of all rows is thus spread over ``buckets`` tasks, and the final ranking
  sees at most ``k * buckets`` rows per group.
* ``overall_rank`` numbers all rows of a table without a gap. Rows are sorted
  over all partitions; a window only adds up one row count per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_GROUP = "_group"


def with_share(counts: DataFrame, groups: Sequence[str], value: str, share: str = "share") -> DataFrame:
    """Add ``share`` = value / (sum of value over rows with equal ``groups``, nulls equal)."""
    keyed = counts.withColumn(_GROUP, F.struct(*[F.col(g) for g in groups]))
    totals = keyed.groupBy(_GROUP).agg(F.sum(value).alias("_total"))
    out = keyed.join(totals, [_GROUP], "inner")
    return out.withColumn(share, F.col(value) / F.col("_total")).drop(_GROUP, "_total")


def top_k(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
          item: str, rank: str = "rank", buckets: int = 16) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must break all ties).

    ``item`` names the column whose hash spreads a group's rows over buckets.
    """
    bucket = F.pmod(F.xxhash64(F.col(item)), F.lit(buckets))
    first = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    survivors = (rows.withColumn("_bucket", bucket)
                 .withColumn("_r", F.row_number().over(first))
                 .where(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*groups).orderBy(*order)
    ranked = survivors.withColumn(rank, F.row_number().over(final))
    return ranked.where(F.col(rank) <= k)


def overall_rank(rows: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number all rows from 1 in the given order, which must break all ties.

    The sorted rows are checkpointed, because their places must not change
    between counting and numbering them.
    """
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
              .withColumn("_part", F.shiftright("_place", 33)))
    counts = placed.groupBy("_part").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    number = (F.col("_place") - F.col("_first") + F.col("_before") + 1).cast("int")
    return placed.join(starts, "_part").withColumn(rank, number).drop("_part", "_place", "_first", "_before")
