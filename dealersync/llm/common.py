"""Helpers that several operators share: stored intermediate tables, bounded
slices of text inside a task, and running totals without one-task windows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a lake folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _write(df: DataFrame, path: str, compression: str) -> None:
    """Adds the rows to a folder. The write's shuffle files go as soon as it ends."""
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("append").parquet(path, compression=compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """The same rows, written to the shared folder and read from there.

    Later steps then start from files that every executor can read, so a lost
    executor costs a few tasks and not the whole lineage. The write's shuffle
    files go as soon as it ends, so that a job of many steps does not pile them up.
    """
    return in_turns(lambda turn: df, 1, label, compression)


def in_turns(step: Callable[[int], DataFrame], turns: int, label: str, compression: str = "zstd") -> DataFrame:
    """The rows of all turns, each stored before the next one starts.

    So only one turn's shuffle files take disk at a time. All turns are read as
    one table, as Spark would run later joins once for each part of a union.
    """
    path = None
    for turn in range(turns):
        df = step(turn)
        path = path or run_dir(df.sparkSession, label)
        _write(df, path, compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, names: Collection[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with the columns called ``names`` renamed, and all columns under their own names.

    An operator that adds columns of these names can so return the caller's values.
    """
    renamed = {c: f"_own_{c}" for c in docs.columns if c in names}
    return docs.withColumnsRenamed(renamed), [F.col(renamed.get(c, c)).alias(c) for c in docs.columns]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Splits record batches so that each holds about ``limit`` bytes of text at most.

    A single longer text stays whole in a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def running_totals(rows: DataFrame, group: list[str], bucket: str, order: list[Column],
                   value: Column, name: str, summed: DataFrame | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before each one in its group.

    Rows are ordered by ``bucket`` and then by ``order``. A window only ever
    holds one bucket of a group; the buckets' totals, a row each, are summed
    separately. So a group of any size spreads over many tasks as long as the
    caller's buckets stay small. The buckets' totals come from ``summed``, if given:
    the same rows with no more columns than that takes.
    """
    totals = (rows if summed is None else summed).groupBy(*group, bucket).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(c).alias(f"_{c}") for c in [*group, bucket]],
        F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    within = (Window.partitionBy(*group, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, bucket]]
    condition = same[0]
    for other in same[1:]:
        condition = condition & other
    return (rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, condition)
            .withColumn(name, F.col(name) + F.col("_start"))
            .drop("_start", *[f"_{c}" for c in [*group, bucket]]))
