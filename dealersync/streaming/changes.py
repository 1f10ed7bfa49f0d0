"""Structured Streaming forms of the incremental jobs.

The change feed is read as a file stream with a declared schema. Progress
lives in the query's checkpoint folder, so a stopped job resumes where it
left off: every commit is processed once, whatever order its files arrive
in, and a restart adds nothing twice.

* ``stream_changes``: loadable change rows to a Parquet file sink
  (exactly-once through the sink's commit log).
* ``stream_apply``: keeps a final table current with ``foreachBatch``; per
  key the table remembers the newest version applied (deletes as
  tombstones), so a late, older change never overwrites a newer one and a
  replayed micro-batch changes nothing. The table is partitioned by key and a
  micro-batch rewrites only the partitions it touches.
* ``stream_window_counts``: hourly tumbling-window counts per change type,
  stored per micro-batch. ``window_totals`` adds them up when the available
  input is done, so each window is published once and no row is ever dropped
  as late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..functions.columns import KEY, key_struct
from ..operators.changes import drop_preimages, project_columns
from ..schema import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE
from ..sources.keyed import ROWS_PER_PART, KeyedTable
from ..sources.tables import Warehouse

#: What a micro-batch stores of its windows.
PART_SCHEMA = ("batch_id long, window_start timestamp, window_end timestamp, "
               "change_type string, rows long")


def change_stream(spark: SparkSession, path: str, schema: StructType,
                  max_files: int | None = None) -> DataFrame:
    """A file stream over a change feed stored at ``path`` (a folder, or one file).

    ``max_files`` caps the files taken per micro-batch.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A single file streams as a one-file glob pattern under its folder.
        parent = str(hpath.getParent())
        return reader.option("basePath", parent).parquet(f"{parent}/{{{hpath.getName()}}}")
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_changes(spark: SparkSession, source: str, schema: StructType, sink: str,
                   checkpoint: str, columns: Sequence[str],
                   max_files: int | None = None) -> StreamingQuery:
    """Start the incremental extract: loadable rows with type and version to a file sink.

    ``max_files`` bounds the files per micro-batch, so a large backlog is
    worked off in several committed batches instead of one.
    """
    rows = project_columns(drop_preimages(change_stream(spark, source, schema, max_files)),
                           list(columns) + [CHANGE_TYPE, COMMIT_VERSION])
    return (rows.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(availableNow=True).start())


def fold_newest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep, per key (nulls equal), only distinct rows at the key's greatest version."""
    keyed = rows.dropDuplicates().withColumn(KEY, key_struct(keys))
    newest = keyed.groupBy(KEY).agg(F.max(COMMIT_VERSION).alias(COMMIT_VERSION))
    return keyed.join(newest, [KEY, COMMIT_VERSION], "left_semi").drop(KEY)


def stream_apply(spark: SparkSession, source: str, schema: StructType, state: Warehouse,
                 table: str, checkpoint: str, keys: Sequence[str],
                 columns: Sequence[str], rows_per_part: int = ROWS_PER_PART,
                 max_files: int | None = None) -> StreamingQuery:
    """Keep ``state.table`` current from a change stream, one micro-batch at a time.

    The state table holds the loaded columns plus change type and version of
    every key's newest rows (deletes kept as tombstones), partitioned by key.
    A micro-batch reads only the partitions its keys fall in, folds them with
    the batch and replaces just those, all in one step. Partitions are split as
    the table grows, so the work per batch follows the batch, not the table.
    Folding is idempotent, so a replayed micro-batch leaves the same state.
    ``current_rows`` turns the state into the table users read.
    """
    wanted = list(columns) + [CHANGE_TYPE, COMMIT_VERSION]
    target = KeyedTable(state, table, keys, rows_per_part)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = project_columns(drop_preimages(batch), wanted).persist(StorageLevel.DISK_ONLY)
        try:
            target.rewrite(incoming, lambda current, new: fold_newest(current.unionByName(new), keys))
        finally:
            incoming.unpersist()

    stream = change_stream(spark, source, schema, max_files)
    return (stream.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_rows(state_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The table users read from a stream-apply state table: tombstones dropped, distinct rows."""
    return (state_rows.where(F.col(CHANGE_TYPE) != F.lit(DELETE))
            .select(*columns).dropDuplicates())


def stream_window_counts(spark: SparkSession, source: str, schema: StructType, parts: str,
                         checkpoint: str, width: str = "1 hour",
                         max_files: int | None = None) -> StreamingQuery:
    """Count the rows per tumbling window of commit time and change type.

    Each micro-batch appends its own counts to the folder ``parts`` under its
    batch id. ``window_totals`` adds them up once the stream has ended.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col(CHANGE_TYPE).isNotNull())
         .groupBy(F.window(COMMIT_TIMESTAMP, width).alias("w"), F.col(CHANGE_TYPE).alias("change_type"))
         .agg(F.count(F.lit(1)).alias("rows"))
         .select(F.lit(batch_id).cast("long").alias("batch_id"), F.col("w.start").alias("window_start"),
                 F.col("w.end").alias("window_end"), "change_type", "rows")
         .write.mode("append").parquet(parts))

    return (change_stream(spark, source, schema, max_files).writeStream.foreachBatch(keep)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def window_totals(spark: SparkSession, parts: str) -> DataFrame:
    """One row per window and change type, over all micro-batches.

    A micro-batch that was replayed after a failure has stored the same counts
    twice; they count once.
    """
    spark.createDataFrame([], PART_SCHEMA).write.mode("append").parquet(parts)  # no batch, no folder
    once = spark.read.schema(PART_SCHEMA).parquet(parts).dropDuplicates(
        ["batch_id", "window_start", "change_type"])
    return once.groupBy("window_start", "window_end", "change_type").agg(F.sum("rows").alias("rows"))
