"""Joining the order and invoice change streams.

An invoice may arrive long before or after its order, so both sides are kept in
the query's state for good and nothing is dropped as late. Each side keeps only
its distinct keys. A pair of distinct keys meets once, whatever is delivered
again, so every match is reported exactly once without a further check.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import all_not_null
from ..schema import CHANGE_TYPE, INSERT, ORDER_LINK, UPDATE_POSTIMAGE
from ..sources.lake import Lake
from .changes import change_stream

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks instead of in memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


def booking_matches(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each order key with the number and type of each of its invoices, once.

    Inserts and after-images count, of the invoices only those not cancelled.
    Null parts of the order key never match. Works on streams and tables.
    """
    def linkable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(CHANGE_TYPE).isin(INSERT, UPDATE_POSTIMAGE) & all_not_null(ORDER_LINK))

    booked = linkable(orders).select(*ORDER_LINK).dropDuplicates()
    invoiced = (linkable(invoices).where(F.col("cancel_date").isNull())
                .select(*ORDER_LINK, "inv_num", "inv_type").dropDuplicates())
    return booked.join(invoiced, list(ORDER_LINK))


def stream_matches(lake: Lake, sink: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Start reporting matches to the Parquet folder ``sink``; each micro-batch reports its own.

    ``max_files`` caps the files of each feed per micro-batch.
    """
    def feed(name: str) -> DataFrame:
        return change_stream(lake.spark, lake.path(name), lake.table(name).schema, max_files)

    matches = booking_matches(feed("order_feed"), feed("invoice_feed"))
    with _state_on_disk(lake.spark):
        return (matches.writeStream.format("parquet").option("path", sink)
                .option("checkpointLocation", checkpoint).outputMode("append")
                .trigger(availableNow=True).start())
