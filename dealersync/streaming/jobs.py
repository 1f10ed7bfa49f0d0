"""Runnable streaming jobs over a lake folder; each returns the sink read back.

Every job runs its stream to the end of the available input
(``availableNow``). Checkpoint and sink lie in ``run_folder``; called again with
the same folder, a job goes on where it stopped and picks up only new input
files. Without one it starts over in a new folder of the session's shared
storage.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from ..schema import INVOICE_COLUMNS, ORDER_COLUMNS, ORDER_KEY
from ..session import apply_settings, run_dir
from ..sources.lake import Lake
from ..sources.tables import Warehouse
from .changes import (current_rows, run_to_end, stream_apply, stream_changes, stream_window_counts,
                      window_totals)
from .matches import stream_matches


def _label(folder: str) -> str:
    """A database name part that stays the same for a run folder."""
    return f"{crc32(folder.encode()):08x}"


def stream_invoice_changes(spark: SparkSession, data_dir: str,
                           run_folder: str | None = None) -> DataFrame:
    """Invoice change rows streamed to a file sink, every commit exactly once."""
    apply_settings(spark)
    lake = Lake(spark, data_dir)
    root = run_folder or run_dir(spark, "stream-invoices")
    schema = lake.table("invoice_feed").schema
    run_to_end(stream_changes(spark, lake.path("invoice_feed"), schema, f"{root}/sink",
                              f"{root}/checkpoint", INVOICE_COLUMNS))
    return spark.read.parquet(f"{root}/sink")


def stream_apply_order_changes(spark: SparkSession, data_dir: str, run_folder: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Final order table kept current from the order change stream.

    ``max_files`` bounds the files of a micro-batch, for a backlog of many files.
    """
    apply_settings(spark)
    lake = Lake(spark, data_dir)
    root = run_folder or run_dir(spark, "stream-orders")
    state = Warehouse(spark, f"{root}/state", f"stream_{_label(root)}")
    schema = lake.table("order_feed").schema
    run_to_end(stream_apply(spark, lake.path("order_feed"), schema, state, "order_feed",
                            f"{root}/checkpoint", ORDER_KEY, ORDER_COLUMNS, max_files=max_files))
    return current_rows(state.read("order_feed"), ORDER_COLUMNS)


def stream_commit_windows(spark: SparkSession, data_dir: str,
                          run_folder: str | None = None) -> DataFrame:
    """Hourly change-row counts per change type, computed on the invoice change stream.

    The result table is replaced once per call, when all available input is counted.
    """
    apply_settings(spark)
    lake = Lake(spark, data_dir)
    root = run_folder or run_dir(spark, "stream-windows")
    result = Warehouse(spark, f"{root}/result", f"windows_{_label(root)}")
    schema = lake.table("invoice_feed").schema
    run_to_end(stream_window_counts(spark, lake.path("invoice_feed"), schema, f"{root}/parts",
                                    f"{root}/checkpoint"))
    result.replace("commit_windows", window_totals(spark, f"{root}/parts"))
    return result.read("commit_windows")


def stream_booking_invoices(spark: SparkSession, data_dir: str, run_folder: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Every booking with its invoice, reported once as soon as both have arrived.

    ``max_files`` bounds the files of a micro-batch, for a backlog of many files.
    """
    apply_settings(spark)
    root = run_folder or run_dir(spark, "stream-bookings")
    run_to_end(stream_matches(Lake(spark, data_dir), f"{root}/sink", f"{root}/checkpoint", max_files))
    return spark.read.parquet(f"{root}/sink")
