"""Per-table status rows returned by every pipeline step.

A failing table is reported and the step goes on with the next one, so one
bad source never stops the others.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

OK = "ok"
FAILED = "failed"
SKIPPED = "skipped"

STATUS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("status", StringType(), False),
    StructField("row_count", LongType(), True),
    StructField("error", StringType(), True),
])

VIEW_STATUS_SCHEMA = StructType([StructField("view_name", StringType(), False)]
                                + STATUS_SCHEMA.fields[1:])

STEP_STATUS_SCHEMA = StructType([StructField("step", StringType(), False)] + STATUS_SCHEMA.fields)


@dataclass(frozen=True)
class Status:
    table_name: str
    status: str
    row_count: int | None = None
    error: str | None = None

    @property
    def ok(self) -> bool:
        return self.status == OK


def run_isolated(name: str, work: Callable[[], int]) -> Status:
    """Run one table's work; any exception becomes a failed status."""
    try:
        return Status(name, OK, int(work()), None)
    except Exception as exc:  # one table's failure must not stop the others
        message = f"{type(exc).__name__}: {exc}".strip()
        if not message:
            message = traceback.format_exc(limit=1)
        return Status(name, FAILED, None, message)


def skipped(name: str, reason: str) -> Status:
    return Status(name, SKIPPED, None, reason)


def status_frame(spark: SparkSession, statuses: list[Status],
                 schema: StructType = STATUS_SCHEMA) -> DataFrame:
    rows = [(s.table_name, s.status, s.row_count, s.error) for s in statuses]
    return spark.createDataFrame(rows, schema)


def step_frame(spark: SparkSession, steps: list[tuple[str, Status]]) -> DataFrame:
    rows = [(step, s.table_name, s.status, s.row_count, s.error) for step, s in steps]
    return spark.createDataFrame(rows, STEP_STATUS_SCHEMA)
