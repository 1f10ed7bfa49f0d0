"""Writers: raw Parquet folders, bulk loads, delimited text, schema-evolving
appends, file compaction, calendar-safe copies and JDBC loads."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, StringType, StructType, TimestampNTZType,
                               TimestampType)

from ..operators.merge import append_rows
from ..session import apply_settings
from .lake import parquet_scan
from .tables import Warehouse, observed_write


def parquet_overwrite(df: DataFrame, path: str) -> int:
    """Replace the folder at ``path`` with ``df``'s rows; returns the rows written.

    The count is observed during the write, so the plan runs once.
    """
    return observed_write(df, path, mode="overwrite")


def truncate_table(warehouse: Warehouse, table: str) -> None:
    """Remove all rows of a table and keep its schema."""
    warehouse.replace(table, warehouse.read(table).where(F.lit(False)))


def bulk_load(spark: SparkSession, path: str, warehouse: Warehouse, table: str,
              truncate: bool = True) -> int:
    """Load every Parquet file under ``path`` into a table (columns by position).

    With ``truncate`` the table ends holding exactly the folder's rows;
    otherwise they are appended. Returns the rows the table holds afterwards
    (counted while writing).
    """
    rows = parquet_scan(spark, path)
    if truncate or not warehouse.exists(table):
        return warehouse.truncate_and_load(table, rows)
    current = warehouse.read(table)
    return warehouse.replace(table, append_rows(current, rows))


def jdbc_load(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Truncate and reload an existing table in an external SQL database.

    ``truncate`` keeps the table definition (no drop and re-create); each
    partition writes its rows over its own connection.
    """
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties))


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


# --- delimited text -------------------------------------------------------

_NULL_MARK = "\u0001null\u0001"


def _as_text(field) -> F.Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        full = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.regexp_replace(full, r"\.000000$", "")
    if isinstance(field.dataType, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def delimited_lines(df: DataFrame, sep: str = "|", quote: str = "`") -> DataFrame:
    """One text line per row: every non-null field quoted, quotes inside doubled.

    A null is an empty unquoted field and an empty string is two quote marks,
    so the two read back differently. Timestamps print as
    ``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when the microseconds are non-zero.
    """
    parts = []
    for field in df.schema.fields:
        text = _as_text(field)
        quoted = F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
        parts.append(F.when(text.isNull(), F.lit("")).otherwise(quoted))
    header = sep.join(df.columns)
    return df.select(F.concat_ws(sep, *parts).alias(header))


def delimited_export(df: DataFrame, path: str, sep: str = "|", quote: str = "`") -> int:
    """Write ``df`` as delimited UTF-8 text with a header line; returns rows written.

    Lines are written as plain text (no further quoting, so values with line
    breaks stay intact inside their quotes). Each output file starts with the
    header line, also that of an empty table, so the folder reads back with any CSV reader that skips one
    header per file.
    """
    lines = delimited_lines(df, sep, quote)
    header = F.lit(lines.columns[0])
    obs = Observation(f"lines_{uuid.uuid4().hex[:8]}")
    counted = lines.toDF("value").observe(obs, F.count(F.lit(1)).alias("rows"))
    # The low 33 bits of this id number the rows of a partition, which is one file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    text = counted.select(F.when(first, F.concat(header, F.lit("\n"), "value")).otherwise(F.col("value")))
    text.write.mode("overwrite").option("lineSep", "\n").text(path)
    rows = int(obs.get.get("rows", 0) or 0)
    if not rows:
        df.sparkSession.range(1).select(header).write.mode("overwrite").text(path)
    return rows


def read_delimited(spark: SparkSession, path: str, schema: StructType,
                   sep: str = "|", quote: str = "`") -> DataFrame:
    """Parse text written by ``delimited_export`` back into ``schema``."""
    text_schema = StructType([f.__class__(f.name, StringType(), True) for f in schema.fields])
    raw = (spark.read.schema(text_schema)
           .option("header", "true").option("sep", sep).option("quote", quote)
           .option("escape", quote).option("multiLine", "true")
           .option("nullValue", _NULL_MARK).option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "FAILFAST").option("encoding", "UTF-8")
           .csv(path))
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


# --- schema-evolving append -----------------------------------------------


def evolving_append(df: DataFrame, path: str) -> int:
    """Append a batch to a Parquet folder; the batch may bring new columns.

    Earlier files are never rewritten. Read the folder back with
    ``read_evolving`` so that rows written before a column existed show null.
    """
    return observed_write(df, path, mode="append")


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``evolving_append``, merging the file schemas by name."""
    return spark.read.option("mergeSchema", "true").parquet(path)


# --- compaction -----------------------------------------------------------

TARGET_FILE_BYTES = 100 * 1024 * 1024


def folder_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """(total bytes, number of data files) under a folder, from file-system metadata."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    total, count = 0, 0
    while files.hasNext():
        status = files.next()
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        total += status.getLen()
        count += 1
    return total, count


def compact_files(spark: SparkSession, src: str, dst: str,
                  target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite the Parquet files under ``src`` into ``dst`` as files of about ``target_bytes``.

    The file count is ceil(input bytes / target), never more than the input
    had; rows are unchanged. Input splits are merged with ``coalesce`` (a
    narrow dependency), so each task reads about ``target_bytes`` of input
    and writes one file without any shuffle. Returns the rows written.
    """
    total, count = folder_bytes(spark, src)
    files = max(1, min(count, math.ceil(total / target_bytes)))
    rows = spark.read.parquet(src)
    return observed_write(rows.coalesce(files), dst)


def compact_table(warehouse: Warehouse, table: str,
                  target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact a table's files and switch the table to the compacted folder."""
    spark = warehouse.spark
    location = (spark.sql(f"DESCRIBE TABLE EXTENDED {warehouse.name(table)}")
                .where(F.col("col_name") == "Location").first()["data_type"])
    total, count = folder_bytes(spark, location)
    files = max(1, min(count, math.ceil(total / target_bytes)))
    return warehouse.replace(table, warehouse.read(table).coalesce(files))


# --- calendar-safe copy ---------------------------------------------------


def calendar_safe_copy(spark: SparkSession, src: str, dst: str) -> int:
    """Copy a Parquet folder so very old and placeholder dates read back unchanged.

    Reads and writes use the proleptic Gregorian calendar with no rebasing, so
    0001-01-01 and 1899-12-31 23:59:59 keep their exact values.
    """
    apply_settings(spark)
    rows = (spark.read.option("datetimeRebaseMode", "CORRECTED")
            .option("int96RebaseMode", "CORRECTED").parquet(src))
    return observed_write(rows, dst)
