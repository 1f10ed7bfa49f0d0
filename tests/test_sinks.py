"""Writers: delimited text round trip, schema-evolving append, compaction and
calendar-safe copies, on rows built here."""

import datetime as dt
import os
import tempfile

from dealersync.sources.sinks import (calendar_safe_copy, compact_files, delimited_export,
                                      delimited_lines, evolving_append, folder_bytes,
                                      read_delimited, read_evolving)

# Made-up employee rows for the test, with awkward text and dates.
SCHEMA = "emp_cd string, dealer_map_cd bigint, emp_name string, join_date timestamp_ntz"
ODD = [
    ("E1", 1, "pipe | inside", dt.datetime(2024, 1, 2, 3, 4, 5)),
    ("E2", None, "back`tick", dt.datetime(2024, 1, 2, 3, 4, 5, 120)),
    ("E3", 3, "new\nline", None),
    ("E4", 4, "  padded  ", dt.datetime(1, 1, 1)),
    ("E5", 5, "", dt.datetime(9999, 12, 31)),
    (None, 6, None, dt.datetime(1899, 12, 31, 23, 59, 59)),
    ("E1", 1, "pipe | inside", dt.datetime(2024, 1, 2, 3, 4, 5)),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_delimited_round_trip(spark):
    df = spark.createDataFrame(ODD, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="delim-"), "out")
    assert delimited_export(df, path) == len(ODD)
    assert rows(read_delimited(spark, path, df.schema)) == rows(df)


def test_delimited_text_format(spark):
    df = spark.createDataFrame([("a`b", 7, "", dt.datetime(2024, 5, 6, 7, 8, 9, 10))], SCHEMA)
    line = df.transform(delimited_lines).first()[0]
    assert line == "`a``b`|`7`|``|`2024-05-06 07:08:09.000010`"
    nulls = spark.createDataFrame([(None, None, None, dt.datetime(2024, 5, 6))], SCHEMA)
    assert nulls.transform(delimited_lines).first()[0] == "|||`2024-05-06 00:00:00`"


def test_evolving_append_reads_new_column_as_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="evolve-"), "t")
    evolving_append(spark.createDataFrame([(1, "a")], "id bigint, v string"), path)
    evolving_append(spark.createDataFrame([(2, "b", 9.5)], "id bigint, v string, amt double"), path)
    assert rows(read_evolving(spark, path).select("id", "v", "amt")) == [(1, "a", None), (2, "b", 9.5)]


def test_compaction_keeps_rows_and_bounds_files(spark):
    root = tempfile.mkdtemp(prefix="compact-")
    df = spark.range(0, 5000).selectExpr("id", "id % 7 AS k", "repeat('x', 20) AS pad")
    df.repartition(40).write.parquet(f"{root}/src")
    total, files = folder_bytes(spark, f"{root}/src")
    assert files == 40
    compact_files(spark, f"{root}/src", f"{root}/dst", target_bytes=total // 3)
    _, out_files = folder_bytes(spark, f"{root}/dst")
    assert out_files <= 4
    assert rows(spark.read.parquet(f"{root}/dst")) == rows(spark.read.parquet(f"{root}/src"))


def test_calendar_safe_copy_keeps_old_dates(spark):
    root = tempfile.mkdtemp(prefix="cal-")
    old = [(dt.datetime(1, 1, 1),), (dt.datetime(1582, 10, 10),), (dt.datetime(1899, 12, 31, 23, 59, 59),),
           (dt.datetime(9999, 12, 31),)]
    spark.createDataFrame(old, "d timestamp_ntz").write.parquet(f"{root}/src")
    calendar_safe_copy(spark, f"{root}/src", f"{root}/dst")
    assert rows(spark.read.parquet(f"{root}/dst")) == sorted(old, key=lambda r: str(r[0]))


def test_truncate_keeps_schema_and_bulk_load_appends(spark):
    from dealersync.sources.sinks import bulk_load, truncate_table
    from dealersync.sources.tables import Layout
    root = tempfile.mkdtemp(prefix="bulk-")
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string").write.parquet(f"{root}/raw")
    warehouse = Layout.fresh(spark, "test").staging()
    assert bulk_load(spark, f"{root}/raw", warehouse, "t") == 2
    assert bulk_load(spark, f"{root}/raw", warehouse, "t", truncate=False) == 4
    truncate_table(warehouse, "t")
    assert warehouse.read("t").count() == 0
    assert warehouse.read("t").columns == ["id", "v"]


def test_change_feed_scan_bounds(spark):
    from dealersync.sources.lake import change_feed_scan
    root = tempfile.mkdtemp(prefix="feed-")
    spark.range(10).selectExpr("id", "id AS _commit_version").write.parquet(f"{root}/feed")
    assert change_feed_scan(spark, f"{root}/feed", 3, 5).count() == 3
    assert change_feed_scan(spark, f"{root}/feed", 8).count() == 2
    assert change_feed_scan(spark, f"{root}/feed", 20).count() == 0


def test_empty_export_has_a_header(spark, tmp_path):
    path = str(tmp_path / "out")
    empty = spark.createDataFrame([], "a string, b int")
    assert delimited_export(empty, path) == 0
    assert [r.value for r in spark.read.text(path).collect()] == ["a|b"]
    assert read_delimited(spark, path, empty.schema).count() == 0
