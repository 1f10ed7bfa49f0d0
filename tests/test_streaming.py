"""Streaming jobs survive restarts and out-of-order files (made-up feed files)."""

import datetime
import os
import shutil
import tempfile

from dealersync.sources.tables import Warehouse
from dealersync.streaming.changes import (PART_SCHEMA, current_rows, run_to_end, stream_apply,
                                          stream_changes, stream_window_counts, window_totals)

FEED = ("id string, v string, _change_type string, _commit_version bigint, "
        "_commit_timestamp timestamp")


def write_version(spark, folder, version, rows):
    """Drop one made-up commit into the source folder as a single Parquet file."""
    when = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=version)
    df = spark.createDataFrame([r + (version, when) for r in rows], FEED)
    staging = tempfile.mkdtemp(prefix="commit-")
    df.coalesce(1).write.mode("overwrite").parquet(f"{staging}/out")
    part = next(n for n in os.listdir(f"{staging}/out") if n.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{staging}/out/{part}", f"{folder}/commit-{version:04d}.parquet")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_file_sink_restart_adds_nothing_twice(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src = f"{root}/src"
    schema = spark.createDataFrame([], FEED).schema
    write_version(spark, src, 2, [("a", "x2", "update_postimage"), ("a", "x", "update_preimage")])
    write_version(spark, src, 1, [("a", "x", "insert"), ("b", "y", "insert"), ("b", "y", "insert")])
    run_to_end(stream_changes(spark, src, schema, f"{root}/sink", f"{root}/ck", ["id", "v"]))
    run_to_end(stream_changes(spark, src, schema, f"{root}/sink", f"{root}/ck", ["id", "v"]))
    write_version(spark, src, 3, [("c", "z", "insert"), ("d", "w", None)])
    write_version(spark, src, 4, [("e", "q", "delete")])
    run_to_end(stream_changes(spark, src, schema, f"{root}/sink", f"{root}/ck", ["id", "v"],
                              max_files=1))
    got = sorted_rows(spark.read.parquet(f"{root}/sink").select("id", "v", "_change_type"))
    assert got == [("a", "x", "insert"), ("a", "x2", "update_postimage"), ("b", "y", "insert"),
                   ("b", "y", "insert"), ("c", "z", "insert"), ("e", "q", "delete")]


def test_stream_apply_keeps_newest_version_per_key(spark):
    root = tempfile.mkdtemp(prefix="apply-")
    src = f"{root}/src"
    schema = spark.createDataFrame([], FEED).schema
    state = Warehouse(spark, f"{root}/state", "stream_apply_test")
    args = (spark, src, schema, state, "t", f"{root}/ck", ["id"], ["id", "v"])
    write_version(spark, src, 5, [("a", "new", "update_postimage"), ("b", "gone", "delete")])
    run_to_end(stream_apply(*args))
    # Older changes arrive late: they must not overwrite newer ones.
    write_version(spark, src, 3, [("a", "old", "insert"), ("b", "old", "insert"), ("c", "c1", "insert")])
    run_to_end(stream_apply(*args))
    run_to_end(stream_apply(*args))
    assert sorted_rows(current_rows(state.read("t"), ["id", "v"])) == [("a", "new"), ("c", "c1")]


def test_window_counts_equal_batch_counts(spark):
    root = tempfile.mkdtemp(prefix="windows-")
    src, parts = f"{root}/src", f"{root}/parts"
    schema = spark.createDataFrame([], FEED).schema
    assert window_totals(spark, parts).count() == 0
    write_version(spark, src, 1, [("a", "x", "insert"), ("b", "y", "insert")])
    run_to_end(stream_window_counts(spark, src, schema, parts, f"{root}/ck"))
    write_version(spark, src, 1 + 24, [("c", "x", "insert")])
    write_version(spark, src, 2, [("a", "x", "delete"), ("e", "e", None)])
    run_to_end(stream_window_counts(spark, src, schema, parts, f"{root}/ck", max_files=1))
    expected = [("delete", 1), ("insert", 1), ("insert", 2)]
    assert sorted_rows(window_totals(spark, parts).select("change_type", "rows")) == expected
    # A replayed micro-batch stores its counts again.
    spark.createDataFrame(spark.read.parquet(parts).where("batch_id = 0").collect(),
                          PART_SCHEMA).write.mode("append").parquet(parts)
    assert sorted_rows(window_totals(spark, parts).select("change_type", "rows")) == expected


def test_stream_apply_over_many_micro_batches(spark):
    root = tempfile.mkdtemp(prefix="apply-many-")
    src = f"{root}/src"
    schema = spark.createDataFrame([], FEED).schema
    state = Warehouse(spark, f"{root}/state", "stream_apply_many")
    # Made-up commits arriving out of version order, one file per micro-batch.
    write_version(spark, src, 4, [("a", "a4", "update_postimage"), ("b", "b", "delete")])
    write_version(spark, src, 2, [("a", "a2", "insert"), ("b", "b", "insert"), ("c", "c", "insert")])
    write_version(spark, src, 6, [("c", "c6", "update_postimage"), ("c", "c6", "update_postimage"),
                                  ("d", "d", "insert"), ("e", "e", None)])
    query = stream_apply(spark, src, schema, state, "t", f"{root}/ck", ["id"], ["id", "v"],
                         rows_per_part=2, max_files=1)
    run_to_end(query)
    assert len(query.recentProgress) >= 3
    for _, _, names in os.walk(f"{root}/state/t"):  # each replaced partition is one small file
        assert sum(n.endswith(".parquet") for n in names) <= 1
    assert sorted_rows(current_rows(state.read("t"), ["id", "v"])) == [("a", "a4"), ("c", "c6"), ("d", "d")]


def test_job_goes_on_in_its_run_folder(spark, tmp_path):
    from compare import data_dir, spark_bag
    from dealersync.streaming import jobs as stream_jobs
    for job in (stream_jobs.stream_invoice_changes, stream_jobs.stream_apply_order_changes,
                stream_jobs.stream_commit_windows):
        folder = str(tmp_path / job.__name__)
        first = spark_bag(job(spark, data_dir("sf0.001"), folder))
        assert first and spark_bag(job(spark, data_dir("sf0.001"), folder)) == first
