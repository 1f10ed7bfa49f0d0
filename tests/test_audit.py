"""Auditing and repairing stored tables, histories of states and amendments, on made-up rows."""

from pyspark.sql import functions as F

from compare import data_dir, spark_bag
from dealersync.operators.changes import amendments, apply_changes, history_as_of, state_as_of, table_drift
from dealersync.plans import jobs
from dealersync.plans.audit import audit_final_tables
from dealersync.schema import ORDER_COLUMNS, ORDER_KEY, TRANSACTION_TABLES
from dealersync.sources.keyed import KeyedTable
from dealersync.sources.lake import Lake
from dealersync.sources.tables import Layout


def test_every_kind_of_drift(spark):
    stored = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (None, "n"), (6, "f"), (6, "g")], "k long, v string")
    true = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "x"), (5, "e"), (None, "n"), (6, "g"), (6, "f")], "k long, v string")
    assert sorted(map(tuple, table_drift(stored, true, ["k"]).collect())) == [
        (2, 2, 1, "repeated"), (3, 1, 1, "stale"), (4, 1, 0, "deleted"), (5, 0, 1, "missing")]
    assert table_drift(true, true, ["k"]).isEmpty()


def test_repaired_tables_equal_the_source(spark):
    """Half of the true rows are stored, some of them changed or twice."""
    lake = Lake(spark, data_dir("odd"))
    layout = Layout.fresh(spark, "audit-test")
    true = {}
    for table in TRANSACTION_TABLES:
        rows = apply_changes(lake.table(table.name), table.keys, table.columns)
        true[table.name] = spark_bag(rows)
        part = rows.where(F.xxhash64(*table.keys) % 2 == 0)
        changed = part.where(F.xxhash64(*table.keys) % 3 == 0).withColumn(table.columns[-2], F.lit("changed"))
        KeyedTable(layout.final(), table.name, table.keys, 200).rewrite(
            part.unionAll(changed), lambda current, new: new)
    report = audit_final_tables(lake, layout)
    assert {r.drift for r in report.select("drift").distinct().collect()} >= {"missing", "stale"}
    for table in TRANSACTION_TABLES:
        assert spark_bag(layout.final().read(table.name)) == true[table.name]
    assert audit_final_tables(lake, layout).isEmpty()


def test_history_gives_the_order_book_at_any_version(spark):
    folder = data_dir("odd")
    history = jobs.order_history_table(spark, folder)
    feed = Lake(spark, folder).table("order_feed")
    columns = history.columns[:-4]
    newest = feed.agg(F.max("_commit_version")).first()[0]
    for version in (0, newest // 3, newest - 1, newest):
        assert spark_bag(history_as_of(history, version)) == spark_bag(state_as_of(feed, ORDER_KEY, columns, version))
    current = history.where("to_version IS NULL").select(*ORDER_COLUMNS).distinct()
    assert spark_bag(current) == spark_bag(jobs.apply_order_changes(spark, folder))


def test_amendments_of_paired_and_unpaired_images(spark):
    rows = [(1, "a", 1.5, "update_preimage", 7), (1, "b", 1.5, "update_postimage", 7), (1, "b", 1.5, "update_postimage", 7),
            (2, "a", 2.0, "update_postimage", 7), (None, None, 0.0, "update_preimage", 8),
            (None, "x ", 2.25, "update_postimage", 8), (3, "a", 0.0, "update_preimage", 9),
            (3, "a", 0.0, "update_postimage", 9), (4, "a", 0.0, "insert", 9)]
    feed = spark.createDataFrame(rows, "k long, v string, n double, _change_type string, _commit_version long").select(
        "k", "v", F.col("n").cast("decimal(9,2)").alias("n"), "_change_type", "_commit_version",
        F.timestamp_seconds("_commit_version").alias("_commit_timestamp"))
    got = amendments(feed, ["k"]).drop("committed_at").collect()
    assert {tuple(r) for r in got} == {
        (1, 7, "v", "a", "b"), (2, 7, None, None, None), (None, 8, "v", None, "x "), (None, 8, "n", "0.00", "2.25")}
