"""Pipeline steps: failure isolation, skipping dependants and atomic replacement."""

import os
import shutil
import tempfile

from compare import data_dir
from dealersync.plans import jobs
from dealersync.plans.sync import extract_snapshots, load_staging
from dealersync.schema import MASTER_TABLES
from dealersync.sources.lake import Lake
from dealersync.sources.tables import Layout


def partial_lake(drop: str) -> str:
    """A copy of the small lake without one table."""
    src = data_dir("sf0.001")
    dst = tempfile.mkdtemp(prefix="lake-")
    for name in os.listdir(src):
        if name != f"{drop}.parquet":
            shutil.copy(os.path.join(src, name), dst)
    return dst


def test_missing_source_fails_only_its_table(spark):
    lake = Lake(spark, partial_lake("geo_states"))
    layout = Layout.fresh(spark, "test")
    statuses = {s.table_name: s for s in extract_snapshots(lake, layout)}
    assert statuses["geo_states"].status == "failed" and statuses["geo_states"].row_count is None
    assert all(s.status == "ok" for n, s in statuses.items() if n != "geo_states")


def test_nightly_run_skips_dependants(spark):
    folder = partial_lake("geo_states")
    out = {(r["step"], r["table_name"]): r for r in jobs.nightly_sync(spark, folder).collect()}
    assert out[("extract_snapshots", "geo_states")]["status"] == "failed"
    assert out[("stage", "geo_states")]["status"] == "skipped"
    assert out[("promote", "geo_states")]["status"] == "skipped"
    assert out[("promote", "invoice_feed")]["status"] == "ok"


def test_nightly_run_all_ok(spark):
    rows = jobs.nightly_sync(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 37
    assert all(r["status"] == "ok" for r in rows), [r for r in rows if r["status"] != "ok"]


def test_failed_load_keeps_previous_rows(spark):
    folder = data_dir("sf0.001")
    lake = Lake(spark, folder)
    layout = Layout.fresh(spark, "test")
    extract_snapshots(lake, layout)
    load_staging(layout, MASTER_TABLES)
    before = layout.staging().row_count("geo_states")
    shutil.rmtree(layout.raw_path("geo_states").replace("file:", ""))
    status = load_staging(layout, [t for t in MASTER_TABLES if t.name == "geo_states"])[0]
    assert status.status == "failed"
    assert layout.staging().row_count("geo_states") == before


def test_extract_matches_staging_and_empty_feed(spark):
    folder = data_dir("sf0.01")
    staged = {r["table_name"]: r["row_count"] for r in jobs.stage_transaction_tables(spark, folder).collect()}
    assert staged["invoice_feed"] == jobs.extract_invoice_latest_commit(spark, folder).count()
    assert staged["order_feed"] == jobs.extract_order_latest_commit(spark, folder).count()


def test_catalog_source_extract(spark):
    from dealersync.plans.sync import extract_catalog
    from dealersync.sources.lake import Catalog
    folder = data_dir("sf0.001")
    layout = Layout.fresh(spark, "test")
    source = Catalog(spark, "global_temp")
    for name in ("designations", "payroll_locations", "payroll_staff"):
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceGlobalTempView(name)
    statuses = {s.table_name: s for s in extract_catalog(source, layout)}
    assert all(s.status == "ok" for s in statuses.values())
    raw = spark.read.parquet(layout.raw_path("designations"))
    assert len(raw.columns) == 14
    assert statuses["payroll_staff"].row_count == spark.read.parquet(f"{folder}/payroll_staff.parquet").count()


def test_refreshed_views_equal_standalone_views(spark):
    from compare import spark_bag
    from dealersync.plans import views
    for name in ("sf0.01", "odd"):
        lake = Lake(spark, data_dir(name))
        warehouse = Layout.fresh(spark, "test").final()
        assert all(s.ok for s in views.refresh_views(lake, warehouse))
        for view, build in views.REPORT_VIEWS:
            assert spark_bag(warehouse.read(view)) == spark_bag(build(lake)), view


def test_split_feed_keeps_every_row_in_one_part(spark):
    from compare import spark_bag
    from dealersync.plans import checks
    from dealersync.session import run_dir
    lake = Lake(spark, data_dir("odd"))
    feed = lake.table("invoice_feed")
    good, bad = checks.split_feed(feed, lake.table("dealer_outlets"), run_dir(spark, "split"))
    assert good.columns == feed.columns and bad.columns == [*feed.columns, "reasons"]
    assert bad.where("size(reasons) = 0").count() == 0 < bad.count()
    assert spark_bag(good.unionByName(bad.drop("reasons"))) == spark_bag(feed)


def test_nightly_views_read_final_masters(spark):
    from compare import spark_bag
    from dealersync.plans import views
    folder = data_dir("sf0.01")
    layout = Layout.fresh(spark, "test")
    rows = jobs.nightly_sync(spark, folder, layout).collect()
    assert all(r["status"] == "ok" for r in rows)
    final = layout.final()
    lake = Lake(spark, folder)
    assert spark_bag(final.read("geo_villages")) == spark_bag(lake.table("geo_villages"))
    for view, build in views.REPORT_VIEWS:
        assert spark_bag(final.read(view)) == spark_bag(build(lake)), view


def test_empty_feed_extract_keeps_schema(spark):
    from pyspark.sql import functions as F
    from dealersync.schema import INVOICE_COLUMNS
    src = data_dir("sf0.001")
    lake = tempfile.mkdtemp(prefix="empty-lake-")
    spark.read.parquet(f"{src}/invoice_feed.parquet").where(F.lit(False)) \
        .write.parquet(f"{lake}/invoice_feed.parquet")
    out = jobs.extract_invoice_latest_commit(spark, lake)
    assert out.count() == 0
    assert out.columns == list(INVOICE_COLUMNS)
    from dealersync.plans import feeds
    shutil.copy(f"{src}/order_feed.parquet", lake)
    versions = {r["feed"]: r for r in feeds.latest_commit_version(Lake(spark, lake)).collect()}
    assert versions["invoice_feed"]["latest_version"] is None
    assert versions["invoice_feed"]["rows_at_latest"] == 0


def test_failed_upsert_keeps_old_rows(spark):
    import pytest
    from pyspark.sql import functions as F
    from dealersync.plans.sync import upsert_table
    from dealersync.schema import TableSpec
    layout = Layout.fresh(spark, "test")
    spec = TableSpec("t", "transaction", "upsert", ("k", "v"), ("k",))
    final = layout.final()
    # Made-up rows; the batch fails while it is being written.
    final.replace("t", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    bad = spark.createDataFrame([(1, "x")], "k int, v string").withColumn(
        "v", F.when(F.col("k") == 1, F.raise_error(F.lit("broken batch"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        upsert_table(layout, spec, bad)
    assert sorted(tuple(r) for r in final.read("t").collect()) == [(1, "a"), (2, "b")]
    good = spark.createDataFrame([(1, "x"), (3, "c")], "k int, v string")
    upsert_table(layout, spec, good)
    assert sorted(tuple(r) for r in final.read("t").collect()) == [(1, "x"), (2, "b"), (3, "c")]


def test_views_of_a_failed_table_are_skipped_and_keep_their_rows(spark):
    layout = Layout.fresh(spark, "test-views")
    jobs.nightly_sync(spark, data_dir("sf0.001"), layout).collect()
    before = layout.final().read("state_report_summary").count()
    second = jobs.nightly_sync(spark, partial_lake("geo_states"), layout).collect()
    views = {r["table_name"]: r["status"] for r in second if r["step"] == "refresh_views"}
    assert {v for v, s in views.items() if s == "skipped"} == {"state_report_summary", "region_report_summary"}
    assert set(views.values()) == {"ok", "skipped"}
    assert layout.final().read("state_report_summary").count() == before


def test_single_jobs_report_a_missing_source_as_failed(spark):
    for job, table in ((jobs.stage_master_tables, "geo_states"), (jobs.stage_transaction_tables, "order_feed"),
                       (jobs.promote_master_tables, "geo_states"), (jobs.load_catalog_direct, "designations")):
        rows = {r["table_name"]: r for r in job(spark, partial_lake(table)).collect()}
        assert rows[table]["status"] == "failed" and rows[table]["row_count"] is None
        assert table in rows[table]["error"]
        assert all(r["status"] == "ok" for name, r in rows.items() if name != table)


def test_long_errors_stay_whole():
    from dealersync.plans.status import run_isolated

    def fail():
        raise ValueError("x" * 5000)
    assert run_isolated("t", fail).error.endswith("x" * 5000)


def test_unreadable_mark_is_an_error(spark, tmp_path):
    import pytest
    marks = jobs.MarkStore(spark, str(tmp_path / "marks"))
    assert marks.get("invoice_feed") == -1
    marks.put("invoice_feed", 7)
    assert marks.get("invoice_feed") == 7
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("no Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        jobs.MarkStore(spark, str(broken)).get("invoice_feed")
