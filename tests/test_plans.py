"""Physical-plan properties the jobs rely on at scale: filters reach the scan,
scans read only the columns used, no cartesian products."""

import contextlib
import io
import re

from compare import data_dir
from dealersync.operators.changes import apply_changes, commit_batch
from dealersync.plans import jobs, reports
from dealersync.schema import INVOICE_COLUMNS, INVOICE_KEY
from dealersync.sources.lake import Lake


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", text)


def test_commit_extract_pushes_filters_and_prunes(spark):
    feed = Lake(spark, data_dir("sf0.01")).table("invoice_feed")
    text = plan(commit_batch(feed, 7, INVOICE_COLUMNS))
    assert "EqualTo(_commit_version,7)" in text
    assert "Not(EqualTo(_change_type,update_preimage))" in text
    (schema,) = read_schemas(text)
    assert "remarks" not in schema and "inv_amt" not in schema


def test_complete_application_never_reads_free_text(spark):
    feed = Lake(spark, data_dir("sf0.01")).table("invoice_feed")
    text = plan(apply_changes(feed, INVOICE_KEY, INVOICE_COLUMNS))
    assert all("remarks" not in s for s in read_schemas(text))
    # The newest-version side reads only the key, the type and the version.
    assert any(s.count(":") == 8 for s in read_schemas(text))


def test_reports_have_no_cartesian_products(spark):
    folder = data_dir("sf0.01")
    lake = Lake(spark, folder)
    for df in (jobs.invoice_detail_view(spark, folder), jobs.state_report_summary(spark, folder),
               reports.top_villages_by_state(lake), reports.variant_mix_by_region(lake),
               jobs.staff_attrition_by_month(spark, folder), jobs.stale_open_bookings(spark, folder),
               jobs.staff_productivity_by_outlet(spark, folder), jobs.village_booking_funnel(spark, folder)):
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_k_ranks_in_two_stages(spark):
    text = plan(reports.top_villages_by_state(Lake(spark, data_dir("sf0.01"))))
    assert len(re.findall(r"\bWindow \(\d+\)", text)) >= 2


def test_aggregations_are_partial_before_exchange(spark):
    text = plan(reports.monthly_invoices_by_dealer(Lake(spark, data_dir("sf0.01"))))
    assert "partial_count" in text


def test_hot_key_is_split_when_folding(spark):
    """A made-up feed where one key holds a third of all rows at one version."""
    from pyspark.sql import functions as F

    from dealersync.operators.changes import live_rows
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        hot = F.col("id") % 3 == 0
        feed = spark.range(30_000).select(
            F.when(hot, F.lit("HOT")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("k"),
            F.col("id").cast("string").alias("v"), F.lit("insert").alias("_change_type"),
            F.when(hot, F.lit(5)).otherwise(F.col("id") % 7).cast("bigint").alias("_commit_version"))
        folded = live_rows(feed, ["k"])
        assert len(folded.collect()) == 30_000
        final_plan = folded._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final_plan
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
