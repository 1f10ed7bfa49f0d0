"""Runnable jobs: each takes a Spark session and a lake folder holding one
Parquet dataset per source table, and returns a DataFrame.

Jobs that write (extracts, loads, refreshes) do so under a fresh folder in
the shared checkpoint folder of the session and return either the rows read
back from what they wrote or one status row per table.
"""

from __future__ import annotations

import os
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import (CATALOG_TABLES, CHANGE_TYPE, COMMIT_VERSION, INVOICE_COLUMNS, INVOICE_KEY,
                      MASTER_TABLES, TRANSACTION_TABLES, spec)
from ..session import apply_settings, run_dir, shared_dir
from ..sources.lake import Lake, change_feed_scan
from ..sources.sinks import (calendar_safe_copy as copy_calendar_safe, delimited_export,
                             parquet_overwrite, read_delimited)
from ..sources.tables import Layout
from . import (checks, facts, feeds, forecast, links, masking, models, reports, staff, territory, timing,
               views)
from .status import VIEW_STATUS_SCHEMA, status_frame, step_frame
from .sync import (depends_on, extract_catalog, extract_changes, extract_snapshots, load_direct,
                   load_staging, promote_masters, promote_transactions)


def _lake(spark: SparkSession, data_dir: str) -> Lake:
    apply_settings(spark)
    return Lake(spark, data_dir)


# --- extract, stage, promote, load -----------------------------------------


def _extract_one(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    layout = Layout.fresh(spark, "extract")
    status = extract_changes(lake, layout, [spec(name)])[0]
    if not status.ok:
        raise RuntimeError(status.error)
    return spark.read.parquet(layout.raw_path(name))


def _failures(statuses: list) -> list:
    """The failed ones, so that a single job reports a table with its original error."""
    return [s for s in statuses if not s.ok]


def extract_invoice_latest_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest invoice commit written to its raw folder, read back (22 loaded columns)."""
    return _extract_one(spark, data_dir, "invoice_feed")


def extract_order_latest_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest order-book commit written to its raw folder, read back (9 loaded columns)."""
    return _extract_one(spark, data_dir, "order_feed")


def extract_master_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each master table copied in full to raw; one status row per table."""
    lake = _lake(spark, data_dir)
    return status_frame(spark, extract_snapshots(lake, Layout.fresh(spark, "snapshots")))


def extract_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designation and payroll catalog tables copied to raw; one status row per table."""
    lake = _lake(spark, data_dir)
    return status_frame(spark, extract_catalog(lake, Layout.fresh(spark, "catalog")))


def stage_master_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot extract, then truncate-and-load of the six master staging tables."""
    lake = _lake(spark, data_dir)
    layout = Layout.fresh(spark, "stage-masters")
    extracted = extract_snapshots(lake, layout)
    ready, _ = depends_on(extracted, MASTER_TABLES)
    return status_frame(spark, load_staging(layout, ready) + _failures(extracted))


def stage_transaction_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-commit extract, then truncate-and-load of the invoice and order staging tables."""
    lake = _lake(spark, data_dir)
    layout = Layout.fresh(spark, "stage-transactions")
    extracted = extract_changes(lake, layout)
    ready, _ = depends_on(extracted, TRANSACTION_TABLES)
    return status_frame(spark, load_staging(layout, ready) + _failures(extracted))


def promote_master_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, stage and fully refresh the six final master tables."""
    lake = _lake(spark, data_dir)
    layout = Layout.fresh(spark, "promote-masters")
    extracted = extract_snapshots(lake, layout)
    staged = load_staging(layout, depends_on(extracted, MASTER_TABLES)[0])
    ready, _ = depends_on(staged, MASTER_TABLES)
    return status_frame(spark, promote_masters(layout, ready) + _failures(staged + extracted))


def load_catalog_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog extract, then truncate-and-load of the three final catalog tables."""
    lake = _lake(spark, data_dir)
    layout = Layout.fresh(spark, "catalog-direct")
    extracted = extract_catalog(lake, layout)
    ready, _ = depends_on(extracted, CATALOG_TABLES)
    return status_frame(spark, load_direct(layout, ready) + _failures(extracted))


def refresh_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store the seven report views in order; one status row per view."""
    lake = _lake(spark, data_dir)
    layout = Layout.fresh(spark, "views")
    statuses = views.refresh_views(lake, layout.final())
    return status_frame(spark, statuses, VIEW_STATUS_SCHEMA)


def nightly_sync(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """The whole run over a lake folder: extract, stage, promote, catalog load
    and view refresh; one status row per step and table (see ``run_nightly``)."""
    lake = _lake(spark, data_dir)
    return step_frame(spark, run_nightly(lake, layout or Layout.fresh(spark, "nightly")))


def run_nightly(source, layout: Layout) -> list:
    """Run every step in dependency order over any table source (a lake folder
    or a catalog database); returns (step, status) pairs.

    A table whose earlier step failed is skipped by the later steps instead
    of loading stale data, and so are the views that read it, which keep their
    rows of the last good run. Views read master and catalog tables from the
    freshly promoted final layer and the change feeds from the source.
    """
    steps: list = []

    def record(step, statuses):
        steps.extend((step, s) for s in statuses)
        return statuses

    changes = record("extract_changes", extract_changes(source, layout))
    snaps = record("extract_snapshots", extract_snapshots(source, layout))
    cats = record("extract_catalog", extract_catalog(source, layout))
    staged_specs, skips = depends_on(snaps + changes, MASTER_TABLES + TRANSACTION_TABLES)
    staged = record("stage", load_staging(layout, staged_specs) + skips)
    masters, skips_m = depends_on(staged, MASTER_TABLES)
    txns, skips_t = depends_on(staged, TRANSACTION_TABLES)
    record("promote", promote_masters(layout, masters) + skips_m
           + promote_transactions(layout, txns) + skips_t)
    catalog_ready, skips_c = depends_on(cats, CATALOG_TABLES)
    record("load_catalog", load_direct(layout, catalog_ready) + skips_c)
    final = layout.final()
    stale = {s.table_name for _, s in steps if not s.ok}
    record("refresh_views", views.refresh_views(facts.FinalTables(source, final), final, stale=stale))
    return steps


# --- report views ----------------------------------------------------------


def invoice_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.invoice_detail(_lake(spark, data_dir))


def village_coverage_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.village_coverage(_lake(spark, data_dir))


def village_reach_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.village_reach(_lake(spark, data_dir))


def outlet_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.outlet_summary(_lake(spark, data_dir))


def tehsil_executive_count_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.tehsil_executives(_lake(spark, data_dir))


def state_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.state_summary(_lake(spark, data_dir))


def region_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.region_summary(_lake(spark, data_dir))


# --- change feeds ------------------------------------------------------------


def _newest(lake: Lake, name: str) -> int:
    row = lake.table(name).agg(F.max(COMMIT_VERSION)).first()
    return int(row[0]) if row and row[0] is not None else -1


class MarkStore:
    """Last processed version per table, kept as a small Parquet table.

    A new mark is written as a new file set only after the data it covers
    was written, so a failed run leaves the old mark. Without any mark the
    version is -1; a mark that cannot be read is an error.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def get(self, table: str) -> int:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return -1
        rows = self.spark.read.parquet(self.path).where(F.col("table_name") == table)
        row = rows.agg(F.max("version")).first()
        return -1 if row is None or row[0] is None else int(row[0])

    def put(self, table: str, version: int) -> None:
        frame = self.spark.createDataFrame([(table, int(version))], "table_name string, version bigint")
        frame.write.mode("append").parquet(self.path)


def catch_up(spark: SparkSession, lake: Lake, raw_path: str, marks: MarkStore,
             table: str = "invoice_feed") -> DataFrame:
    """Extract every commit after the stored mark up to the newest, then move the mark.

    The raw folder is replaced with those rows (22 columns plus change type
    and version); a rerun with no new commits writes no rows and keeps the mark.
    """
    mark = marks.get(table)
    newest = _newest(lake, table)
    feed = change_feed_scan(spark, lake.path(table), start=mark + 1, end=newest)
    rows = feeds.changes_after(feed, mark, newest, INVOICE_COLUMNS)
    parquet_overwrite(rows, raw_path)
    if newest > mark:
        marks.put(table, newest)
    return spark.read.parquet(raw_path)


def catch_up_missed_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All invoice commits after the last processed version (none stored: all commits)."""
    lake = _lake(spark, data_dir)
    root = run_dir(spark, "catch-up")
    return catch_up(spark, lake, f"{root}/raw/invoice_feed", MarkStore(spark, f"{root}/marks"))


def change_feed_range_scan(spark: SparkSession, data_dir: str, start: int | None = None,
                           end: int | None = None) -> DataFrame:
    """Invoice change rows of an inclusive version range (default: the newer half, open end)."""
    lake = _lake(spark, data_dir)
    if start is None:
        start = _newest(lake, "invoice_feed") // 2
    return feeds.change_feed_range(lake, start, end)


def commit_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.commit_change_counts(_lake(spark, data_dir))


def latest_commit_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.latest_commit_version(_lake(spark, data_dir))


def commit_activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.commit_activity_by_hour(_lake(spark, data_dir))


def feed_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_lag_monitor(_lake(spark, data_dir))


def latest_invoice_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.latest_invoice_per_key(_lake(spark, data_dir))


def _store_final(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    final = Layout.fresh(spark, "apply").final()
    final.replace(name, rows)
    return final.read(name)


def apply_invoice_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice table after every commit (last change per key wins), stored as the final table."""
    return _store_final(spark, "invoice_feed", feeds.apply_invoice_changes(_lake(spark, data_dir)))


def apply_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order book after every commit (last change per key wins), stored as the final table."""
    return _store_final(spark, "order_feed", feeds.apply_order_changes(_lake(spark, data_dir)))


def invoice_state_as_of(spark: SparkSession, data_dir: str, version: int | None = None) -> DataFrame:
    """Invoice table as it stood after ``version`` (default: half the newest version)."""
    lake = _lake(spark, data_dir)
    if version is None:
        version = _newest(lake, "invoice_feed") // 2
    return feeds.invoice_state_as_of(lake, version)


def invoice_state_diff(spark: SparkSession, data_dir: str, version_a: int | None = None,
                       version_b: int | None = None) -> DataFrame:
    """Change rows turning the invoice state at A into the state at B (default: half, newest)."""
    lake = _lake(spark, data_dir)
    newest = _newest(lake, "invoice_feed")
    version_b = newest if version_b is None else version_b
    version_a = version_b // 2 if version_a is None else version_a
    return feeds.invoice_state_diff(lake, version_a, version_b)


def replay_commits_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.replay_invoice_commits(_lake(spark, data_dir))


def order_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each order with its period, stored as a table."""
    return _store_final(spark, "order_history", feeds.order_history(_lake(spark, data_dir)))


def invoice_amendment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.invoice_amendment_log(_lake(spark, data_dir))


# --- writers -------------------------------------------------------------------


def delimited_export_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee master exported as backtick-quoted, pipe-separated text, parsed back."""
    lake = _lake(spark, data_dir)
    staff_rows = lake.table("dealer_staff")
    path = f"{run_dir(spark, 'export')}/dealer_staff"
    delimited_export(staff_rows, path)
    return read_delimited(spark, path, staff_rows.schema)


def calendar_safe_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Designations and outlets copied without calendar shift; the designation copy read back."""
    lake = _lake(spark, data_dir)
    root = run_dir(spark, "calendar-copy")
    copy_calendar_safe(spark, lake.path("dealer_outlets"), f"{root}/dealer_outlets")
    copy_calendar_safe(spark, lake.path("designations"), f"{root}/designations")
    return spark.read.parquet(f"{root}/designations")


# --- checks ----------------------------------------------------------------------


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice change rows failing validation, written to a quarantine folder and read back."""
    lake = _lake(spark, data_dir)
    _, bad = checks.split_feed(lake.table("invoice_feed"), lake.table("dealer_outlets"),
                               run_dir(spark, "quarantine"))
    return bad.select(*INVOICE_KEY, CHANGE_TYPE, COMMIT_VERSION, "reasons")


def schema_conformance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.schema_conformance(spark, _lake(spark, data_dir))


def _simple(module, name):
    fn = getattr(module, name)

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_lake(spark, data_dir))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


repeated_delivery_report = _simple(checks, "repeated_delivery_report")
invoice_key_collisions = _simple(checks, "invoice_key_collisions")
order_village_check = _simple(checks, "order_village_check")
orphan_outlet_invoices = _simple(checks, "orphan_outlet_invoices")
duplicate_vin_report = _simple(checks, "duplicate_vin_report")
invoices_without_order = _simple(checks, "invoices_without_order")
orders_without_invoice = _simple(checks, "orders_without_invoice")
late_invoice_entries = _simple(checks, "late_invoice_entries")
village_master_dedup = _simple(checks, "village_master_dedup")
designation_conflicts = _simple(checks, "designation_conflicts")
staff_master_check = _simple(checks, "staff_master_check")
staff_payroll_reconciliation = _simple(checks, "staff_payroll_reconciliation")

monthly_invoices_by_dealer = _simple(reports, "monthly_invoices_by_dealer")
cancellation_rate_by_outlet = _simple(reports, "cancellation_rate_by_outlet")
order_to_invoice_lag = _simple(reports, "order_to_invoice_lag")
village_penetration_by_tehsil = _simple(reports, "village_penetration_by_tehsil")
top_villages_by_state = _simple(reports, "top_villages_by_state")
new_villages_per_month = _simple(reports, "new_villages_per_month")
state_month_growth = _simple(reports, "state_month_growth")
dealer_running_totals = _simple(reports, "dealer_running_totals")
variant_mix_by_region = _simple(reports, "variant_mix_by_region")
color_mix_by_variant = _simple(reports, "color_mix_by_variant")
invoices_by_designation_group = _simple(reports, "invoices_by_designation_group")
sales_rollup_region_state_dealer = _simple(reports, "sales_rollup_region_state_dealer")
village_type_mix = _simple(reports, "village_type_mix")
dealer_group_share = _simple(reports, "dealer_group_share")
booking_amount_by_status = _simple(reports, "booking_amount_by_status")
outlet_monthly_activity = _simple(reports, "outlet_monthly_activity")
stale_open_bookings = _simple(reports, "stale_open_bookings")
village_booking_funnel = _simple(reports, "village_booking_funnel")
variant_cancellation_trend = _simple(reports, "variant_cancellation_trend")
approx_distinct_villages_by_state = _simple(reports, "approx_distinct_villages_by_state")
approx_lag_quantiles = _simple(reports, "approx_lag_quantiles")
audit_sample_invoices = _simple(reports, "audit_sample_invoices")
booking_wait_curve = _simple(timing, "booking_wait_curve")
sales_restatement_by_close = _simple(timing, "sales_restatement_by_close")
village_dealer_assignment = _simple(territory, "village_dealer_assignment")
discover_table_links = _simple(links, "discover_table_links")

headcount_by_designation = _simple(staff, "headcount_by_designation")
payroll_cost_by_state = _simple(staff, "payroll_cost_by_state")
staff_reporting_chains = _simple(staff, "staff_reporting_chains")
manager_span_rollup = _simple(staff, "manager_span_rollup")
staff_productivity_by_outlet = _simple(staff, "staff_productivity_by_outlet")
payroll_cost_per_sale = _simple(staff, "payroll_cost_per_sale")
payroll_employee_links = _simple(staff, "payroll_employee_links")


def rural_executive_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    shared_dir(spark)  # the ranking checkpoints its sorted rows there
    return staff.rural_executive_gaps(lake)


def staff_attrition_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.staff_attrition_by_month(spark, _lake(spark, data_dir))



outlet_staff_coverage = _simple(staff, "outlet_staff_coverage")


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation risk of live invoices dated from 2024-10-01, learnt from earlier ones."""
    return models.cancellation_risk(_lake(spark, data_dir))


def order_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion chance of bookings from 2024-09-01 to 2024-11-30, learnt from earlier ones."""
    return models.order_conversion(_lake(spark, data_dir))


def village_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a sale next quarter for every village of the master."""
    return models.village_propensity(_lake(spark, data_dir))


def variant_demand_forecast(spark: SparkSession, data_dir: str, month: date = date(2024, 12, 1)) -> DataFrame:
    """Sales to expect in ``month`` per region and model variant, from what was known before it."""
    return forecast.variant_demand(_lake(spark, data_dir), month)


def masked_analytics_copy(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Staff, payroll and current invoices written with tokens for identifiers; returns the staff copy.

    ``secret`` defaults to the environment variable MASKING_SECRET. Without
    either a random one is used, so tokens match within the run only.
    """
    copies = Layout.fresh(spark, "masked").final()
    key = (secret or os.environ.get("MASKING_SECRET") or secrets.token_hex(32)).encode()
    failed = [s for s in masking.write_masked_copies(_lake(spark, data_dir), copies, key) if not s.ok]
    if failed:
        raise RuntimeError(f"not masked: {', '.join(f'{s.table_name} ({s.error})' for s in failed)}")
    return copies.read("dealer_staff")
