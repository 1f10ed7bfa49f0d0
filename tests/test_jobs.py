"""Jobs without a SQL statement of their result, checked over the given tables:
against batch forms, brute force, exact counts or round trips."""

import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_bag
from dealersync.operators.changes import apply_changes, state_as_of
from dealersync.plans import facts, jobs
from dealersync.schema import INVOICE_COLUMNS, INVOICE_KEY
from dealersync.sources.lake import Lake
from dealersync.streaming import jobs as stream_jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


def test_state_diff_round_trip(spark, folder):
    lake = Lake(spark, folder)
    newest = lake.table("invoice_feed").agg(F.max("_commit_version")).first()[0]
    a, b = newest // 2, newest
    diff = jobs.invoice_state_diff(spark, folder, a, b)
    feed = lake.table("invoice_feed")
    old = state_as_of(feed, INVOICE_KEY, INVOICE_COLUMNS, a)
    replayed = (old.select(*INVOICE_COLUMNS, F.lit("insert").alias("_change_type"),
                           F.lit(0).cast("bigint").alias("_commit_version"))
                .unionByName(diff.select(*INVOICE_COLUMNS, F.col("change_type").alias("_change_type"),
                                         F.lit(1).cast("bigint").alias("_commit_version"))))
    # Keys with several rows compare as bags; single-row keys by state equality.
    new = state_as_of(feed, INVOICE_KEY, INVOICE_COLUMNS, b)
    got = apply_changes(replayed, INVOICE_KEY, INVOICE_COLUMNS)
    assert spark_bag(got) == spark_bag(new)


def test_streams_equal_batch_forms(spark, folder):
    assert spark_bag(jobs.catch_up_missed_commits(spark, folder)) == \
        spark_bag(stream_jobs.stream_invoice_changes(spark, folder))
    assert spark_bag(stream_jobs.stream_apply_order_changes(spark, folder)) == \
        spark_bag(jobs.apply_order_changes(spark, folder))
    windows = stream_jobs.stream_commit_windows(spark, folder)
    batch = (Lake(spark, folder).table("invoice_feed").where(F.col("_change_type").isNotNull())
             .groupBy(F.window("_commit_timestamp", "1 hour").alias("w"), "_change_type").count()
             .select(F.col("w.start"), F.col("w.end"), "_change_type", "count"))
    assert spark_bag(windows) == spark_bag(batch)


def test_catch_up_marks(spark, folder):
    from dealersync.plans.jobs import MarkStore, catch_up
    from dealersync.session import run_dir
    lake = Lake(spark, folder)
    root = run_dir(spark, "test-marks")
    marks = MarkStore(spark, f"{root}/marks")
    marks.put("invoice_feed", 100)
    first = catch_up(spark, lake, f"{root}/raw1", marks).count()
    assert marks.get("invoice_feed") == lake.table("invoice_feed").agg(F.max("_commit_version")).first()[0]
    assert catch_up(spark, lake, f"{root}/raw2", marks).count() == 0
    expected = (lake.table("invoice_feed").where((F.col("_commit_version") > 100)
                                                 & (F.col("_change_type") != "update_preimage")).count())
    assert first == expected


def test_audit_sample_bounds(spark, folder):
    sample = jobs.audit_sample_invoices(spark, folder)
    n = facts.sales(Lake(spark, folder)).count()
    taken = sample.count()
    mean = 0.01 * n
    assert abs(taken - mean) <= 4 * math.sqrt(mean) + 1
    assert spark_bag(sample) == spark_bag(jobs.audit_sample_invoices(spark, folder))


def test_approx_distinct_within_tolerance(spark, folder):
    est = {r[0]: r[1] for r in jobs.approx_distinct_villages_by_state(spark, folder).collect()}
    exact = {r[0]: r[1] for r in facts.pairs(Lake(spark, folder)).where(F.col("state_cd").isNotNull())
             .groupBy("state_cd").agg(F.countDistinct("village_cd")).collect()}
    assert est.keys() == exact.keys()
    for state, count in exact.items():
        assert abs(est[state] - count) <= (2 if count < 20 else 0.1 * count)


def test_approx_quantiles_rank_tolerance(spark, folder):
    out = {r["dealer_map_cd"]: r for r in jobs.approx_lag_quantiles(spark, folder).collect()}
    lags = {}
    for r in jobs.order_to_invoice_lag(spark, folder).collect():
        assert out[r["dealer_map_cd"]]["sales"] == r["sales"]
    from dealersync.plans.reports import _lagged_sales
    for r in _lagged_sales(Lake(spark, folder)).select("dealer_map_cd", "lag").collect():
        lags.setdefault(r[0], []).append(r[1])
    for dealer, values in lags.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == out[dealer][col]]
            assert any(abs(rank - target) <= slack for rank in ranks)


def test_copies_round_trip(spark, folder):
    lake = Lake(spark, folder)
    assert spark_bag(jobs.delimited_export_staff(spark, folder)) == spark_bag(lake.table("dealer_staff"))
    assert spark_bag(jobs.calendar_safe_copy(spark, folder)) == spark_bag(lake.table("designations"))


def test_status_counts_equal_tables(spark, folder):
    lake = Lake(spark, folder)
    for r in jobs.extract_master_snapshots(spark, folder).collect():
        assert r["status"] == "ok" and r["row_count"] == lake.table(r["table_name"]).count()
    views = {r["view_name"]: r["row_count"] for r in jobs.refresh_report_views(spark, folder).collect()}
    assert views["state_report_summary"] == jobs.state_report_summary(spark, folder).count()
    assert views["invoice_detail_view"] == jobs.invoice_detail_view(spark, folder).count()


def _attrition_brute(rows, year=2024):
    import datetime as dt
    people = {}
    for emp, join, leave in rows:
        if emp is None:
            continue
        p = people.setdefault(emp, {"join": [], "leave": [], "open": False})
        if join is not None:
            p["join"].append(join)
        if leave is None:
            p["open"] = True
        else:
            p["leave"].append(leave)
    out = []
    for m in range(1, 13):
        start = dt.datetime(year, m, 1)
        end = dt.datetime(year + (m == 12), m % 12 + 1, 1)
        opening = joiners = leavers = 0
        for p in people.values():
            joined = min(p["join"]) if p["join"] else None
            left = None if p["open"] or not p["leave"] else max(p["leave"])
            if joined is not None and joined < start and (left is None or left >= start):
                opening += 1
            if joined is not None and start <= joined < end:
                joiners += 1
            if left is not None and start <= left < end:
                leavers += 1
        out.append((start.date().isoformat(), opening, joiners, leavers))
    return out


def test_attrition_matches_brute_force(spark, folder):
    staff = Lake(spark, folder).table("dealer_staff").select("emp_cd", "join_date", "leaving_date").collect()
    got = spark_bag(jobs.staff_attrition_by_month(spark, folder))
    assert got == sorted(_attrition_brute([tuple(r) for r in staff]))


def test_chains_on_staff_table(spark, folder):
    from test_hierarchy import brute
    staff = Lake(spark, folder).table("dealer_staff").select("emp_cd", "reports_to")
    chains, _ = brute([tuple(r) for r in staff.collect()])
    got = {r["emp_cd"]: (r["top_emp_cd"], r["depth"], r["stop_reason"])
           for r in jobs.staff_reporting_chains(spark, folder).collect()}
    assert got == chains


def test_feed_lag_monitor_against_exact_lags(spark, folder):
    from compare import duck
    con = duck(folder)
    out = jobs.feed_lag_monitor(spark, folder).collect()
    for feed, date_col in (("invoice_feed", "inv_date"), ("order_feed", "order_date")):
        exact = {}
        for day, lag in con.execute(f"""
            SELECT CAST(_commit_timestamp AT TIME ZONE 'UTC' AS DATE),
                   CASE WHEN {date_col} >= TIMESTAMP '2000-01-01'
                        THEN (epoch_us(_commit_timestamp) - epoch_us({date_col})) / 86400000000.0 END
            FROM (SELECT DISTINCT * FROM {feed} WHERE _change_type = 'insert')""").fetchall():
            exact.setdefault(day, []).append(lag)
        rows = {r["commit_day"]: r for r in out if r["feed"] == feed}
        assert rows.keys() == exact.keys()
        for day, inserts in exact.items():
            lags = sorted(lag for lag in inserts if lag is not None)
            r = rows[day]
            assert r["inserts"] == len(inserts)
            assert abs(r["max_lag_days"] - lags[-1]) < 1e-9
            slack = max(1, math.ceil(0.01 * len(lags)))
            for q, col in ((0.5, "p50_lag_days"), (0.95, "p95_lag_days")):
                ranks = [i + 1 for i, v in enumerate(lags) if abs(v - r[col]) < 1e-9]
                assert any(abs(rank - math.ceil(q * len(lags))) <= slack for rank in ranks)


def test_lag_monitor_counts_every_insert(spark):
    folder = data_dir("odd")
    counted = jobs.feed_lag_monitor(spark, folder).groupBy("feed").agg(F.sum("inserts").alias("n"))
    for row in counted.collect():
        feed = spark.read.parquet(f"{folder}/{row.feed}.parquet").where("_change_type = 'insert'")
        assert row.n == feed.distinct().count()


def test_later_order_deletion_leaves_invoice_features_alone(spark, monkeypatch):
    from dealersync.plans import models
    from dealersync.sources.lake import Lake
    seen = []
    monkeypatch.setattr(models, "_fit_score", lambda train, score, *_: seen.append(train) or score.withColumn(
        "score", F.lit(0.0)))

    class WithoutOrders(Lake):
        """The lake after a later commit deleted every order."""

        def table(self, name):
            rows = super().table(name)
            if name != "order_feed":
                return rows
            gone = rows.where("_change_type = 'insert'").withColumns({
                "_change_type": F.lit("delete"), "_commit_version": F.lit(10_000).cast("bigint"),
                "_commit_timestamp": F.lit("2030-01-01").cast("timestamp")})
            return rows.unionByName(gone)

    for lake in (Lake, WithoutOrders):
        models.cancellation_risk(lake(spark, data_dir("sf0.001")))
    first, second = (spark_bag(s.select("inv_num", "order_missing")) for s in seen)
    assert first == second and {m for _, m in first} == {0.0, 1.0}
