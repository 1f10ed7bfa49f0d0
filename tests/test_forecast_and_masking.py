"""The demand forecast against the month's sales, and masked copies against their originals."""

import hashlib
import hmac
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_bag
from dealersync.plans import jobs, masking
from dealersync.plans.facts import sales
from dealersync.plans.forecast import expected_sales
from dealersync.session import run_dir
from dealersync.sources.lake import Lake
from dealersync.sources.tables import Warehouse


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 0.6), ("sf0.1", 0.35)])
def test_forecast_beats_last_months_sales(spark, scale, bound):
    lake = Lake(spark, data_dir(scale))
    places = lake.table("dealer_outlets").select("dealer_map_cd", "loc_cd", "region_cd").distinct()
    counts = {}
    for month in (date(2024, 11, 1), date(2024, 12, 1)):
        rows = sales(lake).where(F.trunc("inv_date", "month") == month).join(places, ["dealer_map_cd", "loc_cd"])
        counts[month.month] = {(r[0], r[1]): r[2] for r in rows.groupBy("region_cd", "variant_cd").count().collect()}
    got = {(r.region_cd, r.variant_cd): r.forecast for r in jobs.variant_demand_forecast(spark, data_dir(scale)).collect()}
    assert all(v is not None and v >= 0 for v in got.values())
    off = sum(abs(v - counts[12].get(k, 0)) for k, v in got.items())
    assert off <= bound * sum(abs(counts[11].get(k, 0) - counts[12].get(k, 0)) for k in got)


def test_later_commits_change_nothing(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("invoice_feed", "order_feed", "dealer_outlets"):
        rows = Lake(spark, folder).table(name)
        if name != "dealer_outlets":
            rows = rows.where("_commit_timestamp < timestamp'2024-12-01 00:00:00'")
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    assert spark_bag(jobs.variant_demand_forecast(spark, str(tmp_path))) == \
        spark_bag(jobs.variant_demand_forecast(spark, folder))


def test_sales_follow_bookings():
    """Made-up days: every second booking is invoiced after ten days, and bookings just fell to a third."""
    start, month = date(2024, 1, 1), date(2024, 9, 1)
    booked = {start + timedelta(days=i): 60 for i in range((month - start).days)}
    booked |= {month - timedelta(days=i): 20 for i in range(1, 16)}
    sold = {d + timedelta(days=10): n // 2 for d, n in booked.items() if d + timedelta(days=10) < month}
    waited = {10: sum(sold.values())}
    assert expected_sales(month, sold, booked, waited) == pytest.approx(30 * 10, rel=0.02)
    assert expected_sales(month, {date(2024, 8, 3): 31}, {}, {}) == 31
    assert expected_sales(month, {}, {}, {}) == 0


def test_tokens_are_keyed_digests(spark):
    values = ["", "E1", "e1", "E1 ", "ö" * 90, None]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    for secret in (b"made up", b"made up, and longer than a block of the hash " * 3):
        got = {r.v: r.t for r in rows.withColumn("t", masking.keyed_token(F.col("v"), secret)).collect()}
        assert got == {v: v if v is None else hmac.new(secret, v.encode(), hashlib.sha256).hexdigest()[:32]
                       for v in values}


def test_masked_copies_join_like_the_originals(spark):
    lake = Lake(spark, data_dir("odd"))
    copies = Warehouse(spark, run_dir(spark, "masked-test"), "masked_test")
    statuses = masking.write_masked_copies(lake, copies, b"made up")
    assert all(s.ok for s in statuses) and "made up" not in str(statuses)
    for name, columns in masking.IDENTIFIERS.items():
        if name != "invoice_feed":
            assert spark_bag(copies.read(name).drop(*columns)) == spark_bag(lake.table(name).drop(*columns))
    for left, a, right, b in [("dealer_staff", "emp_cd", "payroll_staff", "dms_emp_cd"),
                              ("dealer_staff", "reports_to", "dealer_staff", "emp_cd")]:
        joined = [t.table(left).select(F.col(a).alias("x")).join(t.table(right).select(F.col(b).alias("x")), "x").count()
                  if t is lake else
                  t.read(left).select(F.col(a).alias("x")).join(t.read(right).select(F.col(b).alias("x")), "x").count()
                  for t in (lake, copies)]
        assert joined[0] == joined[1] > 0
    again = masking.mask(lake.table("dealer_staff"), masking.IDENTIFIERS["dealer_staff"], b"made up")
    assert spark_bag(again) == spark_bag(copies.read("dealer_staff"))
    assert jobs.masked_analytics_copy(spark, data_dir("odd"), "other").join(
        again.select("emp_cd"), "emp_cd", "left_semi").isEmpty()


def test_errors_do_not_show_the_secret(spark):
    class Broken:
        def table(self, name):
            raise ValueError("made up")
    copies = Warehouse(spark, run_dir(spark, "masked-test"), "masked_broken")
    statuses = masking.write_masked_copies(Broken(), copies, b"made up")
    assert [s.error for s in statuses] == ["ValueError"] * 3
    with pytest.raises(ValueError, match="empty"):
        masking.write_masked_copies(Broken(), copies, b"")
