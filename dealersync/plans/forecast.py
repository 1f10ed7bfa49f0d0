"""Next month's sales of each model variant in each region.

Sales follow bookings by some days or weeks. So the number of all sales is
forecast from the bookings that are still on their way, and from new ones at
the latest pace. The method is tried on earlier months first, and the middle
ratio of their true sales to the forecast corrects it. The total is then dealt
out by each region's and variant's share of past sales.
"""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import COMMIT_TIMESTAMP
from .facts import live_orders, sales
from .reports import region_variant_sales

FEEDS = ("invoice_feed", "order_feed")
#: Sales that the product of a region's and a variant's share counts for in their common share.
PRIOR_SALES = 1000
#: Earliest date that is no placeholder.
FIRST_DAY = date(2000, 1, 1)
#: The latest days whose bookings tell the pace of new ones.
PACE_DAYS = 14
#: Sales later than this after their booking are left to the correction.
LONGEST_WAIT = 180


class KnownBefore:
    """A table source whose change feeds end at a point in time (UTC)."""

    def __init__(self, tables, moment: str):
        self.tables, self.moment = tables, moment

    def table(self, name: str) -> DataFrame:
        rows = self.tables.table(name)
        if name not in FEEDS:
            return rows
        return rows.where(F.col(COMMIT_TIMESTAMP) < F.to_timestamp(F.lit(f"{self.moment} UTC"), "yyyy-MM-dd z"))


def _per_day(rows: DataFrame, column: str, end: date) -> dict[date, int]:
    """Rows per calendar day, at most one number for each day since FIRST_DAY."""
    day = F.to_date(column)
    return dict(rows.where((day >= F.lit(FIRST_DAY)) & (day < F.lit(end))).groupBy(day).count().collect())


def _month_before(month: date) -> date:
    return (month - timedelta(days=1)).replace(day=1)


def _month_after(month: date) -> date:
    return (month + timedelta(days=31)).replace(day=1)


def _between(per_day: dict[date, int], start: date, end: date) -> int:
    return sum(per_day.get(start + timedelta(days=i), 0) for i in range((end - start).days))


def _from_bookings(month: date, booked: dict[date, int], waits: dict[int, float]) -> float:
    """Sales in ``month`` if bookings before it are invoiced after the usual waits."""
    pace = _between(booked, month - timedelta(days=PACE_DAYS), month) / PACE_DAYS
    expected = 0.0
    for day in range((_month_after(month) - month).days):
        for wait, share in waits.items():
            ordered = month + timedelta(days=day - wait)
            expected += share * (booked.get(ordered, 0) if ordered < month else pace)
    return expected


def expected_sales(month: date, sold: dict[date, int], booked: dict[date, int], waited: dict[int, int]) -> float:
    """The number of sales to expect in ``month``.

    ``sold`` and ``booked`` count sales and bookings per day before it,
    ``waited`` the sales by the days since their booking. Without bookings,
    last month's sales are expected again.
    """
    ends = sorted(booked)
    waits = {}
    for wait, n in waited.items():
        old_enough = sum(booked[d] for d in ends if d + timedelta(days=wait) < month)
        if 0 <= wait <= LONGEST_WAIT and old_enough:
            waits[wait] = n / old_enough
    forecast = _from_bookings(month, booked, waits)
    if not forecast:
        return float(_between(sold, _month_before(month), month))
    ratios, earlier = [], _month_before(month)
    while _month_before(earlier) >= ends[0]:  # a month of bookings lies before it
        tried = _from_bookings(earlier, booked, waits)
        if tried:
            ratios.append(_between(sold, earlier, _month_after(earlier)) / tried)
        earlier = _month_before(earlier)
    return forecast * (median(ratios) if ratios else 1.0)


def variant_demand(tables, month: date) -> DataFrame:
    """Expected sales in ``month`` for every region of the outlet master and every variant in the feeds.

    Only what was committed before the month counts. A region's share of a
    variant leans on the product of both shares, the more the fewer sales there
    were. Without any sales all forecasts are 0.
    """
    known = KnownBefore(tables, month.isoformat())
    sold = sales(known)
    wait = F.datediff("inv_date", "order_date")
    waited = dict(sold.where(wait.between(0, LONGEST_WAIT)).groupBy(wait).count().collect())
    total = expected_sales(month, _per_day(sold, "inv_date", month),
                           _per_day(live_orders(known), "order_date", month), waited)

    variants = (known.table("invoice_feed").select("variant_cd")
                .union(known.table("order_feed").select("variant_cd")).where("variant_cd IS NOT NULL").distinct())
    regions = tables.table("dealer_outlets").select("region_cd").where("region_cd IS NOT NULL").distinct()
    counts = region_variant_sales(known)
    n_sales = counts.agg(F.sum("sales")).first()[0] or 0
    by_region = counts.groupBy("region_cd").agg(F.sum("sales").alias("_in_region"))
    by_variant = counts.groupBy("variant_cd").agg(F.sum("sales").alias("_of_variant"))
    # One row per region and variant is the result itself; both lists are short.
    grid = (regions.join(by_region, "region_cd", "left").crossJoin(variants.join(by_variant, "variant_cd", "left"))
            .join(counts, ["region_cd", "variant_cd"], "left").fillna(0, ["sales", "_in_region", "_of_variant"]))
    prior = F.col("_in_region") * F.col("_of_variant") / F.lit(float(max(n_sales, 1)) ** 2)
    share = (F.col("sales") + PRIOR_SALES * prior) / F.lit(float(n_sales + PRIOR_SALES))
    return grid.select("region_cd", "variant_cd", (share * F.lit(float(total))).alias("forecast"))
