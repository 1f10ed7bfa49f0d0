"""Sales analytics over live invoices, sales and sale-order pairs.

Every report takes a table source (anything with ``.table(name)``) and
returns a lazy DataFrame. Grouped counts are computed before joins with
master data, and ranked outputs use windows over already-aggregated rows,
so no window ever sees raw per-sale rows of a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import days_between, month_start, uniform_hash
from ..operators.ranking import top_k, with_share
from ..schema import INVOICE_KEY
from .facts import live_invoices, live_orders, pairs, sales

PLACEHOLDER_CUTOFF = "2000-01-01"


def monthly_invoices_by_dealer(tables) -> DataFrame:
    """Sales and cancellations per dealer and calendar month of the invoice date."""
    inv = live_invoices(tables)
    return (inv.groupBy("dealer_map_cd", month_start("inv_date").alias("month"))
            .agg(F.count(F.when(F.col("cancel_date").isNull(), F.lit(1))).alias("sales"),
                 F.count(F.when(F.col("cancel_date").isNotNull(), F.lit(1))).alias("cancelled")))


def cancellation_rate_by_outlet(tables) -> DataFrame:
    """Share of live invoices that carry a cancel date, per (dealer, outlet)."""
    inv = live_invoices(tables)
    out = (inv.groupBy("dealer_map_cd", "loc_cd")
           .agg(F.count(F.lit(1)).alias("invoices"),
                F.count(F.when(F.col("cancel_date").isNotNull(), F.lit(1))).alias("cancelled")))
    return out.withColumn("rate", F.col("cancelled") / F.col("invoices"))


def _lagged_sales(tables) -> DataFrame:
    valid = (F.col("inv_date").isNotNull() & F.col("order_date").isNotNull()
             & (F.col("order_date") >= F.lit(PLACEHOLDER_CUTOFF).cast("timestamp_ntz"))
             & F.col("dealer_map_cd").isNotNull())
    return sales(tables).where(valid).withColumn("lag", days_between("inv_date", "order_date"))


def order_to_invoice_lag(tables) -> DataFrame:
    """Days from order to invoice per dealer (placeholder order dates excluded)."""
    return (_lagged_sales(tables).groupBy("dealer_map_cd")
            .agg(F.count(F.lit(1)).alias("sales"), F.avg("lag").alias("avg_lag_days"),
                 F.min("lag").alias("min_lag_days"), F.max("lag").alias("max_lag_days")))


def approx_lag_quantiles(tables, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order-to-invoice days per dealer.

    ``percentile_approx`` keeps a bounded sketch per dealer, so memory does not
    grow with a dealer's sales; its rank error is at most sales / accuracy.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = (_lagged_sales(tables).groupBy("dealer_map_cd")
           .agg(F.count(F.lit(1)).alias("sales"), q.alias("q")))
    return out.select("dealer_map_cd", "sales", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def _village_pairs(tables) -> DataFrame:
    return pairs(tables).where(F.col("village_cd").isNotNull())


def village_penetration_by_tehsil(tables) -> DataFrame:
    """Per sub-district: distinct villages, those reached by a pair, and the share."""
    reached = _village_pairs(tables).select("village_cd").distinct().withColumn("hit", F.lit(1))
    villages = (tables.table("geo_villages").select("tehsil_cd", "village_cd")
                .where(F.col("village_cd").isNotNull() & F.col("tehsil_cd").isNotNull()).distinct())
    rolled = (villages.join(reached, ["village_cd"], "left").groupBy("tehsil_cd")
              .agg(F.count(F.lit(1)).alias("villages"), F.count("hit").alias("covered")))
    tehsils = tables.table("geo_tehsils").select("tehsil_cd").distinct()
    out = tehsils.join(rolled, ["tehsil_cd"], "left")
    v = F.coalesce(F.col("villages"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("covered"), F.lit(0)).cast("bigint")
    return out.select("tehsil_cd", v.alias("villages"), c.alias("covered"),
                      F.when(v > 0, c / v).alias("penetration"))


def top_villages_by_state(tables, k: int = 10) -> DataFrame:
    """The k villages with the most pairs in each state (ties by village code)."""
    counts = (_village_pairs(tables).where(F.col("state_cd").isNotNull())
              .groupBy("state_cd", "village_cd").agg(F.count(F.lit(1)).alias("sales")))
    ranked = top_k(counts, ["state_cd"], [F.desc("sales"), F.asc("village_cd")], k, "village_cd")
    return ranked.select("state_cd", F.col("rank").cast("int").alias("rank"), "village_cd", "sales")


def new_villages_per_month(tables) -> DataFrame:
    """Villages whose first pair falls in each month, with the running total."""
    first = (_village_pairs(tables).where(F.col("inv_date").isNotNull())
             .groupBy("village_cd").agg(F.min(month_start("inv_date")).alias("month")))
    per_month = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_villages"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn("cumulative_villages", F.sum("new_villages").over(w).cast("bigint"))


def state_month_growth(tables) -> DataFrame:
    """Month-over-month change in pairs per state."""
    monthly = (pairs(tables).where(F.col("state_cd").isNotNull() & F.col("inv_date").isNotNull())
               .groupBy("state_cd", month_start("inv_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("sales")))
    prev = monthly.select("state_cd", F.add_months("month", 1).alias("month"),
                          F.col("sales").alias("prev_sales"))
    out = monthly.join(prev, ["state_cd", "month"], "left")
    p = F.coalesce(F.col("prev_sales"), F.lit(0)).cast("bigint")
    return out.select("state_cd", "month", "sales", p.alias("prev_sales"),
                      F.when(p != 0, (F.col("sales") - p) / p).alias("growth"))


def dealer_running_totals(tables) -> DataFrame:
    """Daily sales and amount per dealer with running totals over the dealer's days."""
    daily = (sales(tables).where(F.col("dealer_map_cd").isNotNull() & F.col("inv_date").isNotNull())
             .groupBy("dealer_map_cd", F.to_date("inv_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("day_sales"),
                  F.sum("inv_amt").cast("decimal(24,2)").alias("day_amount")))
    w = (Window.partitionBy("dealer_map_cd").orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("dealer_map_cd", "day", "day_sales", "day_amount",
                        F.sum("day_sales").over(w).cast("bigint").alias("running_sales"),
                        F.sum("day_amount").over(w).cast("decimal(24,2)").alias("running_amount"))


def _outlet_places(tables, columns: list[str]) -> DataFrame:
    return (tables.table("dealer_outlets")
            .where(F.col("dealer_map_cd").isNotNull() & F.col("loc_cd").isNotNull())
            .select("dealer_map_cd", "loc_cd", *columns).distinct())


def _placed_counts(tables, places: list[str], extra: list[str]) -> DataFrame:
    """Sales counted per (dealer, outlet, *extra), then spread over the outlet's places.

    Counting before the join keeps the join at one row per outlet and group
    instead of one per sale. A sale counts once per distinct place of its
    outlet; a sale whose outlet has none counts under null places.
    """
    counts = (sales(tables).groupBy("dealer_map_cd", "loc_cd", *extra)
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.join(_outlet_places(tables, places), ["dealer_map_cd", "loc_cd"], "left")


def region_variant_sales(tables) -> DataFrame:
    """Sales per region and model variant; a sale counts in each region of its outlet."""
    return (_placed_counts(tables, ["region_cd"], ["variant_cd"])
            .groupBy("region_cd", "variant_cd").agg(F.sum("n").cast("bigint").alias("sales")))


def variant_mix_by_region(tables) -> DataFrame:
    """Sales per region and model variant with the variant's share of the region."""
    return with_share(region_variant_sales(tables), ["region_cd"], "sales")


def color_mix_by_variant(tables) -> DataFrame:
    """Exterior colour mix of sales within each model variant."""
    counts = sales(tables).groupBy("variant_cd", "ecolor_cd").agg(F.count(F.lit(1)).alias("sales"))
    return with_share(counts, ["variant_cd"], "sales")


def invoices_by_designation_group(tables) -> DataFrame:
    """Sales per designation group of the seller; a sale counts once in each group."""
    groups = (tables.table("designations")
              .where(F.col("desg_cd").isNotNull() & F.col("desig_group").isNotNull())
              .select("desg_cd", "desig_group").distinct())
    per_code = sales(tables).groupBy("desg_cd").agg(F.count(F.lit(1)).alias("n"))
    joined = per_code.join(groups, ["desg_cd"], "left")
    return joined.groupBy("desig_group").agg(F.sum("n").cast("bigint").alias("sales"))


def sales_rollup_region_state_dealer(tables) -> DataFrame:
    """Sales at dealer, state, region and overall levels in one result (a rollup)."""
    placed = _placed_counts(tables, ["region_cd", "state_cd"], [])
    rolled = (placed.rollup("region_cd", "state_cd", "dealer_map_cd")
              .agg(F.sum("n").cast("bigint").alias("sales"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3))
    return rolled.select("region_cd", "state_cd", "dealer_map_cd", level.cast("int").alias("level"),
                         "sales")


def village_type_mix(tables) -> DataFrame:
    """Pairs per order state and village type with the type's share of the state."""
    counts = pairs(tables).groupBy("state_cd", "village_type").agg(F.count(F.lit(1)).alias("sales"))
    return with_share(counts, ["state_cd"], "sales")


def dealer_group_share(tables) -> DataFrame:
    """Each dealer group's share of the pairs in each state, ranked."""
    counts = (pairs(tables).where(F.col("state_cd").isNotNull())
              .groupBy("state_cd", "parent_group").agg(F.count(F.lit(1)).alias("sales")))
    # One row per dealer group of a state reaches the ranking window, never raw pairs.
    order = Window.partitionBy("state_cd").orderBy(F.desc("sales"), F.asc_nulls_last("parent_group"))
    shared = with_share(counts, ["state_cd"], "sales")
    return shared.select("state_cd", "parent_group", "sales", "share",
                         F.row_number().over(order).alias("rank"))


def booking_amount_by_status(tables) -> DataFrame:
    """Live bookings per order status with their booking amounts."""
    return (live_orders(tables).groupBy("order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("booking_amt").cast("decimal(22,2)").alias("booking_total"),
                 F.avg(F.col("booking_amt").cast("double")).alias("booking_avg")))


def approx_distinct_villages_by_state(tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct villages reached per order state (HyperLogLog++ sketch)."""
    return (pairs(tables).where(F.col("state_cd").isNotNull())
            .groupBy("state_cd")
            .agg(F.approx_count_distinct("village_cd", rsd).alias("villages_est")))


def audit_sample_invoices(tables, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible random sample of distinct sales for manual audit.

    Each sale is kept when a hash of its values and the seed falls below
    ``fraction``: independent per sale and identical for any partitioning.
    """
    distinct_sales = sales(tables)
    draw = uniform_hash([F.col(c) for c in distinct_sales.columns], seed)
    # Two sales can share key and vehicle; the audit list names each once.
    return distinct_sales.where(draw < F.lit(fraction)).select(*INVOICE_KEY, "vin").distinct()




def outlet_monthly_activity(tables) -> DataFrame:
    """Per outlet and calendar month: live bookings, sales and cancellations.

    Bookings count live orders by order month, sales count sales by invoice
    month and cancellations count live invoices by cancel month; an outlet
    shows a month when any of the three is non-zero. A drop to zero sales
    while bookings continue is what this report is meant to expose.
    """
    outlet = F.col("dealer_map_cd").isNotNull() & F.col("loc_cd").isNotNull()
    orders = (live_orders(tables).where(outlet & F.col("order_date").isNotNull())
              .groupBy("dealer_map_cd", "loc_cd", month_start("order_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("bookings")))
    inv = live_invoices(tables).where(outlet)
    sold = (inv.where(F.col("cancel_date").isNull() & F.col("inv_date").isNotNull())
            .groupBy("dealer_map_cd", "loc_cd", month_start("inv_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales")))
    cancelled = (inv.where(F.col("cancel_date").isNotNull())
                 .groupBy("dealer_map_cd", "loc_cd", month_start("cancel_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("cancellations")))
    keys = ["dealer_map_cd", "loc_cd", "month"]
    out = orders.join(sold, keys, "full").join(cancelled, keys, "full")
    zero = F.lit(0).cast("bigint")
    return out.select(*keys, *[F.coalesce(F.col(c), zero).alias(c)
                               for c in ("bookings", "sales", "cancellations")])


def stale_open_bookings(tables, days: int = 90) -> DataFrame:
    """Open live bookings with no invoice, booked more than ``days`` days before
    the order feed's newest commit: a follow-up list for the outlets."""
    link = ["parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "order_num"]
    # The as-of instant is one scalar, fetched once (microseconds since the epoch).
    as_of = tables.table("order_feed").agg(F.unix_micros(F.max("_commit_timestamp"))).first()[0]
    invoiced = live_invoices(tables).select(*link)
    open_rows = (live_orders(tables).where(F.col("order_status") == F.lit("OPEN"))
                 .join(invoiced, link, "left_anti"))
    age = (F.lit(as_of) - F.unix_micros(F.col("order_date").cast("timestamp"))) / F.lit(86_400_000_000.0)
    aged = open_rows.withColumn("age_days", age)
    return aged.where(F.col("age_days") > F.lit(float(days))).select(
        *link, "village_cd", "order_date", "booking_amt", "age_days")


def village_booking_funnel(tables, days: int = 90) -> DataFrame:
    """Per sub-district of the master: live bookings, those invoiced, open bookings
    older than ``days`` at the order feed's newest commit, and the conversion share.

    A booking belongs to the sub-district named on the order itself.
    """
    link = ["parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "order_num"]
    as_of = tables.table("order_feed").agg(F.unix_micros(F.max("_commit_timestamp"))).first()[0]
    invoiced = live_invoices(tables).select(*link).distinct().withColumn("_inv", F.lit(1))
    orders = live_orders(tables).join(invoiced, link, "left")
    age = (F.lit(as_of) - F.unix_micros(F.col("order_date").cast("timestamp"))) / F.lit(86_400_000_000.0)
    stale = ((F.col("order_status") == F.lit("OPEN")) & F.col("_inv").isNull()
             & (age > F.lit(float(days))))
    per_tehsil = (orders.where(F.col("tehsil_cd").isNotNull()).groupBy("tehsil_cd")
                  .agg(F.count(F.lit(1)).alias("bookings"),
                       F.count(F.col("_inv")).alias("invoiced"),
                       F.count(F.when(stale, F.lit(1))).alias("open_stale")))
    tehsils = tables.table("geo_tehsils").select("tehsil_cd").distinct()
    out = tehsils.join(per_tehsil, ["tehsil_cd"], "left")
    zero = F.lit(0).cast("bigint")
    b = F.coalesce(F.col("bookings"), zero)
    i = F.coalesce(F.col("invoiced"), zero)
    return out.select("tehsil_cd", b.alias("bookings"), i.alias("invoiced"),
                      F.coalesce(F.col("open_stale"), zero).alias("open_stale"),
                      F.when(b > 0, i / b).alias("conversion"))


def variant_cancellation_trend(tables) -> DataFrame:
    """Per model variant and invoice month: live invoices, cancelled ones and the share.

    A rising share for one variant points at supply or quality trouble before
    it shows in total sales.
    """
    inv = live_invoices(tables).where(F.col("inv_date").isNotNull())
    out = (inv.groupBy("variant_cd", month_start("inv_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("invoices"),
                F.count(F.when(F.col("cancel_date").isNotNull(), F.lit(1))).alias("cancelled")))
    return out.withColumn("cancel_share", F.col("cancelled") / F.col("invoices"))
