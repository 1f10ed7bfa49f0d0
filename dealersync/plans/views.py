"""Report views and their refresh.

The views are recomputed from the current tables and stored as tables, each
replacement visible in one step. Definitions:

* ``invoice_detail``   uncancelled live invoices with the buyer geography of
  their order (one row per sale and paired order; unpaired sales once).
* ``village_coverage`` per village: pairs whose order names it; covered flag.
* ``village_reach``    per village: live bookings and sales naming it, first
  sale date, booked and covered flags (the second coverage view).
* ``outlet_summary``   every outlet with state, region and its sales.
* ``tehsil_executives`` per sub-district: currently employed rural executives.
* ``state_summary``    per state: villages, covered villages, pairs.
* ``region_summary``   the state summary summed per region.

Aggregations happen before joins with master tables, so the joins carry
one row per code instead of one per sale.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import INVOICE_COLUMNS
from .facts import PreparedTables, live_orders, pairs, sales
from .status import Status, run_isolated, skipped


def invoice_detail(tables) -> DataFrame:
    """Uncancelled live invoices, each with state, sub-district, village and type of its order."""
    sale_rows = sales(tables)
    orders = live_orders(tables).select(
        "parent_group", "dealer_map_cd", "loc_cd", "comp_fa", "order_num",
        "state_cd", "tehsil_cd", "village_cd", "village_type")
    joined = sale_rows.join(orders, ["parent_group", "dealer_map_cd", "loc_cd", "comp_fa",
                                     "order_num"], "left")
    return joined.select(*INVOICE_COLUMNS, "state_cd", "tehsil_cd", "village_cd", "village_type")


def _stored(tables, view: str) -> DataFrame | None:
    """A view that this refresh has stored already, else None."""
    return tables.stored.get(view) if isinstance(tables, PreparedTables) else None


def _village_sales(tables) -> DataFrame:
    """Village and date of each sale whose order names a village.

    During a refresh they come from the invoice detail stored just before;
    otherwise sales and orders are joined.
    """
    detail = _stored(tables, "invoice_detail_view")
    rows = pairs(tables) if detail is None else detail
    return rows.where(F.col("village_cd").isNotNull()).select("village_cd", "inv_date")


def _pairs_per_village(tables) -> DataFrame:
    return _village_sales(tables).groupBy("village_cd").agg(F.count(F.lit(1)).alias("invoices"))


def village_coverage(tables) -> DataFrame:
    """Per distinct village code of the master: pairs naming it and whether it is covered."""
    villages = (tables.table("geo_villages").select("village_cd")
                .where(F.col("village_cd").isNotNull()).distinct())
    counts = _pairs_per_village(tables)
    out = villages.join(counts, ["village_cd"], "left")
    invoices = F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint")
    return out.select("village_cd", invoices.alias("invoices"), (invoices > 0).alias("covered"))


def village_reach(tables) -> DataFrame:
    """Per distinct village code: live bookings, sales, first sale date, booked and covered."""
    villages = (tables.table("geo_villages").select("village_cd")
                .where(F.col("village_cd").isNotNull()).distinct())
    orders = live_orders(tables)
    bookings = (orders.where(F.col("village_cd").isNotNull()).groupBy("village_cd")
                .agg(F.count(F.lit(1)).alias("bookings")))
    sold = (_village_sales(tables).groupBy("village_cd")
            .agg(F.count(F.lit(1)).alias("sales"), F.min(F.to_date("inv_date")).alias("first_sale")))
    out = villages.join(bookings, ["village_cd"], "left").join(sold, ["village_cd"], "left")
    b = F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("sales"), F.lit(0)).cast("bigint")
    return out.select("village_cd", b.alias("bookings"), s.alias("sales"), "first_sale",
                      (b > 0).alias("booked"), (s > 0).alias("covered"))


def outlet_summary(tables) -> DataFrame:
    """Every distinct (dealer, outlet, state, region) of the outlet master with its sales."""
    outlets = tables.table("dealer_outlets").select(
        "dealer_map_cd", "loc_cd", "state_cd", "region_cd").distinct()
    counts = (sales(tables).where(F.col("dealer_map_cd").isNotNull() & F.col("loc_cd").isNotNull())
              .groupBy("dealer_map_cd", "loc_cd").agg(F.count(F.lit(1)).alias("invoices")))
    out = outlets.join(counts, ["dealer_map_cd", "loc_cd"], "left")
    return out.select("dealer_map_cd", "loc_cd", "state_cd", "region_cd",
                      F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint").alias("invoices"))


def rural_designations(tables) -> DataFrame:
    """Designation codes that some principal files under the RURAL group."""
    return (tables.table("designations").where(F.col("desig_group") == F.lit("RURAL"))
            .select("desg_cd").where(F.col("desg_cd").isNotNull()).distinct())


def tehsil_executives(tables) -> DataFrame:
    """Per sub-district of the master: distinct currently employed rural executives."""
    staff = (tables.table("dealer_staff")
             .where(F.col("leaving_date").isNull() & F.col("tehsil_cd").isNotNull()
                    & F.col("emp_cd").isNotNull())
             .join(rural_designations(tables), ["desg_cd"], "left_semi")
             .groupBy("tehsil_cd").agg(F.countDistinct("emp_cd").alias("executives")))
    tehsils = tables.table("geo_tehsils").select("tehsil_cd").distinct()
    out = tehsils.join(staff, ["tehsil_cd"], "left")
    return out.select("tehsil_cd",
                      F.coalesce(F.col("executives"), F.lit(0)).cast("bigint").alias("executives"))


def state_summary(tables) -> DataFrame:
    """Per state of the master: its distinct villages, the covered ones and their pairs.

    During a refresh the village coverage view stored just before (pairs per
    village of the master) is reused instead of joining sales and orders again.
    """
    coverage = _stored(tables, "village_coverage_view")
    if coverage is not None:
        per_village = coverage.where(F.col("invoices") > 0).select("village_cd", "invoices")
    else:
        per_village = _pairs_per_village(tables)
    state_villages = (tables.table("geo_villages").select("state_cd", "village_cd")
                      .where(F.col("village_cd").isNotNull() & F.col("state_cd").isNotNull())
                      .distinct())
    rolled = (state_villages.join(per_village, ["village_cd"], "left")
              .groupBy("state_cd")
              .agg(F.count(F.lit(1)).alias("villages"),
                   F.count(F.col("invoices")).alias("covered"),
                   F.sum("invoices").alias("invoices")))
    states = tables.table("geo_states").select("state_cd").distinct()
    out = states.join(rolled, ["state_cd"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select("state_cd",
                      F.coalesce(F.col("villages"), zero).alias("villages"),
                      F.coalesce(F.col("covered"), zero).alias("covered"),
                      F.coalesce(F.col("invoices").cast("bigint"), zero).alias("invoices"))


def region_summary(tables, state_rows: DataFrame | None = None) -> DataFrame:
    """Per region of the master: states, and the state summary's columns summed.

    During a refresh the state summary stored just before is read back
    instead of being recomputed.
    """
    if state_rows is None:
        state_rows = _stored(tables, "state_report_summary")
    state_rows = state_summary(tables) if state_rows is None else state_rows
    states = tables.table("geo_states").select("state_cd", "region_cd")
    rolled = (states.join(state_rows, ["state_cd"], "left")
              .where(F.col("region_cd").isNotNull())
              .groupBy("region_cd")
              .agg(F.count(F.lit(1)).alias("states"),
                   F.sum("villages").alias("villages"),
                   F.sum("covered").alias("covered"),
                   F.sum("invoices").alias("invoices")))
    regions = tables.table("geo_regions").select("region_cd").distinct()
    out = regions.join(rolled, ["region_cd"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select("region_cd", *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                                     for c in ("states", "villages", "covered", "invoices")])


# Stored view names and their definitions, in refresh order.
REPORT_VIEWS: tuple[tuple[str, Callable], ...] = (
    ("invoice_detail_view", invoice_detail),
    ("village_coverage_view", village_coverage),
    ("mmi_village_coverage_view", village_reach),
    ("outlet_summary_view", outlet_summary),
    ("tehsil_executive_count_view", tehsil_executives),
    ("state_report_summary", state_summary),
    ("region_report_summary", region_summary),
)


_FEEDS = frozenset({"invoice_feed", "order_feed"})

# Tables that each view reads, directly or through a view stored before it.
VIEW_SOURCES: dict[str, frozenset[str]] = {
    "invoice_detail_view": _FEEDS,
    "village_coverage_view": _FEEDS | {"geo_villages"},
    "mmi_village_coverage_view": _FEEDS | {"geo_villages"},
    "outlet_summary_view": frozenset({"invoice_feed", "dealer_outlets"}),
    "tehsil_executive_count_view": frozenset({"dealer_staff", "designations", "geo_tehsils"}),
    "state_report_summary": _FEEDS | {"geo_villages", "geo_states"},
    "region_report_summary": _FEEDS | {"geo_villages", "geo_states", "geo_regions"},
}


def refresh_views(tables, warehouse, views=REPORT_VIEWS,
                  stale: Collection[str] = ()) -> list[Status]:
    """Recompute each view in order and store it as a table; failures are isolated.

    Live invoices and orders are computed once for the whole refresh. A view
    that reads one of the ``stale`` tables is skipped and keeps its old rows.
    """
    if not isinstance(tables, PreparedTables):
        tables = PreparedTables(tables, warehouse)
    statuses = []
    for name, build in views:
        missing = sorted(VIEW_SOURCES.get(name, frozenset()) & set(stale))
        if missing:
            statuses.append(skipped(name, f"not loaded in this run: {', '.join(missing)}"))
            continue
        status = run_isolated(name, lambda build=build, name=name:
                              warehouse.replace(name, build(tables)))
        if status.ok:
            tables.stored[name] = warehouse.read(name)
        statuses.append(status)
    return statuses
