"""Shared building blocks of the reports: live invoices, live orders, sales and
sale-order pairs, all derived from the change feeds with Spark.

* live rows: the current table a change feed describes (``live_rows``).
* a sale: a live invoice row with no cancel date.
* a pair: a sale joined to each live order row with equal parent_group,
  dealer_map_cd, loc_cd, comp_fa and order_num; nulls never match. The
  pair's village and state are the order's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import WIDE_TEXT
from ..operators.changes import live_rows
from ..schema import INVOICE_KEY, ORDER_KEY, ORDER_LINK

# Order columns a pair carries, renamed so they never clash with invoice columns.
PAIR_ORDER_COLUMNS = {
    "state_cd": "state_cd", "tehsil_cd": "tehsil_cd", "village_cd": "village_cd",
    "village_type": "village_type", "order_date": "o_order_date",
    "variant_cd": "o_variant_cd", "booking_amt": "booking_amt",
    "order_status": "order_status", "_commit_version": "o_commit_version",
}


class PreparedTables:
    """A table source that computes each feed's live rows once per run.

    The live rows are written as a table in the run's folder and read back,
    so several reports of one run share them and their lineage starts at
    the written files (a lost executor recomputes from there, not from the
    feed).
    """

    def __init__(self, base, warehouse):
        self.base = base
        self.warehouse = warehouse
        self._live: dict[str, DataFrame] = {}
        # Views already stored in this run, by name; later views may build on them.
        self.stored: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return self.base.table(name)

    def live(self, feed: str, keys) -> DataFrame:
        if feed not in self._live:
            self.warehouse.replace(f"live_{feed}", live_rows(self.base.table(feed), keys, DIGEST_COLUMNS))
            self._live[feed] = self.warehouse.read(f"live_{feed}")
        return self._live[feed]


# Free-text columns compared by digest when folding a feed (no report reads them).
DIGEST_COLUMNS = WIDE_TEXT


class FinalTables:
    """Master and catalog tables from the final layer, change feeds from the lake.

    Reports need each feed's change versions, which the final tables do not
    keep, so feeds are always read from the lake.
    """

    FEEDS = ("invoice_feed", "order_feed")

    def __init__(self, lake, warehouse):
        self.lake = lake
        self.warehouse = warehouse

    def table(self, name: str) -> DataFrame:
        if name not in self.FEEDS and self.warehouse.exists(name):
            return self.warehouse.read(name)
        return self.lake.table(name)


def _live(tables, feed: str, keys) -> DataFrame:
    if isinstance(tables, PreparedTables):
        return tables.live(feed, keys)
    return live_rows(tables.table(feed), keys, DIGEST_COLUMNS)


def live_invoices(tables) -> DataFrame:
    return _live(tables, "invoice_feed", INVOICE_KEY)


def live_orders(tables) -> DataFrame:
    return _live(tables, "order_feed", ORDER_KEY)


def sales_of(invoices: DataFrame) -> DataFrame:
    return invoices.where(F.col("cancel_date").isNull())


def sales(tables) -> DataFrame:
    return sales_of(live_invoices(tables))


def pair(sale_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Sales joined to their live orders (inner equi-join; null links never match)."""
    present = set(order_rows.columns)
    orders = order_rows.select(
        *ORDER_LINK,
        *[F.col(src).alias(dst) for src, dst in PAIR_ORDER_COLUMNS.items() if src in present])
    return sale_rows.join(orders, list(ORDER_LINK), "inner")


def pairs(tables) -> DataFrame:
    return pair(sales(tables), live_orders(tables))
