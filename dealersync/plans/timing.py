"""Reports on how long things take: buyers waiting for their invoice, and monthly
sales figures settling after the month has ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import KEY, month_start, with_digest, with_key
from ..operators.changes import drop_preimages
from ..schema import CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, INVOICE_KEY, ORDER_LINK
from .facts import live_orders, sales

_DAY_MICROS = 86_400_000_000


def booking_wait_curve(tables) -> DataFrame:
    """Per model variant and number of days: bookings that waited so long, those invoiced
    on that day and the share of buyers who still wait after it.

    Open and cancelled bookings count for as long as they were watched (the
    Kaplan-Meier estimate), so that slow variants do not look fast just because
    their late invoices are not written yet. A booking ends with its first
    invoice, a cancelled one with its last change, and an open one with the
    newest commit of either feed.
    """
    newest = max((t for t in (
        tables.table(feed).agg(F.max(F.unix_micros(COMMIT_TIMESTAMP))).first()[0]
        for feed in ("invoice_feed", "order_feed")) if t is not None), default=0)
    invoiced = (sales(tables).where(F.col("inv_date").isNotNull()).groupBy(*ORDER_LINK)
                .agg(F.min("inv_date").alias("invoiced_at")))
    bookings = live_orders(tables).where(F.col("order_date") >= F.lit("2000-01-01").cast("timestamp_ntz")).select(
        *ORDER_LINK, "variant_cd", "order_date", "order_status", COMMIT_TIMESTAMP)

    def micros(column: str) -> F.Column:
        return F.unix_micros(F.col(column).cast("timestamp"))

    end = F.coalesce(micros("invoiced_at"),
                     F.when(F.col("order_status") == "CANCELLED", micros(COMMIT_TIMESTAMP)), F.lit(newest))
    days = F.floor(F.greatest(end - micros("order_date"), F.lit(0)) / _DAY_MICROS)
    waits = (bookings.join(invoiced, list(ORDER_LINK), "left")
             .groupBy("variant_cd", days.alias("days"))
             .agg(F.count(F.lit(1)).alias("ended"), F.count("invoiced_at").alias("invoiced")))
    longest_first = Window.partitionBy("variant_cd").orderBy(F.desc("days"))
    upto = Window.partitionBy("variant_cd").orderBy("days")
    return (waits.withColumn("waiting", F.sum("ended").over(longest_first))
            .where("invoiced > 0")
            .select("variant_cd", "days", "waiting", "invoiced",
                    F.product(1 - F.col("invoiced") / F.col("waiting")).over(upto).alias("still_waiting")))


def sales_restatement_by_close(tables) -> DataFrame:
    """Per dealer and sales month: every month-end at which the number of sales changed.

    A close at the first of a month knows the commits before it. Each version of
    an invoice counts from the first close that knows it to the first one that
    knows a newer version. Only these two changes per version are summed, so no
    state is computed anew for each close.
    """
    rows = with_key(with_digest(drop_preimages(tables.table("invoice_feed"))).dropDuplicates(), INVOICE_KEY)
    known_from = F.add_months(month_start(COMMIT_TIMESTAMP), 1)
    newer = Window.partitionBy(KEY).orderBy(COMMIT_VERSION).rowsBetween(1, Window.unboundedFollowing)
    periods = (rows.where(F.col(COMMIT_TIMESTAMP).isNotNull())
               .groupBy(KEY, COMMIT_VERSION).agg(F.min(known_from).alias("opened"))
               .withColumn("closed", F.min("opened").over(newer))
               .where("closed IS NULL OR opened < closed"))
    sold = (rows.where((F.col(CHANGE_TYPE) != DELETE) & F.col("cancel_date").isNull())
            .groupBy(KEY, COMMIT_VERSION, "dealer_map_cd", month_start("inv_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")))
    steps = sold.join(periods, [KEY, COMMIT_VERSION]).select(
        "dealer_map_cd", "month", F.inline(F.array(
            F.struct(F.col("opened").alias("close_date"), F.col("n").alias("step")),
            F.struct(F.col("closed").alias("close_date"), (-F.col("n")).alias("step")))))
    changes = (steps.where("close_date IS NOT NULL").groupBy("dealer_map_cd", "month", "close_date")
               .agg(F.sum("step").alias("change")).where("change != 0"))
    upto = Window.partitionBy("dealer_map_cd", "month").orderBy("close_date")
    return changes.select("dealer_map_cd", "month", "close_date", F.sum("change").over(upto).alias("sales"), "change")
