"""Matches of the order and invoice streams equal those of the whole tables."""

import pytest

from compare import data_dir, diff, duck, duck_bag, spark_bag
from dealersync.sources.lake import Lake
from dealersync.streaming import jobs
from dealersync.streaming.matches import booking_matches

#: The same matches from the whole tables.
MATCHES = """
SELECT DISTINCT o.parent_group, o.dealer_map_cd, o.loc_cd, o.comp_fa, o.order_num, i.inv_num, i.inv_type
FROM order_feed o JOIN invoice_feed i USING (parent_group, dealer_map_cd, loc_cd, comp_fa, order_num)
WHERE o._change_type IN ('insert', 'update_postimage') AND i._change_type IN ('insert', 'update_postimage')
  AND i.cancel_date IS NULL"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stream_equals_whole_tables(spark, name):
    got, want = spark_bag(jobs.stream_booking_invoices(spark, data_dir(name))), duck_bag(duck(data_dir(name)), MATCHES)
    assert got == want, diff(got, want)


def test_files_in_any_order_with_stops_and_repeats(spark, tmp_path):
    """The feeds arrive in parts, invoices first, one part again; the job stops in between."""
    given, lake = Lake(spark, data_dir("odd")), tmp_path / "lake"
    run = str(tmp_path / "run")
    orders = given.table("order_feed").randomSplit([1.0, 1.0, 1.0], 7)
    invoices = given.table("invoice_feed").randomSplit([1.0, 1.0, 1.0], 7)
    reported = 0
    for step, (o, i) in enumerate(zip([2, 0, 1, 0], [0, 1, 1, 2], strict=True)):
        orders[o].coalesce(2).write.mode("append").parquet(str(lake / "order_feed.parquet"))
        invoices[i].coalesce(2).write.mode("append").parquet(str(lake / "invoice_feed.parquet"))
        rows = spark_bag(jobs.stream_booking_invoices(spark, str(lake), run, max_files=1 + step % 2))
        assert len(rows) >= reported
        reported = len(rows)
    whole = booking_matches(given.table("order_feed"), given.table("invoice_feed"))
    assert rows == spark_bag(whole) and len(rows) == len(set(rows))
