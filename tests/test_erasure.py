"""Erasing customers from stored tables, on made-up rows."""

import pytest
from pyspark.sql import functions as F

from compare import spark_bag
from dealersync.plans.erasure import erase_customers, without_customers
from dealersync.schema import INVOICE_KEY
from dealersync.sources.keyed import KeyedTable
from dealersync.sources.tables import Layout

COLUMNS = "order_party_cd string, inv_party_cd string, vin string, remarks string, inv_num string, n long"
ROWS = [("a", "b", "v1", "r1", "1", 1), ("b", "a", "v2", None, "2", 2), ("b", None, "v3", "r3", "3", 3),
        ("a ", "A", "v4", "r4", "4", 4), (None, None, "v5", "r5", None, 5), ("a", "a", "v6", "r6", "6", 6),
        ("a", "a", "v6", "r6", "6", 6)]
ERASED = [(None, "b", None, None, "1", 1), ("b", None, None, None, "2", 2), *ROWS[2:5],
          (None, None, None, None, "6", 6), (None, None, None, None, "6", 6)]


def codes(spark):
    return spark.createDataFrame([("a",), ("a",), (None,), ("nobody",)], "code string")


def test_only_the_customers_rows_change(spark):
    rows = spark.createDataFrame(ROWS, COLUMNS)
    got = without_customers(rows, codes(spark))
    assert got.columns == rows.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(ERASED, key=str)
    assert spark_bag(without_customers(rows, codes(spark).where("false"))) == spark_bag(rows)


@pytest.fixture
def layout(spark):
    layout = Layout.fresh(spark, "erase-test")
    rows = spark.createDataFrame(ROWS, COLUMNS)
    keyed = rows.withColumns({k: F.lit("k").alias(k) for k in INVOICE_KEY if k not in rows.columns})
    rows.write.parquet(layout.raw_path("invoice_feed"))
    layout.staging().replace("invoice_feed", rows)
    layout.final().replace("invoice_detail_view", rows)
    layout.final().replace("parties_only", rows.select("order_party_cd"))
    layout.final().replace("no_parties", rows.select("vin"))
    final = KeyedTable(layout.final(), "invoice_feed", INVOICE_KEY, 2)
    final.rewrite(keyed.where("n < 4"), lambda current, new: new)
    final.rewrite(keyed.where("n >= 4"), lambda current, new: current.unionByName(new))
    return layout


def stored(layout):
    """The rows of every catalog table and of the raw folder, hidden versions included."""
    spark = layout.spark
    found = {"raw": spark.read.parquet(layout.raw_path("invoice_feed"))}
    for warehouse in (layout.staging(), layout.final()):
        for t in spark.catalog.listTables(warehouse.database):
            if not t.isTemporary:
                found[warehouse.database, t.name] = warehouse.read(t.name)
    return {name: (rows.columns, spark_bag(rows)) for name, rows in found.items()}


def test_no_stored_table_keeps_them(spark, layout):
    before = stored(layout)
    former = erase_customers(layout, codes(spark))
    after = stored(layout)
    for name, (columns, rows) in after.items():
        for party in {"order_party_cd", "inv_party_cd"} & set(columns):
            assert "a" not in [r[columns.index(party)] for r in rows], name
    final = layout.final()
    assert spark_bag(final.read("invoice_feed").select(*[c.split()[0] for c in COLUMNS.split(", ")])) == after["raw"][1]
    assert after["raw"][1] == spark_bag(spark.createDataFrame(ERASED, COLUMNS))
    assert after[final.database, "no_parties"] == before[final.database, "no_parties"]
    in_use = {f.rsplit("/", 1)[0] for t in ("invoice_feed", "invoice_detail_view") for f in final.read(t).inputFiles()}
    assert former and not in_use & set(former)
    assert erase_customers(layout, codes(spark)) == []
    assert stored(layout) == after


def test_a_failure_leaves_the_old_tables(spark, layout):
    before = stored(layout)
    broken = codes(spark).select(F.when(F.col("code") == "nobody", F.raise_error(F.lit("broken list")))
                                 .otherwise(F.col("code")).cast("string").alias("code"))
    with pytest.raises(Exception, match="broken list"):
        erase_customers(layout, broken)
    assert stored(layout) == before


def test_the_list_of_customers_is_made_once(spark, layout):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch
    erase_customers(layout, codes(spark).mapInArrow(count, "code string"))
    assert made.value == codes(spark).count()
