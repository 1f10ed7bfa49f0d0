"""Tables that are rewritten in part: equal to whole upserts, untouched files stay."""

import os

import pytest

from compare import spark_bag
from dealersync.operators.merge import upsert
from dealersync.session import run_dir
from dealersync.sources.keyed import PART, KeyedTable, split_from
from dealersync.sources.tables import Warehouse

SCHEMA = "k long, part string, v string"


@pytest.fixture
def warehouse(spark, request):
    return Warehouse(spark, run_dir(spark, "keyed"), f"keyed_{abs(hash(request.node.name))}")


def apply(table, batch, null_safe=True):
    return table.rewrite(batch, lambda current, new: upsert(current, new, table.keys, null_safe))


def files(warehouse, table):
    return set(warehouse.read(table._properties()["keyed.table"]).inputFiles())


def test_new_partitions_take_over_from_one():
    assert [split_from(p) for p in range(1, 9)] == [0, 0, 1, 0, 1, 2, 3, 0]


@pytest.mark.parametrize("null_safe", [True, False])
def test_equals_upserts_of_the_whole_table(spark, warehouse, null_safe):
    """The table grows from 1 to 15 partitions over several loads."""
    table = KeyedTable(warehouse, "t", ["k", "part"], rows_per_part=40)
    expected = spark.createDataFrame([], SCHEMA)
    for load in range(5):
        rows = [(i % (90 * load + 7) if i % 10 else None, None if i % 13 == 0 else f"p{i % 3}", f"{load}-{i % 5}")
                for i in range(120)]
        batch = spark.createDataFrame(rows, SCHEMA)
        expected = spark.createDataFrame(upsert(expected, batch, table.keys, null_safe).collect(), SCHEMA)
        assert apply(table, batch, null_safe) == expected.count()
        assert spark_bag(warehouse.read("t")) == spark_bag(expected)
    assert int(table._properties()["keyed.parts"]) > 5


def test_untouched_partitions_keep_their_files(spark, warehouse):
    table = KeyedTable(warehouse, "t", ["k"], rows_per_part=100)
    apply(table, spark.range(5000).selectExpr("id AS k", "'a' AS part", "'old' AS v"))
    before = files(warehouse, table)
    apply(table, spark.createDataFrame([(3, "a", "new"), (4000, "a", "new")], SCHEMA))
    after = files(warehouse, table)
    assert len(before - after) in (1, 2, 3) and len(before & after) >= 47
    assert warehouse.read("t").where("v = 'new'").count() == 2 and warehouse.read("t").count() == 5000
    apply(table, spark.createDataFrame([(4000, "a", "int key")], "k int, part string, v string"))
    assert [r.v for r in warehouse.read("t").where("k = 4000").collect()] == ["int key"]
    stored = warehouse.read(table._properties()["keyed.table"])
    assert stored.groupBy(PART).count().selectExpr("max(count)").first()[0] < 300


def test_failed_load_keeps_the_old_rows(spark, warehouse):
    table = KeyedTable(warehouse, "t", ["k"])
    apply(table, spark.createDataFrame([(1, "a", "x")], SCHEMA))
    with pytest.raises(Exception, match="made to fail"):
        table.rewrite(spark.createDataFrame([(1, "a", "y")], SCHEMA),
                      lambda current, new: new.selectExpr("k", "part", "raise_error('made to fail') AS v"))
    assert [tuple(r) for r in warehouse.read("t").collect()] == [(1, "a", "x")]


def test_whole_tables_turn_into_partitioned_ones_and_back(spark, warehouse):
    old = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], SCHEMA)
    warehouse.replace("t", old)
    table = KeyedTable(warehouse, "t", ["k"])
    assert apply(table, spark.createDataFrame([(2, "c", "z")], SCHEMA)) == 2
    assert spark_bag(warehouse.read("t")) == [(1, "a", "x"), (2, "c", "z")]
    warehouse.replace("t", old)
    assert spark_bag(warehouse.read("t")) == spark_bag(old)
    assert apply(table, old.limit(0)) == 2
    assert spark_bag(warehouse.read("t")) == spark_bag(old)
    assert os.path.isdir(f"{warehouse.root}/t".removeprefix("file:"))
