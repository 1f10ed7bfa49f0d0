"""Stored intermediate tables."""

from pathlib import Path

from dealersync.llm.common import in_turns, stored
from pyspark.sql import functions as F


def test_a_stored_table_leaves_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files():
        return {f for folder in folders for f in Path(folder).rglob("shuffle_*.data")}
    before = files()
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "numbers")
    assert not files() - before
    assert rows.count() == 7


def test_turns_are_read_as_one_table(spark):
    rows = in_turns(lambda turn: spark.range(10).where(F.col("id") % 3 == turn), 3, "numbers")
    assert sorted(r.id for r in rows.collect()) == list(range(10))
    assert "Union" not in rows._jdf.queryExecution().toString()
