"""Column helpers on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from dealersync.functions.columns import (clean_text, days_between, epoch_seconds, key_struct,
                                          month_start, uniform_hash, with_digest)


def test_clean_text(spark):
    # Made-up names with padding, tabs and inner runs of spaces.
    df = spark.createDataFrame([("  Ram   Lal ",), ("\tSita\t Devi",), ("",), (None,)], "n string")
    assert [r[0] for r in df.select(clean_text("n")).collect()] == ["Ram Lal", "Sita Devi", "", None]


def test_dates_and_epochs(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 23, 59, 59, 500000), dt.datetime(2024, 3, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(month_start("a").alias("m"), days_between("a", "b").alias("d"),
                    epoch_seconds("b").alias("e")).first()
    assert row["m"] == dt.date(2024, 3, 1)
    assert abs(row["d"] - (30 + 86399.5 / 86400)) < 1e-9
    assert row["e"] == dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc).timestamp()


def test_key_struct_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x")], "k1 string, k2 string")
    assert df.groupBy(key_struct(["k1", "k2"])).count().count() == 2


def test_uniform_hash_is_deterministic_and_spread(spark):
    df = spark.range(20_000).withColumn("u", uniform_hash([F.col("id")], 7))
    again = spark.range(20_000).repartition(13).withColumn("u", uniform_hash([F.col("id")], 7))
    assert sorted(r[0] for r in df.select("u").collect()) == sorted(r[0] for r in again.select("u").collect())
    share = df.where(F.col("u") < 0.25).count() / 20_000
    assert 0.23 < share < 0.27


def test_digest_separates_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (1, ""), (1, "x")], "id int, remarks string")
    digested = with_digest(df)
    assert "remarks" not in digested.columns
    assert digested.distinct().count() == 3
