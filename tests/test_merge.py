"""Keyed merge semantics on small tables built here, checked against DuckDB's
DELETE ... USING plus INSERT."""

import duckdb

from dealersync.operators.merge import append_rows, delete_matching, full_refresh, upsert

# Made-up target and batch rows for the test.
SCHEMA = "k1 string, k2 int, v string"
TARGET = [("A", 1, "old"), ("A", 2, "keep"), ("B", 1, "dup1"), ("B", 1, "dup2"), ("C", None, "nullold")]
BATCH = [("A", 1, "new"), ("B", 1, "one"), ("C", None, "nullnew"), ("D", 1, "x"), ("D", 1, "y")]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def duck_upsert(target, batch):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k1 VARCHAR, k2 INTEGER, v VARCHAR)")
    con.execute("CREATE TABLE s (k1 VARCHAR, k2 INTEGER, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", target)
    if batch:
        con.executemany("INSERT INTO s VALUES (?, ?, ?)", batch)
    con.execute("DELETE FROM t USING s WHERE t.k1 = s.k1 AND t.k2 = s.k2")
    con.execute("INSERT INTO t SELECT * FROM s")
    return sorted(con.execute("SELECT * FROM t").fetchall(), key=lambda r: tuple(str(x) for x in r))


def test_upsert_matches_delete_using_insert(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    b = spark.createDataFrame(BATCH, SCHEMA)
    out = upsert(t, b, ["k1", "k2"])
    got = sorted(rows(out), key=lambda r: tuple(str(x) for x in r))
    assert got == duck_upsert(TARGET, BATCH)
    assert len(got) == 7


def test_replay_multiplies_null_keys(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    b = spark.createDataFrame(BATCH, SCHEMA)
    twice = upsert(upsert(t, b, ["k1", "k2"]), b, ["k1", "k2"])
    assert twice.count() == 8


def test_null_safe_upsert_is_idempotent(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    b = spark.createDataFrame(BATCH, SCHEMA)
    once = upsert(t, b, ["k1", "k2"], null_safe=True)
    twice = upsert(once, b, ["k1", "k2"], null_safe=True)
    assert rows(once) == rows(twice)
    assert ("C", None, "nullold") not in rows(once)


def test_empty_batch_keeps_target_and_full_refresh_empties(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert rows(upsert(t, empty, ["k1", "k2"])) == rows(t)
    refreshed = full_refresh(t, empty)
    assert refreshed.count() == 0 and refreshed.schema == t.schema


def test_upper_case_keys_match_lower_case(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    b = spark.createDataFrame(BATCH, SCHEMA)
    assert rows(upsert(t, b, ["K1", "K2"])) == rows(upsert(t, b, ["k1", "k2"]))


def test_positional_binding_and_by_name(spark):
    t = spark.createDataFrame([("A", 1, "x")], "k1 string, k2 int, v string")
    swapped = spark.createDataFrame([("new", 1, "A")], "v string, k2 int, k1 string")
    by_position = rows(append_rows(t, swapped))
    assert ("new", 1, "A") in by_position
    by_name = rows(upsert(t, swapped, ["k1", "k2"], by_name=True))
    assert by_name == [("A", 1, "new")]


def test_delete_matching_keeps_target_columns(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    b = spark.createDataFrame(BATCH, SCHEMA).select("v", "k2", "k1")
    kept = delete_matching(t, b, ["k1", "k2"])
    assert kept.columns == ["k1", "k2", "v"]
    assert rows(kept) == [("A", 2, "keep"), ("C", None, "nullold")]
