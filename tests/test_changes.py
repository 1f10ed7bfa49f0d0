"""Change-feed folds on small feeds built here, against brute-force Python."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dealersync.operators.changes import (apply_changes, commit_batch, latest_commit_batch,
                                          latest_per_key, replay_commits, snapshot_diff)
from dealersync.operators.merge import upsert

# A made-up change feed for the test.
FEED_SCHEMA = "id int, v string, _change_type string, _commit_version bigint"
FEED = [
    (1, "a", "insert", 0), (2, "b", "insert", 0), (3, "c", "insert", 0),
    (1, "a", "update_preimage", 1), (1, "a2", "update_postimage", 1),
    (2, "b", "update_preimage", 2), (2, "b2", "update_postimage", 2),
    (3, "c", "delete", 2), (4, "d", "insert", 2),
    (None, "n", None, 2),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_latest_commit_upsert_misses_a_commit(spark):
    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    target = commit_batch(feed, 0, ["id", "v"])
    batch = latest_commit_batch(feed, ["id", "v"])
    assert rows(upsert(target, batch, ["id"])) == [(1, "a"), (2, "b2"), (3, "c"), (4, "d")]


def test_complete_application(spark):
    feed = spark.createDataFrame(FEED, FEED_SCHEMA)
    assert rows(apply_changes(feed, ["id"], ["id", "v"])) == [(1, "a2"), (2, "b2"), (4, "d")]


def test_insert_overrules_delete_at_same_version(spark):
    feed = spark.createDataFrame([(1, "a", "insert", 0), (1, "a", "delete", 1), (1, "b", "insert", 1)],
                                 FEED_SCHEMA)
    assert rows(apply_changes(feed, ["id"], ["id", "v"])) == [(1, "b")]
    per_key = latest_per_key(feed, ["id"], ["id", "v"])
    assert rows(per_key) == [(1, "b", "insert", 1)]


def _replay_loop(feed_rows):
    table = []
    for version in sorted({r[3] for r in feed_rows}):
        batch = [(r[0], r[1]) for r in feed_rows
                 if r[3] == version and r[2] is not None and r[2] != "update_preimage"]
        keys = {b[0] for b in batch if b[0] is not None}
        table = [t for t in table if t[0] is None or t[0] not in keys] + batch
    return sorted(table, key=lambda r: tuple(str(x) for x in r))


change = st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", "c"]),
                   st.sampled_from(["insert", "update_preimage", "update_postimage", "delete", None]),
                   st.integers(0, 5))


@settings(max_examples=15, deadline=None)
@given(st.lists(change, min_size=0, max_size=25))
def test_replay_equals_per_commit_loop(spark, feed_rows):
    feed = spark.createDataFrame(feed_rows, FEED_SCHEMA)
    assert rows(replay_commits(feed, ["id"], ["id", "v"])) == _replay_loop(feed_rows)


state = st.dictionaries(st.integers(0, 6), st.sampled_from(["p", "q", "r"]), max_size=6)


def _apply_diff(old, diff_rows):
    table = dict(old)
    for k, v, kind, _ in diff_rows:
        if kind in ("delete", "update_preimage"):
            table.pop(k, None)
    for k, v, kind, _ in diff_rows:
        if kind in ("insert", "update_postimage"):
            table[k] = v
    return table


@settings(max_examples=15, deadline=None)
@given(state, state)
def test_diff_then_apply_gives_new_state(spark, old, new):
    old_df = spark.createDataFrame(sorted(old.items()), "id int, v string")
    new_df = spark.createDataFrame(sorted(new.items()), "id int, v string")
    diff_rows = [tuple(r) for r in snapshot_diff(old_df, new_df, ["id"], 9).collect()]
    assert _apply_diff(old, diff_rows) == new
    feed = (old_df.select("id", "v", F.lit("insert").alias("_change_type"), F.lit(0).cast("bigint").alias("_commit_version"))
            .unionByName(spark.createDataFrame(diff_rows, "id int, v string, _change_type string, _commit_version bigint")))
    assert rows(apply_changes(feed, ["id"], ["id", "v"])) == sorted(new.items())


def test_equal_insert_and_after_image_count_once(spark):
    from dealersync.operators.changes import latest_per_key
    feed = spark.createDataFrame([(1, "x", "update_postimage", 3), (1, "x", "insert", 3), (1, "y", "insert", 2)],
                                 "k int, v string, _change_type string, _commit_version bigint")
    assert [tuple(r) for r in latest_per_key(feed, ["k"], ["k", "v"]).collect()] == [(1, "x", "insert", 3)]


def test_stored_and_true_rows_are_shuffled_once(spark):
    from dealersync.operators.changes import table_drift
    rows = spark.range(10).selectExpr("id AS k", "id % 3 AS v")
    drift = table_drift(rows, rows.where("k < 9"), ["k"])
    assert [tuple(r) for r in drift.collect()] == [(9, 1, 0, "deleted")]
    plan = table_drift(rows, rows, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
