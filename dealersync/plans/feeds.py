"""Change-feed monitoring and change application.

Monitoring (what each extract will carry) and the complete forms of change
application: the last change per key wins across all commits, deletes remove
keys, and the table can be rebuilt as of any version or diffed between two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.changes import (amendments, apply_changes, drop_preimages, latest_per_key, project_columns,
                                 replay_commits, snapshot_diff, state_as_of, state_history)
from ..schema import (CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, INVOICE_COLUMNS,
                      INVOICE_KEY, ORDER_COLUMNS, ORDER_KEY)
from ..functions.columns import with_digest
from ..sources.lake import version_range

FEEDS = ("invoice_feed", "order_feed")


def commit_change_counts(tables) -> DataFrame:
    """Rows and distinct rows per feed, commit version and change type."""
    parts = []
    for name in FEEDS:
        feed = tables.table(name)
        narrow = with_digest(feed)
        per_row = narrow.groupBy(*narrow.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_row.groupBy(COMMIT_VERSION, CHANGE_TYPE).agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        # The version's commit time: the smallest over all its rows, whatever their type.
        times = feed.groupBy(COMMIT_VERSION).agg(F.min(COMMIT_TIMESTAMP).alias("commit_timestamp"))
        parts.append(counts.join(times, [COMMIT_VERSION], "inner").select(
            F.lit(name).alias("feed"), F.col(COMMIT_VERSION).alias("commit_version"),
            F.col(CHANGE_TYPE).alias("change_type"), "commit_timestamp", "rows", "distinct_rows"))
    return parts[0].unionAll(parts[1])


def latest_commit_version(tables) -> DataFrame:
    """Newest version of each feed, its commit time and the rows it carries."""
    parts = []
    for name in FEEDS:
        feed = tables.table(name)
        per_version = feed.groupBy(COMMIT_VERSION).agg(
            F.max(COMMIT_TIMESTAMP).alias("ts"), F.count(F.lit(1)).alias("n"))
        newest = per_version.agg(F.max_by(F.struct("ts", "n"), COMMIT_VERSION).alias("m"),
                                 F.max(COMMIT_VERSION).alias("v"))
        parts.append(newest.select(
            F.lit(name).alias("feed"), F.col("v").alias("latest_version"),
            F.col("m.ts").alias("latest_timestamp"),
            F.coalesce(F.col("m.n"), F.lit(0)).cast("bigint").alias("rows_at_latest")))
    return parts[0].unionAll(parts[1])


def commit_activity_by_hour(tables) -> DataFrame:
    """Commits and change rows per UTC hour of day of the commit time, per feed."""
    parts = []
    for name in FEEDS:
        feed = tables.table(name)
        # UTC hour of day from epoch seconds, independent of the session zone.
        hour = F.floor(F.pmod(F.unix_seconds(COMMIT_TIMESTAMP), F.lit(86_400)) / 3_600).cast("int")
        parts.append(feed.groupBy(hour.alias("hour")).agg(
            F.countDistinct(COMMIT_VERSION).alias("commits"), F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("feed"), "hour", "commits", "rows"))
    return parts[0].unionAll(parts[1])


def change_feed_range(tables, start: int, end: int | None = None) -> DataFrame:
    """All invoice change rows with start <= version <= end, unfiltered by change type."""
    return version_range(tables.table("invoice_feed"), start, end)


def latest_invoice_per_key(tables) -> DataFrame:
    return latest_per_key(tables.table("invoice_feed"), INVOICE_KEY, INVOICE_COLUMNS)


def apply_invoice_changes(tables) -> DataFrame:
    return apply_changes(tables.table("invoice_feed"), INVOICE_KEY, INVOICE_COLUMNS)


def apply_order_changes(tables) -> DataFrame:
    return apply_changes(tables.table("order_feed"), ORDER_KEY, ORDER_COLUMNS)


def invoice_state_as_of(tables, version: int) -> DataFrame:
    state = state_as_of(tables.table("invoice_feed"), INVOICE_KEY, INVOICE_COLUMNS, version)
    return state.withColumn("as_of_version", F.lit(version).cast("bigint"))


def invoice_state_diff(tables, version_a: int, version_b: int) -> DataFrame:
    feed = tables.table("invoice_feed")
    old = state_as_of(feed, INVOICE_KEY, INVOICE_COLUMNS, version_a)
    new = state_as_of(feed, INVOICE_KEY, INVOICE_COLUMNS, version_b)
    return snapshot_diff(old, new, INVOICE_KEY, version_b)


def replay_invoice_commits(tables) -> DataFrame:
    return replay_commits(tables.table("invoice_feed"), INVOICE_KEY, INVOICE_COLUMNS)


def changes_after(feed: DataFrame, mark: int, upto: int | None,
                  columns=INVOICE_COLUMNS) -> DataFrame:
    """Loadable change rows with mark < version <= upto, with type and version kept."""
    rows = drop_preimages(feed.where(F.col(COMMIT_VERSION) > F.lit(mark)))
    if upto is not None:
        rows = rows.where(F.col(COMMIT_VERSION) <= F.lit(upto))
    return project_columns(rows, list(columns) + [CHANGE_TYPE, COMMIT_VERSION])


# Business date of each feed's rows, compared with the commit time.
BUSINESS_DATES = {"invoice_feed": "inv_date", "order_feed": "order_date"}


def feed_lag_monitor(tables, accuracy: int = 10_000) -> DataFrame:
    """How long after the business date rows are first committed, per feed and UTC day.

    Inserts are taken once each (identical rows once); the lag is commit time
    minus the business date read as UTC wall time, in days. Inserts without a
    business date or with a placeholder before 2000-01-01 are counted but have
    no lag. Per feed and commit day: inserts, the
    approximate median and 95th percentile (bounded sketch per group) and the
    exact maximum.
    """
    parts = []
    for name, date_col in BUSINESS_DATES.items():
        rows = with_digest(tables.table(name).where(F.col(CHANGE_TYPE) == F.lit("insert"))).dropDuplicates()
        late = (F.unix_micros(COMMIT_TIMESTAMP) - F.unix_micros(F.col(date_col).cast("timestamp"))) \
            / F.lit(86_400_000_000.0)
        lag = F.when(F.col(date_col) >= F.lit("2000-01-01").cast("timestamp_ntz"), late)
        day = F.date_from_unix_date(F.floor(F.unix_seconds(COMMIT_TIMESTAMP) / 86_400).cast("int"))
        q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
        parts.append(rows.select(day.alias("commit_day"), lag.alias("lag"))
                     .groupBy("commit_day")
                     .agg(F.count(F.lit(1)).alias("inserts"), q.alias("q"), F.max("lag").alias("max_lag_days"))
                     .select(F.lit(name).alias("feed"), "commit_day", "inserts",
                             F.col("q")[0].alias("p50_lag_days"), F.col("q")[1].alias("p95_lag_days"),
                             "max_lag_days"))
    return parts[0].unionAll(parts[1])


def order_history(tables) -> DataFrame:
    """All states of every order, change metadata excepted, with their periods."""
    feed = tables.table("order_feed")
    return state_history(feed, ORDER_KEY, [c for c in feed.columns if not c.startswith("_")])


def invoice_amendment_log(tables) -> DataFrame:
    """Audit trail of invoice updates, one row per changed column."""
    return amendments(tables.table("invoice_feed"), INVOICE_KEY)
