"""Operators over change feeds.

A change feed is a DataFrame holding a table's columns plus ``_change_type``,
``_commit_version`` and ``_commit_timestamp``. The operators here filter,
project and fold such feeds into table states. All of them are lazy
DataFrame transformations; only a version number ever reaches the driver.

Skew: one dealer may own a large share of all rows. Per-key folds therefore
aggregate the newest version per key first (partial aggregation before the
shuffle) and join it back, so a hot key is split by adaptive skew-join
handling instead of landing whole in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import KEY, any_null, key_struct, with_digest, with_key
from ..schema import (CHANGE_TYPE, COMMIT_TIMESTAMP, COMMIT_VERSION, DELETE, INSERT, META_COLUMNS,
                      UPDATE_POSTIMAGE, UPDATE_PREIMAGE)


def drop_preimages(feed: DataFrame) -> DataFrame:
    """Remove update before-images. Deletes stay; a null change type is removed too."""
    return feed.where(F.col(CHANGE_TYPE) != F.lit(UPDATE_PREIMAGE))


def drop_change_metadata(feed: DataFrame) -> DataFrame:
    """Remove the three change columns; a delete then looks like an insert."""
    present = {c.lower(): c for c in feed.columns}
    return feed.drop(*[present[m] for m in META_COLUMNS if m in present])


def project_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Ordered allow-list of columns, matched ignoring case; ``None`` keeps all."""
    if columns is None:
        return df
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(present[c.lower()]).alias(c) for c in columns])


def row_count(df: DataFrame) -> int:
    """Rows of a batch (partial counts per task, one number to the driver)."""
    return int(df.agg(F.count(F.lit(1))).first()[0])


def latest_version(feed: DataFrame) -> int | None:
    """Greatest commit version present in the feed; ``None`` when it is empty."""
    row = feed.agg(F.max(COMMIT_VERSION).alias("v")).first()
    return None if row is None or row["v"] is None else int(row["v"])


def commit_batch(feed: DataFrame, version: int | None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of one commit without before-images, projected to ``columns``.

    Deletes stay (and look like inserts once the metadata is dropped); repeated
    rows stay. ``version=None`` gives an empty batch with the same schema.
    """
    if version is None:
        rows = feed.where(F.lit(False))
    else:
        rows = feed.where(F.col(COMMIT_VERSION) == F.lit(version))
    rows = drop_preimages(rows)
    if columns is None:
        return drop_change_metadata(rows)
    return project_columns(rows, columns)


def latest_commit_batch(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The newest commit of a feed as a load batch (the incremental extract)."""
    return commit_batch(feed, latest_version(feed), columns)


def live_rows(feed: DataFrame, keys: Sequence[str], digest: Sequence[str] = ()) -> DataFrame:
    """Current rows of the table a feed describes.

    Before-images and null change types are dropped and identical rows count
    once. Per key (null parts equal) only the rows at the key's greatest
    version count; deletes among them are dropped, so a key whose newest
    version holds only deletes is gone and an insert or after-image at the
    same version overrules a delete.

    Columns named in ``digest`` (wide free text) take part in the identity
    of a row through their SHA-256 digest and are left out of the result, so
    the de-duplicating shuffle moves 32 bytes instead of the text.
    """
    rows = with_digest(drop_preimages(feed), digest)
    return _unkeyed(_newest_rows(rows.dropDuplicates(), keys), keys, [c for c in rows.columns if c != "_digest"])


def _newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows at the newest version of their key, deletes left out, with the key as one value.

    The key takes the place of its columns, so that no shuffle carries them
    twice. Rows leave the join dealt by key and version: comparing the rows of
    one key and version next needs no further shuffle.
    """
    rows = rows.select(key_struct(keys).alias(KEY), *[c for c in rows.columns if c not in keys])
    newest = rows.groupBy(KEY).agg(F.max(COMMIT_VERSION).alias(COMMIT_VERSION))
    current = rows.join(newest, [KEY, COMMIT_VERSION], "left_semi")
    return current.where(F.col(CHANGE_TYPE) != F.lit(DELETE))


def _unkeyed(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    return rows.select(*[F.col(f"{KEY}.{c}").alias(c) if c in keys else F.col(c) for c in columns])


def apply_changes(feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Complete change application: the table after every commit, distinct rows.

    Only ``columns`` and the change columns are folded, so the scan reads
    nothing else; rows that differ only in other columns collapse in the
    final distinct either way.
    """
    narrow = project_columns(feed, list(dict.fromkeys([*columns, *keys, CHANGE_TYPE, COMMIT_VERSION])))
    live = _newest_rows(drop_preimages(narrow), keys)
    others = [c for c in columns if c not in keys and c != COMMIT_VERSION]
    distinct = live.select(KEY, COMMIT_VERSION, *others).dropDuplicates()
    table = _unkeyed(distinct, keys, columns)
    return table if set(keys) <= set(columns) else table.dropDuplicates()


def state_as_of(feed: DataFrame, keys: Sequence[str], columns: Sequence[str],
                version: int) -> DataFrame:
    """The table as it stood after commit ``version`` (time travel)."""
    older = feed.where(F.col(COMMIT_VERSION) <= F.lit(version))
    return apply_changes(older, keys, columns)


def latest_per_key(feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Newest rows per key before loading, deletes kept so callers can remove keys.

    Per key (null parts equal) the rows at its greatest version are kept; an
    insert or after-image there wins over a delete at the same version. Rows
    identical in ``columns`` and version count once; where an insert and an
    after-image are equal, the insert stays.
    """
    wanted = list(columns) + [CHANGE_TYPE, COMMIT_VERSION]
    is_delete = F.col(CHANGE_TYPE) == F.lit(DELETE)
    distinct = (project_columns(drop_preimages(feed), wanted)
                .groupBy(*columns, COMMIT_VERSION, is_delete.alias("_deleted"))
                .agg(F.min(CHANGE_TYPE).alias(CHANGE_TYPE)))
    rows = with_key(distinct.select(*wanted), keys)
    newest = rows.groupBy(KEY).agg(
        F.max(COMMIT_VERSION).alias(COMMIT_VERSION),
        F.max(F.when(~is_delete, F.col(COMMIT_VERSION))).alias("_newest_live"))
    current = rows.join(newest, [KEY, COMMIT_VERSION], "inner")
    live_wins = F.coalesce(F.col("_newest_live") == F.col(COMMIT_VERSION), F.lit(False))
    return current.where(~is_delete | ~live_wins).select(*wanted)


def replay_commits(feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The result of applying every commit in turn with the delete-then-insert upsert.

    Set form of the per-commit loop: a key with all parts non-null ends with
    exactly the rows of the last commit that carried it (deletes re-inserted,
    repeats kept); a row with a null key part is never matched, so every
    version of it accumulates.
    """
    rows = drop_preimages(feed)
    complete = with_key(rows.where(~any_null(keys)), keys)
    newest = complete.groupBy(KEY).agg(F.max(COMMIT_VERSION).alias(COMMIT_VERSION))
    last = complete.join(newest, [KEY, COMMIT_VERSION], "left_semi").drop(KEY)
    partial = rows.where(any_null(keys))
    return project_columns(last, columns).unionAll(project_columns(partial, columns))


def snapshot_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], version: int,
                  type_column: str = "change_type",
                  version_column: str = "commit_version") -> DataFrame:
    """A change feed that turns state ``old`` into state ``new``.

    Both inputs are sets of rows with the same columns. Rows present in both
    give nothing. A key with exactly one row on each side whose rows differ
    gives an update before-image (old values) and after-image (new values);
    otherwise rows only in ``old`` are deletes and rows only in ``new`` are
    inserts. Keys and values compare with null equal to null.
    """
    columns = old.columns
    tagged = (old.select(*columns, F.lit(1).alias("_in_old"), F.lit(0).alias("_in_new"))
              .unionByName(new.select(*columns, F.lit(0).alias("_in_old"), F.lit(1).alias("_in_new"))))
    tagged = with_key(tagged, keys)
    per_row = (tagged.groupBy(*columns, KEY)
               .agg(F.max("_in_old").alias("_in_old"), F.max("_in_new").alias("_in_new")))
    per_key = per_row.groupBy(KEY).agg(F.sum("_in_old").alias("_n_old"),
                                       F.sum("_in_new").alias("_n_new"))
    changed = per_row.where(F.col("_in_old") != F.col("_in_new")).join(per_key, [KEY], "inner")
    single = (F.col("_n_old") == 1) & (F.col("_n_new") == 1)
    kind = (F.when(single & (F.col("_in_old") == 1), F.lit(UPDATE_PREIMAGE))
            .when(single, F.lit(UPDATE_POSTIMAGE))
            .when(F.col("_in_old") == 1, F.lit(DELETE))
            .otherwise(F.lit(INSERT)))
    return changed.select(*columns, kind.alias(type_column),
                          F.lit(version).cast("bigint").alias(version_column))


def state_history(feed: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every past and present state of each key with the period in which it held.

    Each version that changes a key (null parts equal) ends the key's earlier
    state. Its inserts and after-images are the new state, one row per distinct
    combination of ``columns``; a delete leaves none. ``from_version`` is that
    version, ``to_version`` the key's next one, null while the state holds.
    ``valid_from`` and ``valid_to`` are the times of these commits.

    The window runs over the distinct versions of a key, not over its rows.
    """
    rows = drop_preimages(feed).select(*columns, *[k for k in keys if k not in columns],
                                       CHANGE_TYPE, COMMIT_VERSION)
    rows = with_key(rows, keys)
    following = F.lead(COMMIT_VERSION).over(Window.partitionBy(KEY).orderBy(COMMIT_VERSION))
    periods = rows.select(KEY, COMMIT_VERSION).distinct().withColumn("to_version", following)
    states = rows.where(F.col(CHANGE_TYPE) != DELETE).select(*columns, KEY, COMMIT_VERSION).distinct()
    times = feed.groupBy(COMMIT_VERSION).agg(F.max(COMMIT_TIMESTAMP).alias("_time"))
    starts = times.select(COMMIT_VERSION, F.col("_time").alias("valid_from"))
    ends = times.select(F.col(COMMIT_VERSION).alias("to_version"), F.col("_time").alias("valid_to"))
    return (states.join(periods, [KEY, COMMIT_VERSION]).join(starts, COMMIT_VERSION)
            .join(ends, "to_version", "left")
            .select(*columns, F.col(COMMIT_VERSION).alias("from_version"), "to_version", "valid_from", "valid_to"))


def history_as_of(history: DataFrame, version: int) -> DataFrame:
    """The states of a ``state_history`` that held after commit ``version``."""
    holds = F.col("to_version").isNull() | (F.col("to_version") > version)
    return (history.where((F.col("from_version") <= version) & holds)
            .drop("from_version", "to_version", "valid_from", "valid_to"))


def amendments(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Which column changed in which commit, from which value to which, as text.

    The before-image and the after-image of a key (null parts equal) in one
    version are compared column by column; identical rows count once. A key and
    version with other images than one pair gives a single row without column
    and values, so that no update goes unnoticed.
    """
    values = [c for c in feed.columns if c not in keys and c not in META_COLUMNS]
    old, new = F.col(CHANGE_TYPE) == UPDATE_PREIMAGE, F.col(CHANGE_TYPE) == UPDATE_POSTIMAGE
    images = with_key(feed.where(old | new).dropDuplicates(), keys)
    row = F.struct(*values)
    groups = images.groupBy(KEY, COMMIT_VERSION).agg(
        F.count_if(old).alias("_n_old"), F.count_if(new).alias("_n_new"),
        F.first(F.when(old, row), ignorenulls=True).alias("_old"),
        F.first(F.when(new, row), ignorenulls=True).alias("_new"),
        F.max(COMMIT_TIMESTAMP).alias("committed_at"))
    compared = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"),
                 F.col(f"_new.{c}").cast("string").alias("new_value"),
                 F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")).alias("same")) for c in values])
    unpaired = F.array(F.struct(*[F.lit(None).cast("string").alias(c)
                                  for c in ("column_name", "old_value", "new_value")], F.lit(False).alias("same")))
    paired = (F.col("_n_old") == 1) & (F.col("_n_new") == 1)
    changes = F.when(paired, F.filter(compared, lambda c: ~c["same"])).otherwise(unpaired)
    return groups.select(f"{KEY}.*", COMMIT_VERSION, "committed_at", F.inline(changes)).drop("same")


def table_drift(stored: DataFrame, true: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Business keys whose rows differ between a stored table and its true state.

    Both are compared as bags in one pass over their union, dealt by key once:
    equal rows are counted on either side, so neither table is joined as a whole.
    Returns the keys (null parts equal) with stored_rows, true_rows and drift:
    ``missing`` or ``deleted`` if one side has no rows, ``repeated`` if both
    hold the same rows in other numbers, else ``stale``.
    """
    key, others = key_struct(keys).alias(KEY), [c for c in true.columns if c not in keys]
    sides = stored.select(key, *others, F.lit(1).alias("_stored"), F.lit(0).alias("_true")).unionByName(
        true.select(key, *others, F.lit(0).alias("_stored"), F.lit(1).alias("_true")))
    rows = sides.repartition(KEY).groupBy(KEY, *others).agg(
        F.sum("_stored").alias("_stored"), F.sum("_true").alias("_true"))
    counts = rows.groupBy(KEY).agg(
        F.sum("_stored").alias("stored_rows"), F.sum("_true").alias("true_rows"),
        F.bool_or(F.col("_stored") != F.col("_true")).alias("_differs"),
        F.bool_and((F.col("_stored") > 0) & (F.col("_true") > 0)).alias("_same_rows"))
    drift = (F.when(F.col("stored_rows") == 0, "missing").when(F.col("true_rows") == 0, "deleted")
             .when(F.col("_same_rows"), "repeated").otherwise("stale"))
    return counts.where("_differs").select(f"{KEY}.*", "stored_rows", "true_rows", drift.alias("drift"))
