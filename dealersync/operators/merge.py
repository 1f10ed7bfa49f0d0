"""Keyed merges: delete-matching, append, upsert and full refresh as DataFrames.

These return the new table contents; storing them atomically is the job of
``sources.tables``. Join strategy is left to Spark: with adaptive execution a
batch whose shuffled size turns out small is broadcast at run time, and a
large one is sort-merge joined, so no side is broadcast on an unchecked guess.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY, key_struct


def _resolve(df: DataFrame, names: Sequence[str]) -> list[str]:
    present = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in present]
    if missing:
        raise ValueError(f"missing key columns: {missing}")
    return [present[n.lower()] for n in names]


def delete_matching(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                    null_safe: bool = False) -> DataFrame:
    """Target rows whose key equals no batch row's key (an anti-join on N columns).

    By default a null in any key part never matches, as in SQL ``DELETE ...
    USING``; with ``null_safe=True`` null parts match each other. Key names
    are matched ignoring case. The target's column order is kept.
    """
    tkeys = _resolve(target, keys)
    bkeys = _resolve(batch, keys)
    if null_safe:
        left = target.withColumn(KEY, key_struct(tkeys))
        right = batch.select(key_struct(bkeys).alias(KEY))
        kept = left.join(right, [KEY], "left_anti")
    else:
        right = batch.select(*[F.col(b).alias(t) for b, t in zip(bkeys, tkeys)])
        kept = target.join(right, tkeys, "left_anti")
    return kept.select(*target.columns)


def append_rows(target: DataFrame, batch: DataFrame, by_name: bool = False) -> DataFrame:
    """Bag union of target and batch rows (``INSERT INTO t SELECT * FROM s``).

    Columns bind by position unless ``by_name``; either way the result has the
    target's names and types, and a batch with a different width is refused.
    """
    if by_name:
        cols = _resolve(batch, target.columns)
        batch = batch.select(*cols)
    if len(batch.columns) != len(target.columns):
        raise ValueError(
            f"batch has {len(batch.columns)} columns, target has {len(target.columns)}")
    types = dict(target.dtypes)
    aligned = batch.select(*[F.col(b).cast(types[t]).alias(t)
                             for b, t in zip(batch.columns, target.columns)])
    return target.unionAll(aligned)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           null_safe: bool = False, by_name: bool = False) -> DataFrame:
    """Delete every target row whose key is in the batch, then insert the whole batch.

    m target rows and n > 0 batch rows of a key leave the n batch rows;
    duplicate batch rows all stay. Unlike ``MERGE`` nothing is rejected.
    """
    if by_name:
        batch = batch.select(*_resolve(batch, target.columns))
    return append_rows(delete_matching(target, batch, keys, null_safe), batch)


def full_refresh(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace all rows with the batch, bound by position to the target's columns."""
    return append_rows(target.where(F.lit(False)), batch)
