"""Column expressions shared by the jobs, all built from Spark's own functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Name of the helper column that carries a business key as one struct value.
KEY = "_key"

_SECONDS_PER_DAY = 86_400.0


def key_struct(keys: Sequence[str]) -> Column:
    """A business key as one struct value.

    Grouping, partitioning and equality on a struct treat a null part as equal
    to another null part, which is the "nulls equal" key rule; the struct
    itself is never null, so it joins as an ordinary equi-join key.
    """
    return F.struct(*[F.col(k) for k in keys])


def with_key(df: DataFrame, keys: Sequence[str], name: str = KEY) -> DataFrame:
    return df.withColumn(name, key_struct(keys))


def all_not_null(columns: Sequence[str]) -> Column:
    """True when every named column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def any_null(columns: Sequence[str]) -> Column:
    return ~all_not_null(columns)


def clean_text(col: Column | str) -> Column:
    """Trim surrounding white space and collapse inner runs to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def epoch_seconds(col: Column | str) -> Column:
    """Seconds since the epoch with microsecond precision.

    A wall-clock timestamp (TIMESTAMP_NTZ) is read as UTC wall time, which is
    what the cast does under the session zone the jobs pin to UTC.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c.cast("timestamp")) / F.lit(1_000_000.0)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in seconds divided by 86,400."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(_SECONDS_PER_DAY)


def uniform_hash(columns: Sequence[Column | str], seed: int) -> Column:
    """A deterministic pseudo-random number in [0, 1) from row values and a seed.

    It depends only on the values, so a sample drawn with it is the same for
    any partitioning of the input.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


# Free-text columns of the feeds that are compared by digest, never shuffled.
WIDE_TEXT = ("remarks",)


def with_digest(df: DataFrame, wide: Sequence[str] = WIDE_TEXT, name: str = "_digest") -> DataFrame:
    """Replace wide columns by one SHA-256 digest of their values.

    Grouping or de-duplicating on the result treats rows as identical exactly
    when all their values are (up to SHA-256 collisions), while the shuffle
    carries 32 bytes instead of the text.
    """
    present = [c for c in wide if c in df.columns]
    if not present:
        return df
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in present])), 256)
    return df.withColumn(name, digest).drop(*present)
