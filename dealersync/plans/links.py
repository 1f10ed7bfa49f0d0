"""Finding out which columns of the loaded tables refer to each other.

The sources declare no foreign keys. A column refers to another if its values
also occur there, so all values of all columns are grouped once: each distinct
value gets the set of columns that hold it. Only the number of values per such
set is needed after that, which is a small table, however many values there are.
No two columns are ever joined with each other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ..schema import ALL_TABLES

#: Columns whose membership one long integer can note.
_LANE = 63
#: Longer text is compared by its SHA-256 digest, whose 64 digits no shorter text equals.
_LONGEST_KEPT = 40


def column_links(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per ordered pair of different columns of one type that share a value.

    String and bigint columns take part, except those whose name starts with an
    underscore. ``from_values`` is the number of distinct non-null values of the
    from column, ``found`` how many of them the to column has too, and ``share``
    their ratio: 1 means that no reference dangles.
    """
    columns = [(table, field.name, field.dataType) for table, rows in tables.items() for field in rows.schema
               if isinstance(field.dataType, StringType | LongType) and not field.name.startswith("_")]
    lanes = [f"lane{i}" for i in range(-(-len(columns) // _LANE))]
    place = {(table, name): i for i, (table, name, _) in enumerate(columns)}

    def values(table: str, rows: DataFrame) -> DataFrame:
        """Every value of one table with the number of its column, in a single scan."""
        entries = []
        for owner, name, kind in columns:
            if owner == table:
                value, text = F.col(f"`{name}`").cast("string"), isinstance(kind, StringType)
                if text:
                    value = F.when(F.octet_length(value) > _LONGEST_KEPT, F.sha2(value, 256)).otherwise(value)
                entries.append(F.struct(F.lit(text).alias("text"), value.alias("value"),
                                        F.lit(place[table, name]).alias("place")))
        return rows.select(F.inline(F.array(*entries))).where("value IS NOT NULL")

    held = reduce(DataFrame.unionAll, [values(t, rows) for t, rows in tables.items()
                                       if any(owner == t for owner, _, _ in columns)])
    bit = F.expr(f"shiftleft(1L, place % {_LANE})")
    sets = (held.groupBy("text", "value")
            .agg(*[F.bit_or(F.when(F.floor(F.col("place") / _LANE) == i, bit).otherwise(F.lit(0))).alias(lane)
                   for i, lane in enumerate(lanes)])
            .groupBy(*lanes).agg(F.count(F.lit(1)).alias("n")))
    members = F.array_compact(F.array(*[
        F.when(F.getbit(lanes[i // _LANE], F.lit(i % _LANE)) == 1, F.lit(i)) for i in range(len(columns))]))
    pairs = (sets.select("n", members.alias("members"))
             .select("n", "members", F.explode("members").alias("a"))
             .select("n", "a", F.explode("members").alias("b"))
             .groupBy("a", "b").agg(F.sum("n").alias("found")))
    own = F.max(F.when(F.col("a") == F.col("b"), F.col("found"))).over(Window.partitionBy("a"))
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c, _ in columns])
    one, other = F.get(names, "a"), F.get(names, "b")
    return pairs.withColumn("from_values", own).where("a != b").select(
        one["table"].alias("from_table"), one["column"].alias("from_column"),
        other["table"].alias("to_table"), other["column"].alias("to_column"),
        "from_values", "found", (F.col("found") / F.col("from_values")).alias("share"))


def discover_table_links(tables) -> DataFrame:
    """The links between all loaded tables (see ``column_links``)."""
    return column_links({t.name: tables.table(t.name) for t in ALL_TABLES})
