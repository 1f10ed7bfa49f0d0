"""Final tables of which a load rewrites only the parts that its keys fall in.

Rows are dealt into partitions by a hash of their business key, so a batch of a
few hundred keys touches a few hundred partitions at most, whatever the size of
the table. Partitions have a bounded number of rows: when the table has grown,
some of them are split in two, and all others stay as they are.

A load writes the partitions it changed to a new folder. It then lists them,
together with the old folders of all others, in a new catalog table and points
the view that users read at that table. This last step alone makes the load
visible, all of it at once. Before it, a failure leaves the old rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import key_struct
from .tables import Warehouse, columns_ddl, observed_write

PART = "_part"
ROWS_PER_PART = 1_000_000
_LISTED_AT_ONCE = 500


def part_of(keys: Sequence[str], parts: int) -> Column:
    """The partition of a key, nulls being equal.

    With one partition more, only the keys of a single partition move, and only
    to the new one.
    """
    doubled = 1 << (parts - 1).bit_length()
    place = F.pmod(F.xxhash64(key_struct(keys)), F.lit(doubled)).cast("int")
    return F.when(place < parts, place).otherwise(place - doubled // 2)


def split_from(part: int) -> int:
    """The partition whose keys a new partition takes over in part."""
    return part - (1 << part.bit_length() - 1) if part else 0


class KeyedTable:
    """A table of ``warehouse`` that is partitioned by its business key."""

    def __init__(self, warehouse: Warehouse, name: str, keys: Sequence[str],
                 rows_per_part: int = ROWS_PER_PART):
        self.warehouse, self.name, self.keys = warehouse, name, keys
        self.rows_per_part = rows_per_part
        self._replaced: list[str] = []

    def _properties(self) -> dict[str, str]:
        if not self.warehouse.is_view(self.name):
            return {}
        rows = self.warehouse.spark.sql(f"SHOW TBLPROPERTIES {self.warehouse.name(self.name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def _folders(self, rows: DataFrame) -> dict[int, str]:
        """Where the files of each partition lie."""
        folders = {path.rsplit("/", 1)[0] for path in rows.inputFiles()}
        return {int(folder.rsplit("=", 1)[1]): folder for folder in folders}

    def rewrite(self, batch: DataFrame, change: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Applies ``batch`` to the partitions of its keys; returns the table's row count.

        ``change(current, batch)`` gets the present rows of these partitions and
        returns their new rows. It must leave rows of other keys alone.
        ``batch`` is read several times. A missing table is created, one that
        was loaded in one piece is dealt into partitions as a whole.
        """
        spark, warehouse = self.warehouse.spark, self.warehouse
        known = self._properties()
        parts, rows = int(known.get("keyed.parts", 0)), int(known.get("keyed.rows", 0))
        old_folders: dict[int, str] = {}
        if parts:
            stored = warehouse.read(known["keyed.table"])
            # Equal keys only hash alike if their types are those of the table.
            typed = batch.select(*[F.col(k).cast(f.dataType).alias(k)
                                   for k, f in zip(self.keys, stored.select(*self.keys).schema, strict=True)])
            touched = {r[0] for r in typed.select(part_of(self.keys, parts)).distinct().collect()}
        else:
            current = warehouse.read(self.name) if warehouse.exists(self.name) else batch.where(F.lit(False))
            rows = current.count()
            touched = set()
        grown = max(parts, -(-(rows + batch.count()) // self.rows_per_part), 1)
        if parts:
            for new in range(parts, grown):
                while new >= parts:
                    new = split_from(new)
                touched.add(new)
            current = stored.where(F.col(PART).isin(touched)).drop(PART)
            old_folders = {part: at for part, at in self._folders(stored).items() if part not in touched}
            rows -= current.count()

        changed = change(current, batch).withColumn(PART, part_of(self.keys, grown)).hint("rebalance", PART)
        folder = warehouse.new_folder(self.name)
        rows = (rows if parts else 0) + observed_write(changed, folder, partition_by=PART)
        written = self._folders(spark.read.schema(changed.schema).parquet(folder))
        self._publish(changed, folder, old_folders | written,
                      {"keyed.parts": grown, "keyed.rows": rows})
        return rows

    def _publish(self, like: DataFrame, folder: str, folders: dict[int, str], known: dict[str, int]) -> None:
        spark, warehouse = self.warehouse.spark, self.warehouse
        table = f"{self.name}__{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {warehouse.name(table)} ({columns_ddl(like)}) USING parquet "
                  f"PARTITIONED BY (`{PART}`) LOCATION '{folder}'")
        for some in batched(sorted(folders.items()), _LISTED_AT_ONCE):
            listed = " ".join(f"PARTITION (`{PART}` = {part}) LOCATION '{at}'" for part, at in some)
            spark.sql(f"ALTER TABLE {warehouse.name(table)} ADD {listed}")
        warehouse.show_through_view(self.name, table, [c for c in like.columns if c != PART],
                                    {"keyed.table": table, **known})
        # Readers may still use the last version. Only catalog entries go, files stay.
        self._replaced.append(table)
        if len(self._replaced) > 2:
            spark.sql(f"DROP TABLE {warehouse.name(self._replaced.pop(0))}")
