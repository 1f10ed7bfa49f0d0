"""Staging and final tables: catalog tables whose contents are replaced atomically.

Each table is an external Parquet table in the session catalog. A load never
overwrites the files a reader (or the load itself) is reading: the new rows
are written to a fresh folder, and only after the write succeeded is the
table pointed at it (``ALTER TABLE ... SET LOCATION``). Readers therefore see
the old or the new contents, never a half-written table, and a failed load
leaves the old rows in place. Old folders are left for the caller's retention
policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import full_refresh
from ..session import run_dir


def observed_write(df: DataFrame, path: str, mode: str = "overwrite",
                   fmt: str = "parquet", partition_by: str | None = None) -> int:
    """Write ``df`` and return its row count, computed during the same pass."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    counted.write.mode(mode).format(fmt).save(path, partitionBy=partition_by)
    return int(obs.get.get("rows", 0) or 0)


def columns_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


@dataclass
class Warehouse:
    """A catalog database whose tables live under ``root``."""

    spark: SparkSession
    root: str
    database: str

    def __post_init__(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_db'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def is_view(self, table: str) -> bool:
        return self.exists(table) and self.spark.catalog.getTable(
            f"{self.database}.{table}").tableType == "VIEW"

    def new_folder(self, table: str) -> str:
        return f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}"

    def replace(self, table: str, rows: DataFrame) -> int:
        """Make ``rows`` the table's contents in one visible step; returns the row count."""
        folder = self.new_folder(table)
        count = observed_write(rows, folder)
        if self.is_view(table):
            version = f"{table}__{uuid.uuid4().hex[:12]}"
            self.spark.sql(f"CREATE TABLE {self.name(version)} ({columns_ddl(rows)}) "
                           f"USING parquet LOCATION '{folder}'")
            self.show_through_view(table, version, rows.columns, {})
        elif self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{folder}'")
            self.spark.catalog.refreshTable(f"{self.database}.{table}")
        else:
            self.spark.sql(f"CREATE TABLE {self.name(table)} ({columns_ddl(rows)}) "
                           f"USING parquet LOCATION '{folder}'")
        return count

    def show_through_view(self, name: str, table: str, columns: Sequence[str],
                          properties: dict[str, object]) -> None:
        """Make ``name`` a view of the catalog table ``table``, in one visible step.

        If ``name`` is itself a table so far, that table is first renamed and
        gets its name back should the view fail.
        """
        listed = ", ".join(f"`{c}`" for c in columns)
        noted = ", ".join(f"'{k}' = '{v}'" for k, v in {"shown": table, **properties}.items())
        view = (f"CREATE OR REPLACE VIEW {self.name(name)} TBLPROPERTIES ({noted}) "
                f"AS SELECT {listed} FROM {self.name(table)}")
        if not self.exists(name) or self.is_view(name):
            self.spark.sql(view)
            return
        aside = f"{name}__whole_{uuid.uuid4().hex[:8]}"
        self.spark.sql(f"ALTER TABLE {self.name(name)} RENAME TO {self.name(aside)}")
        try:
            self.spark.sql(view)
        except Exception:
            self.spark.sql(f"ALTER TABLE {self.name(aside)} RENAME TO {self.name(name)}")
            raise

    def create_empty(self, table: str, schema_of: DataFrame) -> None:
        """Create the table with the schema of ``schema_of`` and no rows, if it is missing."""
        if not self.exists(table):
            self.replace(table, schema_of.where(F.lit(False)))

    def truncate_and_load(self, table: str, rows: DataFrame, by_name: bool = False) -> int:
        """Truncate, then bulk-load ``rows``; columns bind by position to an existing table.

        The truncate and the load become visible together, so a failure keeps
        the previous rows. A missing table is created with the batch's schema.
        """
        if self.exists(table):
            current = self.read(table)
            if by_name:
                rows = rows.select(*current.columns)
            rows = full_refresh(current, rows)
        return self.replace(table, rows)

    def row_count(self, table: str) -> int:
        return int(self.read(table).count())


@dataclass
class Layout:
    """Where one deployment keeps its raw folders and its staging and final tables."""

    spark: SparkSession
    root: str
    staging_db: str = "staging"
    final_db: str = "final"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "sync") -> "Layout":
        """A new layout in the shared folder, with database names unique to it."""
        root = run_dir(spark, label)
        tag = root.rstrip("/").rsplit("-", 1)[-1]
        return cls(spark, root, f"staging_{tag}", f"final_{tag}")

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def staging(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/staging", self.staging_db)

    def final(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/final", self.final_db)
