"""The sync pipeline: lake -> raw folders -> staging tables -> final tables.

Steps, in order:

* ``extract_changes``   newest commit of each change feed -> raw folder
* ``extract_snapshots`` each master table in full -> raw folder
* ``extract_catalog``   each catalog table (optionally projected) -> raw folder
* ``load_staging``      truncate and bulk-load staging tables from raw
* ``promote_masters``   full refresh of the final master tables from staging
* ``promote_transactions`` delete-then-insert upsert of the final
  transaction tables on their business keys
* ``load_direct``       truncate and load final catalog tables from raw

Every step handles its tables one by one, isolates failures per table and
returns ``Status`` rows. Tables are replaced atomically (see
``sources.tables``), so a failed load keeps the previous rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from ..operators.changes import latest_commit_batch, project_columns
from ..operators.merge import upsert
from ..schema import CATALOG_TABLES, MASTER_TABLES, TRANSACTION_TABLES, TableSpec
from ..sources.keyed import KeyedTable
from ..sources.sinks import bulk_load, parquet_overwrite
from ..sources.tables import Layout, Warehouse
from .status import Status, run_isolated, skipped


def _active(specs: Iterable[TableSpec]) -> list[TableSpec]:
    return [s for s in specs if s.active]


def extract_changes(source, layout: Layout,
                    specs: Iterable[TableSpec] = TRANSACTION_TABLES) -> list[Status]:
    """Write the newest commit of each change feed to its raw folder.

    Only the greatest version is read (earlier unextracted commits are not;
    see ``extract.catch_up`` for that). Before-images and null change types
    are dropped, deletes stay, and the batch is projected to the loaded
    columns. An empty feed replaces the folder with an empty batch.
    """
    statuses = []
    for table in _active(specs):
        def work(table=table) -> int:
            batch = latest_commit_batch(source.table(table.name), table.columns)
            return parquet_overwrite(batch, layout.raw_path(table.name))
        statuses.append(run_isolated(table.name, work))
    return statuses


def extract_snapshots(source, layout: Layout,
                      specs: Iterable[TableSpec] = MASTER_TABLES) -> list[Status]:
    """Copy each master table in full to its raw folder (every column, repeats kept)."""
    statuses = []
    for table in _active(specs):
        def work(table=table) -> int:
            return parquet_overwrite(source.table(table.name), layout.raw_path(table.name))
        statuses.append(run_isolated(table.name, work))
    return statuses


def extract_catalog(source, layout: Layout,
                    specs: Iterable[TableSpec] = CATALOG_TABLES) -> list[Status]:
    """Copy each catalog table to raw, cut to its loaded columns where it has a list."""
    statuses = []
    for table in _active(specs):
        def work(table=table) -> int:
            rows = project_columns(source.table(table.name), table.columns)
            return parquet_overwrite(rows, layout.raw_path(table.name))
        statuses.append(run_isolated(table.name, work))
    return statuses


def load_staging(layout: Layout, specs: Iterable[TableSpec]) -> list[Status]:
    """Truncate each staging table and bulk-load it from its raw folder (by position)."""
    spark = layout.spark
    staging = layout.staging()
    statuses = []
    for table in _active(specs):
        def work(table=table) -> int:
            return bulk_load(spark, layout.raw_path(table.name), staging, table.name)
        statuses.append(run_isolated(table.name, work))
    return statuses


def load_direct(layout: Layout, specs: Iterable[TableSpec] = CATALOG_TABLES) -> list[Status]:
    """Truncate each final table and load it straight from its raw folder."""
    spark = layout.spark
    final = layout.final()
    statuses = []
    for table in _active(specs):
        def work(table=table) -> int:
            return bulk_load(spark, layout.raw_path(table.name), final, table.name)
        statuses.append(run_isolated(table.name, work))
    return statuses


def promote_masters(layout: Layout, specs: Iterable[TableSpec] = MASTER_TABLES) -> list[Status]:
    """Full refresh: each final master table becomes its staging rows.

    An empty staging table empties the final table (its schema is kept).
    """
    staging, final = layout.staging(), layout.final()
    statuses = []
    for table in _active(specs):
        def work(table=table) -> int:
            return final.truncate_and_load(table.name, staging.read(table.name))
        statuses.append(run_isolated(table.name, work))
    return statuses


def promote_transactions(layout: Layout, specs: Iterable[TableSpec] = TRANSACTION_TABLES,
                         null_safe: bool = False, by_name: bool = False) -> list[Status]:
    """Upsert each final transaction table from staging on its business key.

    Every final row whose key equals a staged row's key goes and the whole
    staged batch is inserted. Only the partitions that hold these keys are
    written anew (see ``sources.keyed``), and all of them change in one step.
    """
    staging, final = layout.staging(), layout.final()
    statuses = []
    for table in _active(specs):
        def work(table=table) -> int:
            return _upsert_parts(final, table, staging.read(table.name), null_safe, by_name)
        statuses.append(run_isolated(table.name, work))
    return statuses


def upsert_table(layout: Layout, table: TableSpec, batch: DataFrame,
                 null_safe: bool = False, by_name: bool = False) -> int:
    """Stage ``batch`` as it comes, then upsert it into the final table.

    The final table must exist (or is created empty with the batch's schema).
    Returns the final row count.
    """
    staging, final = layout.staging(), layout.final()
    staging.replace(table.name, batch)
    return _upsert_parts(final, table, staging.read(table.name), null_safe, by_name)


def _upsert_parts(final: Warehouse, table: TableSpec, batch: DataFrame, null_safe: bool, by_name: bool) -> int:
    return KeyedTable(final, table.name, table.keys).rewrite(
        batch, lambda current, new: upsert(current, new, table.keys, null_safe, by_name))


def depends_on(done: list[Status], specs: Iterable[TableSpec]) -> tuple[list[TableSpec], list[Status]]:
    """Split specs into those whose earlier step succeeded and skip rows for the rest."""
    ok = {s.table_name for s in done if s.ok}
    ready, skips = [], []
    for table in specs:
        if table.name in ok:
            ready.append(table)
        else:
            skips.append(skipped(table.name, "an earlier step failed for this table"))
    return ready, skips
