"""Comparing stored transaction tables with the true state of their sources, and repairing them.

A nightly upsert reads only the newest commit, so a missed run, a delete or a
key with null parts lets a stored table drift away from its source. The audit
folds the whole change feed into the true state, lists every business key that
differs and replaces the rows of just these keys.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import KEY, with_key
from ..operators.changes import apply_changes, table_drift
from ..operators.merge import delete_matching
from ..schema import TRANSACTION_TABLES, TableSpec
from ..session import run_dir
from ..sources.keyed import KeyedTable
from ..sources.tables import Layout, Warehouse

#: How the report names each table and its document number.
REPORTED = {"invoice_feed": ("invoices", "inv_num"), "order_feed": ("orders", "order_num")}

_WANTED = "_wanted"


def _written(rows: DataFrame, label: str) -> DataFrame:
    path = run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repair(final: Warehouse, table: TableSpec, true: DataFrame, drifted: DataFrame) -> None:
    """Give the keys in ``drifted`` their true rows, in one visible step.

    Other keys keep their rows, and partitions without a drifted key their
    files. A key without true rows is carried by a row that marks its removal.
    """
    keys = drifted.select(*table.keys)
    wanted = (with_key(true, table.keys).join(with_key(keys, table.keys).select(KEY), KEY, "left_semi")
              .drop(KEY).withColumn(_WANTED, F.lit(True)))
    gone = drifted.where(F.col("true_rows") == 0).select(*table.keys, F.lit(False).alias(_WANTED))
    batch = _written(wanted.unionByName(gone, allowMissingColumns=True), "audit-repair")

    def replace_rows(current: DataFrame, new: DataFrame) -> DataFrame:
        kept = delete_matching(current, new, table.keys, null_safe=True)
        return kept.unionByName(new.where(_WANTED).drop(_WANTED))

    KeyedTable(final, table.name, table.keys).rewrite(batch, replace_rows)


def audit_final_tables(source, layout: Layout, tables: Iterable[TableSpec] = TRANSACTION_TABLES) -> DataFrame:
    """One row per business key whose stored rows differ from the source; all are repaired.

    ``dealersync.operators.changes.table_drift`` defines the kinds of drift. The
    report is written before any table changes. A table without drift is not
    touched. If a repair fails, that table keeps its old rows.
    """
    final, reports = layout.final(), []
    found = {}
    for table in tables:
        true = _written(apply_changes(source.table(table.name), table.keys, table.columns), "audit-true")
        drift = _written(table_drift(final.read(table.name), true, table.keys), "audit-drift")
        found[table] = true, drift
        name, number = REPORTED[table.name]
        kind = F.col("inv_type") if "inv_type" in table.keys else F.lit(None).cast("string")
        reports.append(drift.select(
            F.lit(name).alias("table_name"), "parent_group", "dealer_map_cd", "loc_cd", "comp_fa",
            F.col(number).alias("doc_num"), kind.alias("inv_type"), "stored_rows", "true_rows", "drift"))
    for table, (true, drift) in found.items():
        if not drift.isEmpty():
            repair(final, table, true, drift)
    return reduce(DataFrame.unionAll, reports)
