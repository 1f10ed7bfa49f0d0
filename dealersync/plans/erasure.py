"""Erasing customers who asked for it from every stored invoice table.

The sale itself stays, so that reports keep their figures. What leads to the
customer goes: the party code, the vehicle's numbers and the free text.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import DELETE, CHANGE_TYPE, TRANSACTION_TABLES
from ..sources.keyed import KeyedTable
from ..sources.tables import Layout, Warehouse, observed_write

#: Columns that name a customer, and those that lead to one.
PARTY_COLUMNS = ("order_party_cd", "inv_party_cd")
PERSONAL_COLUMNS = ("vin", "engine_num", "chassis_num", "remarks")

_FORMER_VERSION = re.compile(r"__(whole_)?[0-9a-f]{8,12}$")
_KEYS = {table.name: table.keys for table in TRANSACTION_TABLES}


def deleted_customers(feed: DataFrame) -> DataFrame:
    """Codes (column ``code``) of the customers whose invoices the source has deleted."""
    return feed.where(F.col(CHANGE_TYPE) == DELETE).select(F.col("order_party_cd").alias("code")).dropna().distinct()


def _marked(rows: DataFrame, codes: DataFrame) -> tuple[DataFrame, dict[str, F.Column]]:
    """``rows`` with a mark for each party column, true where it holds one of the codes."""
    marks = {}
    for party in PARTY_COLUMNS:
        if party in rows.columns:
            listed = codes.select(F.col("code").alias(party)).dropna().distinct().withColumn(f"_is_{party}", F.lit(True))
            rows = rows.join(listed, party, "left")
            marks[party] = F.col(f"_is_{party}").isNotNull()
    return rows, marks


def without_customers(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """``rows`` with nulls for what leads to the customers in ``codes`` (column ``code``, exact text).

    A row is concerned if one of its party columns holds a code. The other
    party of such a sale keeps its code. No row is added or lost.
    """
    marked, marks = _marked(rows, codes)
    concerned = F.greatest(*marks.values(), F.lit(False))
    blank = marks | {c: concerned for c in PERSONAL_COLUMNS}
    return marked.select(*[F.when(~blank[c], F.col(c)).alias(c) if c in blank else F.col(c) for c in rows.columns])


def _concerned(rows: DataFrame, codes: DataFrame) -> DataFrame:
    marked, marks = _marked(rows, codes)
    return marked.where(F.greatest(*marks.values(), F.lit(False))).select(*rows.columns)


def _folders(rows: DataFrame) -> set[str]:
    return {path.rsplit("/", 1)[0] for path in rows.inputFiles()}


def _erase_table(warehouse: Warehouse, name: str, codes: DataFrame) -> set[str]:
    rows = warehouse.read(name)
    concerned = _concerned(rows, codes)
    if concerned.isEmpty():
        return set()
    before = _folders(rows)
    if name in _KEYS and warehouse.is_view(name):
        KeyedTable(warehouse, name, _KEYS[name]).rewrite(
            concerned, lambda current, _: without_customers(current, codes))
    else:
        warehouse.replace(name, without_customers(rows, codes))
    return before - _folders(warehouse.read(name))


def _erase_folder(layout: Layout, path: str, codes: DataFrame) -> set[str]:
    """Puts a folder with the erased rows in the place of ``path``, whose files are set aside."""
    spark = layout.spark
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path
    place = jvm_path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return set()
    rows = spark.read.parquet(path)
    if _concerned(rows, codes).isEmpty():
        return set()
    parent, name = path.rstrip("/").rsplit("/", 1)
    tag = uuid.uuid4().hex[:12]
    new, former = f"{parent}/.{name}-erased-{tag}", f"{parent}/.{name}-former-{tag}"
    observed_write(without_customers(rows, codes), new)
    if not files.rename(place, jvm_path(former)):
        raise RuntimeError(f"{path} could not be set aside")
    if not files.rename(jvm_path(new), place):
        files.rename(jvm_path(former), place)
        raise RuntimeError(f"{path} could not be replaced")
    return {former}


def erase_customers(layout: Layout, codes: DataFrame) -> list[str]:
    """Erases the customers in ``codes`` from the raw, staging and final layers.

    Every table and stored view with a party column is covered, whatever its
    name, and so is the raw invoice folder. Each changes in one step; a failure
    stops the run and leaves it and those after it as they were, and a new run
    does the rest. Tables without these customers are not touched, so a second
    run changes nothing. ``codes`` must not be read from one of these tables.

    Former versions of a table leave the catalog. Returned are the folders that
    still hold their files, for the retention policy to delete.
    """
    # Once counted, the list has a known size. If it is short, Spark sends it to the rows, not the rows to it.
    listed = codes.select("code").dropna().distinct().persist()
    try:
        listed.count()
        return sorted(_erase_layers(layout, listed))
    finally:
        listed.unpersist()


def _erase_layers(layout: Layout, codes: DataFrame) -> set[str]:
    former: set[str] = set()
    for warehouse in (layout.staging(), layout.final()):
        names = {t.name for t in layout.spark.catalog.listTables(warehouse.database) if not t.isTemporary}
        for name in sorted(n for n in names if not _FORMER_VERSION.search(n)):
            if set(PARTY_COLUMNS) & set(warehouse.read(name).columns):
                former |= _erase_table(warehouse, name, codes)
        former |= _drop_former_versions(warehouse)
    return former | _erase_folder(layout, layout.raw_path("invoice_feed"), codes)


def _drop_former_versions(warehouse: Warehouse) -> set[str]:
    """Drops the catalog entries of table versions with party columns that no view shows any more."""
    spark = warehouse.spark
    names = {t.name for t in spark.catalog.listTables(warehouse.database) if not t.isTemporary}
    versions = {n for n in names if _FORMER_VERSION.search(n)}
    shown, in_use, folders = set(), set(), set()
    for name in names - versions:
        if warehouse.is_view(name):
            known = {r["key"]: r["value"] for r in
                     spark.sql(f"SHOW TBLPROPERTIES {warehouse.name(name)}").collect()}
            shown.add(known.get("shown"))
            in_use |= _folders(warehouse.read(name))
    for version in versions - shown:
        rows = warehouse.read(version)
        if set(PARTY_COLUMNS) & set(rows.columns):
            folders |= _folders(rows) - in_use
            spark.sql(f"DROP TABLE {warehouse.name(version)}")
    return folders
