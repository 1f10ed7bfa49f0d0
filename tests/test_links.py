"""Links between columns equal those found by comparing sets of values pair by pair."""

from itertools import permutations

import pytest

from compare import TABLES, data_dir, duck
from dealersync.plans import jobs
from dealersync.plans.links import column_links


def brute_force(values: dict) -> set:
    """``values`` maps (table, column, type) to its set of values."""
    found = set()
    for (a, va), (b, vb) in permutations(values.items(), 2):
        if a[2] == b[2] and va & vb:
            found.add((*a[:2], *b[:2], len(va), len(va & vb), len(va & vb) / len(va)))
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_links_of_all_tables(spark, name):
    con = duck(data_dir(name))
    values = {}
    for table in TABLES:
        for column, kind, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            if kind in ("VARCHAR", "BIGINT") and not column.startswith("_"):
                values[table, column, kind] = {
                    r[0] for r in con.execute(f'SELECT DISTINCT "{column}" FROM {table}').fetchall()} - {None}
    rows = jobs.discover_table_links(spark, data_dir(name)).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == brute_force(values)


def test_text_and_numbers_never_link_and_long_text_does(spark):
    long = "x" * 500
    a = spark.createDataFrame([(1, "1", long), (2, "b ", "c")], "n long, t string, w string")
    b = spark.createDataFrame([("1", 7, long), (None, 7, long), ("b", 1, long + "y")], "t string, n long, w string")
    got = {tuple(r) for r in column_links({"a": a, "b": b}).collect()}
    assert got == {("a", "n", "b", "n", 2, 1, 0.5), ("b", "n", "a", "n", 2, 1, 0.5),
                   ("a", "t", "b", "t", 2, 1, 0.5), ("b", "t", "a", "t", 2, 1, 0.5),
                   ("a", "w", "b", "w", 2, 1, 0.5), ("b", "w", "a", "w", 2, 1, 0.5)}


def test_more_columns_than_bits_of_a_number(spark):
    wide = spark.range(3).selectExpr(*[f"id + {i} AS c{i}" for i in range(130)])
    got = {tuple(r) for r in column_links({"wide": wide}).collect()}
    assert got == brute_force({("wide", f"c{i}", "BIGINT"): {i, i + 1, i + 2} for i in range(130)})
