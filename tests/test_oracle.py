"""Every report with a SQL statement of its result agrees with DuckDB."""

import pytest

from compare import data_dir, diff, duck, duck_bag, spark_bag
from dealersync.plans import jobs, sql

NAMES = sorted(sql.ORACLE_SQL)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, folder, name):
    got = spark_bag(getattr(jobs, name)(spark, folder))
    want = duck_bag(duck(folder), sql.ORACLE_SQL[name])
    assert got == want, diff(got, want)
