"""Every query with reference SQL returns exactly the rows the SQL returns.

Runs on the sf0.01 tables and on the small table copy with nulls, repeated
rows and repeated keys.
"""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from laurel import jobs
from laurel.plans import sql

NAMES = sql.names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, con, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(con, sql.load(name))
    assert got == want, diff(got, want)
