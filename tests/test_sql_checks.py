"""Every report or job that states its result in SQL is compared with that SQL (DuckDB) on the stored tables."""

import glob
import os

import duckdb
import pytest

from gridstock.plans import feed, feed_runs, history, landing, loads, mapping, models, reports, restatement, streams
from tests.helpers import rows_of

MODULES = [reports, models, landing, loads, mapping, feed, feed_runs, history, restatement, streams]
CASES = [
    (module, name[: -len("_SQL")].lower(), getattr(module, name))
    for module in MODULES
    for name in dir(module)
    if name.endswith("_SQL") and isinstance(getattr(module, name), str)
]


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf01, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf01, duck, module, name, sql):
    got = getattr(module, name)(spark, sf01).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert rows_of(got) == rows_of(want)
