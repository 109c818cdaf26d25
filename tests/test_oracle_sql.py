"""The queries that plain SQL can state, compared with DuckDB over the same tables."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from riskloom import queries as q
from riskloom.oracle import SQL


def duck_rows(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("which", ["smoke", "odd"])
def test_query_equals_sql(spark, data_root, name, which):
    base = os.path.join(data_root, "sf0.001" if which == "smoke" else "odd")
    if not os.path.isdir(base):
        pytest.skip("folder absent")
    cols, expected = duck_rows(base, SQL[name])
    got = getattr(q, name)(spark, base).select(*cols).collect()
    assert sorted(map(lambda r: tuple(norm(x) for x in r), got), key=repr) == sorted(
        map(lambda r: tuple(norm(x) for x in r), expected), key=repr
    )
