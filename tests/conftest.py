import datetime as dt
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from rostersync.session import build_session

TABLES = ["roster_users", "directory_users", "roster_admins", "directory_admins",
          "group_members", "org_units", "directory_reports"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="rostersync-tests", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="rostersync-test-")


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    return v


def bag(df):
    """Rows of a DataFrame as a multiset of normalised tuples."""
    return Counter(tuple(norm(v) for v in r) for r in df.collect())


def duck_bag(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
