"""Shared fixtures: one local Spark session, the test tables and DuckDB
views over the same Parquet files."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from skyledger.session import get_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="skyledger-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = get_session(
        "local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(folder, f)}'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), "" if x is None else str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def same_rows(df, con, sql):
    cur = con.execute(sql)
    expected = sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=_key)
    cols = [d[0] for d in cur.description]
    got = rows_of(df)
    assert df.columns == cols
    assert got == expected
