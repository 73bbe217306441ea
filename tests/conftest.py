"""Shared fixtures: one local Spark session, DuckDB views over the test tables, comparisons.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders (and ``odd``, a
small copy with nulls, repeated rows and repeated keys) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("flights", "carriers", "airports", "requests", "training_csv")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flightops-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


_views: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of one scale registered as views."""
    if scale not in _views:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(
                f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale_dir(scale)}/{t}.parquet')"
            )
        _views[scale] = con
    return _views[scale]


def canon(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def as_multiset(records) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in records), key=repr)


def assert_same_rows(df, sql: str, scale: str) -> None:
    """The DataFrame's rows equal the statement's rows as a multiset, floats to 9 places."""
    got = as_multiset(df.collect())
    want = as_multiset(duck(scale).execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [r for r in got if r not in want][:5]
    assert got == want, f"rows differ, for example {diff}"
