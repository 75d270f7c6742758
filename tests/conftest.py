"""Shared fixtures: one local Spark session, the test-data folder, and a
comparison of a DataFrame with a DuckDB statement over the stored tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from kvtally.session import build_session, shared_dir

TABLES = ["big_numbers", "num_arrays", "num_writes", "num_tables", "dump_lines"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="kvtally-tests")
    session.sparkContext.setLogLevel("ERROR")
    shared_dir(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="kvtally-scratch-")


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        return (1, v.isoformat())
    if isinstance(v, int) and not isinstance(v, bool):
        return (1, f"{v:+025d}")
    return (1, str(v))


def as_multiset(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same_as_sql(df, sql: str, folder: str) -> None:
    got = df.collect()
    rel = duck(folder).sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert as_multiset(got) == as_multiset(rel.fetchall())
