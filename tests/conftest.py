"""Shared fixtures: one local Spark session, DuckDB views over the same
tables, and a comparison of result sets that ignores row order."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row

from recoflow.session import build_session, ensure_checkpoint_dir

TABLES = ["history", "service", "service_vector", "client_vector", "markov", "points", "requests"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="recoflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            items = zip(value["key"], value["value"])
        else:
            items = value.items()
        return ("<map>",) + tuple(sorted(((_norm(k), _norm(v)) for k, v in items), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple(repr(round(v, 6)) if isinstance(v, float) else repr(v) for v in row)


def assert_same_rows(actual_rows, expected_rows, tol: float = 1e-9) -> None:
    actual = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert _close(a, e, tol), f"row {a} != expected {e}"


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str, tol: float = 1e-9) -> None:
    columns = df.columns
    expected = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    assert_same_rows(df.collect(), expected, tol)
