"""Shared fixtures: a local session, the test tables and a DuckDB reference runner."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import pytest

from tidemark.session import build_session

LOG_TABLES = ("click_log", "order_log", "log_partitions", "offset_commits", "checked_click_log")


def tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(tables_root(), "sf0.01")


def normalise(value):
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return round(value.timestamp() * 1000)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in records)


def run_duckdb(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LOG_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, sql: str, tables_dir: str) -> None:
    got = rows_of(df.collect())
    want = rows_of(run_duckdb(tables_dir, sql))
    assert got == want, f"only in Spark: {list((got - want).elements())[:3]}; only in SQL: {list((want - got).elements())[:3]}"


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(tables_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path
