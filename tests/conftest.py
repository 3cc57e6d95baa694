"""Shared fixtures: one local Spark session and a comparison against SQL run in DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from hourbook.session import build_session

DOMAIN_TABLES = [
    "staff", "rates", "firm_clients", "client_files", "engagements", "activities",
    "time_entries", "mileage", "expenses", "sheet_rows", "registry_docs", "submissions",
]


def data_dir(scale: str) -> str:
    """Folder of the test tables for one scale (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hourbook-test-")
    session = build_session(
        master="local[*]",
        app_name="hourbook-tests",
        shuffle_partitions=8,
        extra_conf={
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="hourbook-case-")


def duckdb_frame(location: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in DOMAIN_TABLES:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        value = pd.Timestamp(value).to_pydatetime().replace(tzinfo=None)
        if value.time() == datetime.time(0):
            return value.date().isoformat()
        return value.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in sorted(value.items()))
    if isinstance(value, (list, tuple)) or (hasattr(value, "tolist") and getattr(value, "ndim", 0) > 0):
        return tuple(_norm(v) for v in list(value))
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            return value
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple(
        (v is None, type(v).__name__, repr(v) if isinstance(v, tuple) else (v if v is not None else 0))
        for v in row
    )


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Order-insensitive comparison of a Spark result with an expected frame."""
    columns = list(spark_df.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    got = sorted(rows_of(spark_df.toPandas(), columns), key=_key)
    want = sorted(rows_of(expected, columns), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"


def assert_matches_sql(spark_df, location: str, sql: str, rel: float = 1e-9) -> None:
    assert_same_rows(spark_df, duckdb_frame(location, sql), rel)
