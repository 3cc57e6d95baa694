"""The session fixture of the other tests, and the tables of texts for SQL."""

from __future__ import annotations

import os

import duckdb

from tests.conftest import spark

__all__ = ["spark"]


def text_tables(location: str) -> duckdb.DuckDBPyConnection:
    """A connection in which the tables of texts under ``location`` are views."""
    con = duckdb.connect()
    for name in ("documents", "conversations", "embeddings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(location, name)}.parquet')")
    return con
