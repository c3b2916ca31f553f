"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

from ledgerline.sources.tables import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Both sides as sorted, normalised row tuples; returns the row count."""
    mine = rows_of(tuple(r) for r in spark_df.collect())
    theirs = rows_of(con.execute(sql).fetchall())
    assert len(mine) == len(theirs), f"{len(mine)} rows against {len(theirs)}"
    diff = [(a, b) for a, b in zip(mine, theirs) if a != b]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
    return len(mine)
