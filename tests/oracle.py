"""Helpers that run reference SQL in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("films", "ratings", "film_lines", "rating_lines")


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        return (1, value)
    return (2, str(value))


def normalized(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def same_rows(left, right, ordered: bool = False) -> bool:
    left = [tuple(r) for r in left]
    right = [tuple(r) for r in right]
    if not ordered:
        left, right = normalized(left), normalized(right)
    return len(left) == len(right) and all(
        len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b)) for a, b in zip(left, right)
    )
