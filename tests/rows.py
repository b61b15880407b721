"""Comparing Spark results with DuckDB results of the same question."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "link_lines", "title_lines", "sentence_events", "friend_lines", "road_lines",
    "car_lines", "sample_lines", "cell_puts", "side_lists",
]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, (list, tuple, dict)) else str(v)) for v in row)


def same_rows(spark_df, expected: list[tuple], rel: float = 0.0) -> None:
    """Assert the DataFrame holds exactly ``expected`` as a multiset of rows."""
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        if rel:
            assert len(g) == len(w)
            for a, b in zip(g, w):
                if isinstance(a, float) and isinstance(b, float):
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=rel), (g, w)
                else:
                    assert a == b, (g, w)
        else:
            assert g == w, (g, w)
