"""Testing helpers: compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["pupils_g4", "pupils_g6", "client_config", "run_plan", "model_scores"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple(repr(x) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        out.append(tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x.tzinfo is not None else x for x in r))
    return cols, rows_of(out)


def assert_same(df, con, sql: str) -> None:
    cols_s, rows_s = spark_rows(df)
    cols_d, rows_d = duck_rows(con, sql)
    assert cols_s == cols_d, (cols_s, cols_d)
    assert len(rows_s) == len(rows_d), (len(rows_s), len(rows_d))
    diff = [(a, b) for a, b in zip(rows_s, rows_d) if a != b]
    assert not diff, diff[:5]
