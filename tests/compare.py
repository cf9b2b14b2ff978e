"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["key_log", "game_sessions", "berry_spawns", "array_submissions", "matrix_submissions",
          "number_entries", "calc_requests", "calc_ops"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def compare(spark_df, con, sql: str) -> tuple[int, list]:
    """Return (row count, first differences) between the Spark result and the SQL."""
    cols = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], cols)
    rel = con.sql(sql)
    want_cols = rel.columns
    want = rows_of([dict(zip(want_cols, r)) for r in rel.fetchall()], cols)
    if got == want:
        return len(got), []
    gs, ws = set(got), set(want)
    return len(got), [("spark_only", x) for x in list(gs - ws)[:3]] + [("sql_only", x) for x in list(ws - gs)[:3]] + (
        [("counts", len(got), len(want))] if len(got) != len(want) else [])
