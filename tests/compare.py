"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "circuits", "schedule", "session_results", "laps", "weather", "circuit_markers",
    "requests", "pick_updates", "model_scores", "proba_snapshots",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):  # a number or an array
        v = v.tolist()
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-9) -> list[str]:
    """Differences between two results as messages; empty when equal."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    g = got.sort_values(key, na_position="first").reset_index(drop=True)
    w = want.sort_values(key, na_position="first").reset_index(drop=True)
    for i in range(min(len(g), len(w))):
        for c in g.columns:
            a, b = _norm(g.at[i, c]), _norm(w.at[i, c])
            if a is None or b is None:
                if a is not b and not (a is None and b is None):
                    problems.append(f"row {i} {c}: {a!r} vs {b!r} key={[g.at[i, k] for k in key]}")
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9):
                    problems.append(f"row {i} {c}: {a!r} vs {b!r} key={[g.at[i, k] for k in key]}")
            elif a != b:
                problems.append(f"row {i} {c}: {a!r} vs {b!r} key={[g.at[i, k] for k in key]}")
        if len(problems) > 20:
            break
    return problems


def check(spark_df, con, sql: str, key: list[str]) -> list[str]:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    return frames_equal(got, want, key)
