"""Comparison of a Spark result with SQL run by DuckDB that states the same result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["news_articles", "full_articles", "topic_articles", "noisy_posts", "label_map",
          "word_vectors", "score_requests", "dense_samples"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        out.append(repr(_round(n)))
    return tuple(out)


def _round(n):
    kind, v = n
    if kind == "f":
        return ("f", None if v is None or math.isnan(v) else round(v, 6))
    if kind == "l":
        return ("l", tuple(_round(x) for x in v))
    return n


def _close(a, b, tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql: str, tol: float = 1e-9) -> int:
    """Rows equal as multisets (floats within ``tol`` relative); returns count."""
    got = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(r) for r in con.execute(sql).fetchall()]
    cols = spark_df.columns
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)} for {cols}"
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e), f"width {len(g)} != {len(e)}"
        for c, a, b in zip(cols, g, e):
            a = list(a) if hasattr(a, "asDict") else a
            assert _close(a, b, tol), f"column {c}: {a!r} != {b!r}\n got {g}\n exp {e}"
    return len(got)
