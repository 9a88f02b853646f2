"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "collections", "agents", "points", "point_changes", "search_log", "graph_nodes", "graph_edges",
    "hyperedges", "triples", "readings", "bars", "fills", "events", "embeddings", "documents",
)


def duck(sql: str, base: str) -> pd.DataFrame:
    """Run ``sql`` with every landed table of ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows(pdf: pd.DataFrame, cols: list[str], digits: int) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x, digits) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, digits: int = 6) -> None:
    """Equal as bags of rows, floats rounded to ``digits`` places, columns by name."""
    cols = list(spark_pdf.columns)
    assert sorted(cols) == sorted(sql_pdf.columns), (cols, list(sql_pdf.columns))
    a, b = rows(spark_pdf, cols, digits), rows(sql_pdf, cols, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
