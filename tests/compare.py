"""The test table folders, and Spark results compared with DuckDB's as multisets with rounded doubles."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["incident_reports", "incident_queries", "train_feed", "score_feed", "code_book",
          "model_store", "model_commits"]


def tables_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(0, digits - 1 - mag))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, columns: list[str] | None = None) -> Counter:
    out = Counter()
    for r in rows:
        vals = [r[c] for c in columns] if columns is not None else list(r)
        out[tuple(_norm(v) for v in vals)] += 1
    return out
