"""Row-set comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

from matchlake.plans import sqlfiles
from matchlake.schemas import INPUT_TABLES


def duck(root: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif isinstance(y, float) and isinstance(x, (int, float)) and not isinstance(x, bool):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def diff(spark_df, con, name: str, limit: int = 5):
    """Returns (ok, message) comparing a Spark result with the named statement."""
    cols = spark_df.columns
    got = normalise([tuple(r) for r in spark_df.collect()])
    res = con.execute(sqlfiles.statement(name))
    dcols = [d[0] for d in res.description]
    want = normalise(res.fetchall())
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark {cols} duckdb {dcols}"
    if len(got) == len(want) and all(close(a, b) for a, b in zip(got, want)):
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    only_g = [r for r in got if r not in ws][:limit]
    only_w = [r for r in want if r not in gs][:limit]
    return False, f"spark {len(got)} rows, duckdb {len(want)}; only spark {only_g}; only duckdb {only_w}"
