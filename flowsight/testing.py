"""Helpers for checking Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd

TABLES = ("flow_train", "flow_test", "attack_types", "feature_catalog")


def duckdb_views(data_dir: str, tables: Iterable[str] = TABLES):
    """A DuckDB connection with each parquet table of ``data_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if getattr(v, "ndim", 0) == 0 and hasattr(v, "item"):
        v = v.item()
        return None if isinstance(v, float) and math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.6g}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare_frames(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    """Differences between two results compared as multisets of rows (empty when equal)."""
    problems = []
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in ref_pdf.columns]
    if missing:
        return [f"columns missing in reference: {missing}"]
    a = [tuple(_norm(v) for v in r) for r in spark_pdf[cols].itertuples(index=False)]
    b = [tuple(_norm(v) for v in r) for r in ref_pdf[cols].itertuples(index=False)]
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    a.sort(key=_sort_key)
    b.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        bad = [cols[j] for j in range(len(cols)) if not _close(x[j], y[j], rel, abs_)]
        if bad:
            problems.append(f"row {i}: {bad} spark={x} ref={y}")
            if len(problems) >= 5:
                break
    return problems
