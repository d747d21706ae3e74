"""Reference SQL (DuckDB dialect) stating what the relational jobs return.

Each ``sql/<name>.sql`` file holds one query over the views ``flow_train``, ``flow_test``,
``attack_types`` and ``feature_catalog``; ``clean_flows`` and ``attack_severity_dim`` are
shared definitions that ``with_shared`` places in front of a query as CTEs.  The test
suite runs them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = ("clean_flows", "attack_severity_dim")


def read_sql(name: str, folder: Path = SQL_DIR) -> str:
    return (folder / f"{name}.sql").read_text()


def with_shared(body: str, extra: dict[str, str] | None = None) -> str:
    """Prefix ``body`` with the shared CTEs, then any ``extra`` (name -> SQL) CTEs."""
    parts = [(n, read_sql(n)) for n in SHARED] + list((extra or {}).items())
    ctes = ",\n".join(f"{n} AS (\n{sql}\n)" for n, sql in parts)
    code = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--")).lstrip()
    if code[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{code[5:]}"
    return f"WITH {ctes}\n{code}"


def reference_queries(folder: Path = SQL_DIR) -> dict[str, str]:
    """name -> complete SQL for every query file in ``folder``."""
    out = {}
    for p in sorted(folder.glob("*.sql")):
        if p.stem in SHARED and folder == SQL_DIR:
            continue
        out[p.stem] = with_shared(p.read_text())
    return out
