"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in DuckDB dialect over the tables
registered as views under their own names, what the query of that name
returns.  Tests run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_reference_sql() -> dict[str, str]:
    if not os.path.isdir(SQL_DIR):
        return {}
    return {f[:-4]: reference_sql(f[:-4]) for f in sorted(os.listdir(SQL_DIR)) if f.endswith(".sql")}
