"""Whole jobs: each reads a lake root, runs one plan and returns its result.

Reference SQL for a job, where its result can be stated in SQL, lives beside
the job's module as ``sql/<name>.sql`` and is read with :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over tables named as in the lake."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
