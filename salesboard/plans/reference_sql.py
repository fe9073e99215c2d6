"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/NAME.sql`` file states in DuckDB's dialect what job ``NAME``
returns over the source tables registered as views (``staff``,
``payments``, ``rates``), with the job's default parameters.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
