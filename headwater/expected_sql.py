"""Plain-SQL statements of what some jobs return, used to check the Spark plans.

Each ``<job>.sql`` file lies beside the module that implements the job. The SQL is written for
DuckDB over the stored tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every statement shipped with the package, by job name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def sql_text(name: str) -> str:
    """The SQL statement of job ``name``."""
    return sql_files()[name].read_text()
