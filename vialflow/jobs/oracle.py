"""Reference SQL for the jobs that have an exact answer.

Each ``<job>.sql`` file beside the job modules states, in plain DuckDB SQL
over the landing tables (registered as views under their own names), what
the job must return. The tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Job name to its reference SQL."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
