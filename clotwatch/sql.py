"""Reference SQL of the queries whose result a plain SQL statement can state.

Each statement sits beside the module that implements its query, as
``<query>.sql``, and runs on DuckDB with the source tables registered as
views under their names and the run date 2026-06-15. The test suite compares
every query with its statement.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ("plans", "sources", "streaming")


def reference_sql_files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in sorted((_ROOT / folder).glob("*.sql"))}


def reference_sql(name: str) -> str:
    return reference_sql_files()[name].read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: p.read_text() for name, p in reference_sql_files().items()}
