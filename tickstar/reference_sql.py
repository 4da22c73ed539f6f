"""SQL statements that state what a report returns, for cross-checking.

Each ``<name>.sql`` file next to the operator module that implements the
report ``name`` is plain SQL over the input tables (``ticks``,
``commodity_dim``, ``raw_lines``, ``manifest_snapshots``, ``archives``) as
views.  Tests run them on DuckDB and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
