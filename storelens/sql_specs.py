"""Plain-SQL statements of what several jobs return.

Each ``<job>.sql`` file beside an operator module states the job's result as
standard SQL over views named like the shop tables.  They run on an
independent engine (DuckDB) in the test suite and check the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def spec_names() -> list[str]:
    return sorted(_files())


def spec_sql(name: str) -> str:
    return _files()[name].read_text()
