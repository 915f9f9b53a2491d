"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` file reads the stored tables as views named after them
and returns the rows the query of the same name must return. The test
suite runs them with DuckDB and compares the Spark results row for row.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of one query."""
    return (_HERE / f"{name}.sql").read_text()
