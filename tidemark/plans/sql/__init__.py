"""Reference SQL, one file per query, stating in plain SQL what the query returns.

The files use standard SQL over views named like the snapshot tables and run
on an embedded engine such as DuckDB; the tests compare each query with its
file.  They are a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    """Queries that have a reference SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
