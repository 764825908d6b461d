"""DuckDB statements that state independently what some queries return.

Each ``<query>.sql`` file sits beside the operator module it checks and reads the
tables as views named after them. The tests compare a query with its statement.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_DIRS = ["operators", "sources", "plans"]


def available() -> dict[str, Path]:
    found = {}
    for d in _DIRS:
        for p in sorted((_ROOT / d).glob("*.sql")):
            found[p.stem] = p
    return found


def sql_text(name: str) -> str:
    return available()[name].read_text()
