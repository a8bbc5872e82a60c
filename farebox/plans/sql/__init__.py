"""SQL statements of what the queries return, for checking them with DuckDB.

Each ``<name>.sql`` states one query's result over the tables registered as
views under their own names (``fare_lines``, ``trip_fares``,
``total_lines``).  Shared parsing steps live in their own files and are
inlined where a statement writes ``{fare_line_fields}``,
``{total_line_fields}`` or ``{counted_trips}``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = ("fare_line_fields", "total_line_fields", "counted_trips")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """The complete SQL statement ``<name>.sql`` with shared parts inlined."""
    text = _read(name)
    for part in _SHARED:
        text = text.replace("{" + part + "}", _read(part))
    return text


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _SHARED)
