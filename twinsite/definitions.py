"""Loader for the reference SQL definitions stored alongside the queries.

Each ``.sql`` file defines one result in DuckDB's dialect, written for simplicity rather than
scale. The tests compare the output of the Spark jobs against them.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql_definitions(folder: Path = _PACKAGE) -> dict[str, str]:
    """Recursively load the SQL definitions in a folder, keyed by result name (the file stem)."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(folder.rglob("*.sql"))
    }
