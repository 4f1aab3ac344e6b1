"""Reference DuckDB queries for cross-checking the results of selected jobs.

Each `<job>.sql` file is stored next to its job and reads views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path


def equivalent_sql() -> dict[str, str]:
    """Return the reference SQL queries keyed by job name."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }
