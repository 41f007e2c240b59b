"""DuckDB SQL that states what several jobs return.

Each ``<query>.sql`` file computes the same table as the query of that name
from the landed tables, registered as views under their table names.  The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def job_sql() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
