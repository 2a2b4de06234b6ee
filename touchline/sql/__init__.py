"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``<query>.sql`` file computes over views named after the tables and is
used by the tests to check the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, one per ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
