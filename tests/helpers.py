"""Small hand-built event tables for unit tests."""

from __future__ import annotations

from touchline.sources.events import EVENT_SCHEMA

# What the jobs need of any event; everything else is null unless a case sets it.
DEFAULTS = {
    "match_id": 1, "period": 1, "timestamp": "00:00:00.000", "type": "Pass", "position": "Left Wing",
    "team_id": 31, "team": "Reds",
}


def events(spark, rows):
    """Rows as dicts over the stored events schema; unset columns take the
    defaults above or null. Index follows row order unless given."""
    names = [f.name for f in EVENT_SCHEMA.fields]
    data = []
    for i, row in enumerate(rows, start=1):
        full = {**DEFAULTS, "index": i, "id": f"e{i}", **row}
        data.append(tuple(full.get(n) for n in names))
    return spark.createDataFrame(data, EVENT_SCHEMA)


def half_ends(match_id=1, first="45:00.000", second="45:00.000"):
    return [
        {"match_id": match_id, "type": "Half End", "period": 1, "timestamp": f"00:{first}", "position": None},
        {"match_id": match_id, "type": "Half End", "period": 2, "timestamp": f"00:{second}", "position": None},
    ]
