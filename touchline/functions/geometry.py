"""Pitch geometry on a 120 x 80 pitch attacking towards x = 120."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GOAL_X = 120.0
GOAL_Y = 40.0
# Actions starting behind this x line never count as progressive.
MIN_START_X = 40.0
DEFAULT_PROGRESSION_YARDS = 10.0


def _finite(v: str) -> str:
    return f"({v} IS NOT NULL AND NOT isnan({v}) AND abs({v}) != double('infinity'))"


def _distance(x: str, y: str) -> str:
    return f"sqrt(({GOAL_X}D - {x}) * ({GOAL_X}D - {x}) + ({GOAL_Y}D - {y}) * ({GOAL_Y}D - {y}))"


def is_progressive_sql(start: str, end: str, threshold: float = DEFAULT_PROGRESSION_YARDS) -> str:
    sx, sy, ex, ey = f"get({start}, 0)", f"get({start}, 1)", f"get({end}, 0)", f"get({end}, 1)"
    usable = " AND ".join(_finite(v) for v in (sx, sy, ex, ey))
    gain = f"({_distance(sx, sy)} - {_distance(ex, ey)})"
    return (
        f"CASE WHEN {usable} THEN ({sx} >= {MIN_START_X}D AND {gain} >= {float(threshold)!r}D) "
        f"ELSE false END"
    )


def is_progressive(start: str, end: str, threshold: float = DEFAULT_PROGRESSION_YARDS) -> Column:
    """True when the ball starts at x >= 40 and ends at least ``threshold``
    yards closer to goal (120, 40). Short, null or non-finite coordinates give
    false, never null; a third coordinate is ignored. ``start`` and ``end``
    name array<double> columns."""
    return F.expr(is_progressive_sql(start, end, threshold))
