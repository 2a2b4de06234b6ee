"""Threat: what a pitch zone is worth, and what players add by moving the ball.

A zone's value is the chance that play from there ends in a goal: either the
next action scores, or it moves the ball to a zone from which a goal follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ZONES_X, ZONES_Y = 16, 12
ZONES = ZONES_X * ZONES_Y
PITCH_X, PITCH_Y = 120, 80


def _zone_sql(point: str) -> str:
    """The zone of a point, the nearest one for points off the pitch; null
    unless x and y are finite."""

    def place(at: int, zones: int, length: int) -> str:
        return f"CAST(greatest(0, least({zones - 1}, floor(get({point}, {at}) * {zones} / {length}))) AS INT)"

    finite = " AND ".join(f"abs(get({point}, {at})) < double('infinity')" for at in (0, 1))
    return f"CASE WHEN {finite} THEN {place(0, ZONES_X, PITCH_X)} * {ZONES_Y} + {place(1, ZONES_Y, PITCH_Y)} END"


def zone_actions(events: DataFrame) -> DataFrame:
    """player_id, start and end zone, goal and how many such actions there are.

    Actions are carries, passes and shots other than penalties. Carries and
    completed passes move the ball and have an end; without a usable point they
    are left out.
    """
    moves = "(type = 'Carry' OR type = 'Pass' AND pass_outcome IS NULL)"
    end = "CASE WHEN type = 'Carry' THEN carry_end_location ELSE pass_end_location END"
    actions = events.where("type IN ('Carry', 'Pass') OR type = 'Shot' AND NOT (shot_type <=> 'Penalty')").selectExpr(
        "player_id", "location", f"{moves} AS moves", f"{end} AS end_location", "type = 'Shot' AND shot_outcome <=> 'Goal' AS goal"
    )
    zoned = actions.selectExpr("player_id", f"{_zone_sql('location')} AS start", f"CASE WHEN moves THEN {_zone_sql('end_location')} END AS end", "moves", "goal")
    usable = zoned.where("start IS NOT NULL AND (end IS NOT NULL OR NOT moves)")
    return usable.groupBy("player_id", "start", "end", "goal").agg(F.count("*").alias("n"))


def solve_zone_values(moves: np.ndarray, goals: np.ndarray, actions: np.ndarray) -> np.ndarray:
    """The smallest non-negative values v with v = (goals + moves @ v) / actions.

    Zones from which no chain of moves leads to a goal are worth 0; for the
    others the equations have one solution.
    """
    scoring = goals > 0
    while (wider := scoring | (moves[:, scoring] > 0).any(axis=1)).sum() > scoring.sum():
        scoring = wider
    values = np.zeros(len(goals))
    at = np.flatnonzero(scoring)
    if len(at):
        chances = moves[np.ix_(at, at)] / actions[at, None]
        values[at] = np.linalg.solve(np.eye(len(at)) - chances, goals[at] / actions[at])
    return values


def zone_values(actions: DataFrame) -> DataFrame:
    """zone and value of all zones, from ``zone_actions``."""
    # At most one row for each pair of zones, whatever the number of events.
    rows = actions.groupBy("start", "end", "goal").agg(F.sum("n").alias("n")).collect()
    moves, goals, total = np.zeros((ZONES, ZONES)), np.zeros(ZONES), np.zeros(ZONES)
    for start, end, goal, n in rows:
        total[start] += n
        if end is not None:
            moves[start, end] += n
        elif goal:
            goals[start] += n
    values = solve_zone_values(moves, goals, total)
    return actions.sparkSession.createDataFrame(list(enumerate(values.tolist())), "zone int, value double")


def player_threat_added(actions: DataFrame, values: DataFrame, minutes: DataFrame) -> DataFrame:
    """moves, threat_added and threat_added_per90 of every player in
    ``minutes`` (player_id, minutes): the gain in zone value over the player's
    moves. The rate is null without minutes."""
    start = F.broadcast(values.selectExpr("zone AS start", "value AS start_value"))
    end = F.broadcast(values.selectExpr("zone AS end", "value AS end_value"))
    added = actions.where("end IS NOT NULL").join(start, "start").join(end, "end").groupBy("player_id").agg(
        F.sum("n").alias("moves"), F.sum(F.col("n") * (F.col("end_value") - F.col("start_value"))).alias("threat_added")
    )
    rows = minutes.join(added, "player_id", "left").fillna(0, ["moves", "threat_added"])
    return rows.selectExpr("player_id", "moves", "threat_added", "CASE WHEN minutes > 0 THEN threat_added * 90 / minutes END AS threat_added_per90")
