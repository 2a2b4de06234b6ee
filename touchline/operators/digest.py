"""One pass over the events: the per-match player digest.

Every season job needs a handful of facts per (match, player): first name and
team seen, substitution and dismissal clocks, half-end clocks and thirteen
metric counts. They are all computed in a single scan with one hash
aggregation whose buffers are fixed-width numbers, so Spark combines them
map-side before the only event-grain shuffle. The grouping keys keep each
spelling, team and position apart; there are only a few such groups per
match and player, so everything downstream runs on a table orders of magnitude
smaller than the events.

Substitution events also describe the player coming on. Such an event is
emitted a second time, keyed by the replacement id with ``own`` false, so
sub-on clocks come out of the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import clock_ms, order_key_known_half, order_key_unknown_half
from touchline.functions.geometry import DEFAULT_PROGRESSION_YARDS, is_progressive_sql
from touchline.functions.sqltext import sql_list

# Cards that end a player's match; a plain yellow never does.
DISMISSAL_CARDS = ("Red Card", "Second Yellow")
# Duel outcomes that count as a tackle won.
TACKLE_WON_OUTCOMES = ("Won", "Success In Play", "Success Out")

COUNTING_TOTALS = (
    "np_goals", "shots", "assists", "key_passes", "passes_attempted", "passes_completed",
    "tackles_won", "interceptions", "blocks",
)
PROGRESSION_TOTALS = ("progressive_passes", "progressive_carries", "successful_dribbles")
# Non-penalty xG is summed in fixed point (1e-12 xG) so the total is the same
# whatever order partial sums are combined in.
XG_SCALE = 1e12

GROUP_KEYS = ("match_id", "subject_id", "own", "player", "team", "team_id", "position")

NON_PENALTY = "NOT (shot_type <=> 'Penalty')"
COMPLETED_PASS = "(type = 'Pass' AND pass_outcome IS NULL)"


def metric_rules(threshold: float = DEFAULT_PROGRESSION_YARDS) -> dict[str, str]:
    """Counting and progression rules as SQL predicates; each metric counts
    the rows where its rule is true.

    Texts compare exactly; null flags count as false; a null shot type counts
    as non-penalty; assists do not check the event type.
    """
    return {
        "np_goals": f"type = 'Shot' AND shot_outcome = 'Goal' AND {NON_PENALTY}",
        "shots": "type = 'Shot'",
        "assists": "pass_goal_assist <=> true",
        "key_passes": "pass_shot_assist <=> true OR pass_goal_assist <=> true",
        "passes_attempted": "type = 'Pass'",
        "passes_completed": COMPLETED_PASS,
        "tackles_won": f"type = 'Duel' AND duel_type = 'Tackle' AND duel_outcome IN ({sql_list(TACKLE_WON_OUTCOMES)})",
        "interceptions": "type = 'Interception'",
        "blocks": "type = 'Block'",
        "progressive_passes": f"{COMPLETED_PASS} AND {is_progressive_sql('location', 'pass_end_location', threshold)}",
        "progressive_carries": f"type = 'Carry' AND {is_progressive_sql('location', 'carry_end_location', threshold)}",
        "successful_dribbles": "type = 'Dribble' AND dribble_outcome = 'Complete'",
    }


NPXG = f"CASE WHEN type = 'Shot' AND {NON_PENALTY} AND NOT isnan(shot_statsbomb_xg) THEN shot_statsbomb_xg ELSE 0D END"
# Values that fixed point can't hold are summed apart, as doubles.
NPXG_UNITS = f"CAST(CASE WHEN abs({NPXG}) < 1000D THEN round({NPXG} * {XG_SCALE!r}D) ELSE 0 END AS BIGINT)"
NPXG_LARGE = f"CASE WHEN abs({NPXG}) >= 1000D THEN {NPXG} ELSE 0D END"
DISMISSAL = (
    f"(foul_committed_card IN ({sql_list(DISMISSAL_CARDS)}) OR bad_behaviour_card IN ({sql_list(DISMISSAL_CARDS)}))"
)
# Each event counts once for its own player (slot 1); a substitution counts a
# second time for the player coming on (slot 2). The slot arrays are
# constants, so the duplication allocates nothing per row.
SLOTS = "CASE WHEN type = 'Substitution' AND substitution_replacement_id IS NOT NULL THEN array(1, 2) ELSE array(1) END"
SUBJECT_COLUMNS = {
    "subject_id": "CASE WHEN slot = 1 THEN player_id ELSE substitution_replacement_id END",
    "own": "slot = 1",
    "player": "CASE WHEN slot = 1 THEN player END",
    "team": "CASE WHEN slot = 1 THEN team END",
    "team_id": "CASE WHEN slot = 1 THEN team_id END",
    "position": "CASE WHEN slot = 1 THEN position END",
}


def event_digest(events: DataFrame, threshold: float = DEFAULT_PROGRESSION_YARDS) -> DataFrame:
    """Aggregate events to (match, subject, own, player, team, team_id, position).

    Columns: the keys; ``n_rows``; ``key_known`` and ``key_unknown`` (packed
    event-order keys of the group's first row); ``sub_p1``/``sub_later``
    (earliest substitution clock in period 1 and after it); ``card_p1``/
    ``card_later`` (earliest dismissal clock); ``half_end_1``/``half_end_2``
    (latest Half End clock per half); one count per metric rule; ``xg_units`` and
    ``xg_large``.
    Clocks are period-relative milliseconds.
    """
    rules = metric_rules(threshold)
    timed = events.select(
        "match_id", "period", "index", "type",
        clock_ms("timestamp").alias("clock_ms"),
        F.expr(DISMISSAL).alias("dismissal"),
        *[F.expr(rule).alias(f"is_{name}") for name, rule in rules.items()],
        F.expr(NPXG_UNITS).alias("xg_units"),
        F.expr(NPXG_LARGE).alias("xg_large"),
        "player_id", "substitution_replacement_id", "player", "team", "team_id", "position",
        F.explode(F.expr(SLOTS)).alias("slot"),
    )
    rows = timed.select(
        "match_id", "period", "type", "clock_ms", "dismissal", "xg_units", "xg_large",
        *[f"is_{name}" for name in rules],
        order_key_known_half().alias("order_known"),
        order_key_unknown_half().alias("order_unknown"),
        *[F.expr(sql).alias(name) for name, sql in SUBJECT_COLUMNS.items()],
    )
    aggregates = [
        "count(1) AS n_rows",
        "min(order_known) AS key_known",
        "min(order_unknown) AS key_unknown",
        "min(CASE WHEN type = 'Substitution' AND period = 1 THEN clock_ms END) AS sub_p1",
        "min(CASE WHEN type = 'Substitution' AND period != 1 THEN clock_ms END) AS sub_later",
        "min(CASE WHEN dismissal AND period = 1 THEN clock_ms END) AS card_p1",
        "min(CASE WHEN dismissal AND period != 1 THEN clock_ms END) AS card_later",
        "max(CASE WHEN type = 'Half End' AND period = 1 THEN clock_ms END) AS half_end_1",
        "max(CASE WHEN type = 'Half End' AND period = 2 THEN clock_ms END) AS half_end_2",
        *[f"count_if(is_{name}) AS {name}" for name in rules],
        "sum(xg_units) AS xg_units",
        "sum(xg_large) AS xg_large",
    ]
    return rows.groupBy(*GROUP_KEYS).agg(*[F.expr(a) for a in aggregates])
