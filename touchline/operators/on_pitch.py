"""Expected goals for and against a team while each player is on the pitch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sqltext import sql_list
from touchline.operators.digest import DISMISSAL_CARDS
from touchline.operators.teams import COMPETITION, SHOOT_OUT_PERIOD, match_xg
from touchline.sources.fixtures import match_competitions

LAST_INDEX = 2**31 - 1


def playing_spans(events: DataFrame) -> DataFrame:
    """match_id, player_id and the event indexes between which a player who came
    on, went off or was sent off is on the pitch; others have no row."""
    cards = sql_list(DISMISSAL_CARDS)
    leaves = f"type = 'Substitution' OR foul_committed_card IN ({cards}) OR bad_behaviour_card IN ({cards})"
    changes = events.selectExpr(
        "match_id", "index",
        f"inline(array(struct(player_id, CASE WHEN {leaves} THEN index END AS left_at, CAST(NULL AS INT) AS came_at), "
        "struct(CASE WHEN type = 'Substitution' THEN substitution_replacement_id END AS player_id, CAST(NULL AS INT) AS left_at, index AS came_at)))",
    )
    known = changes.where("player_id IS NOT NULL AND (left_at IS NOT NULL OR came_at IS NOT NULL)")
    return known.groupBy("match_id", "player_id").agg(F.min("came_at").alias("came_at"), F.min("left_at").alias("left_at"))


def on_pitch_xg(events: DataFrame, appearances: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each player's share of their team's expected goals, made and conceded, by
    competition, season and team.

    ``appearances`` has match_id, player_id and team_id. Shots meet the players
    of their own match only, and count where their index lies inside the
    player's time on the pitch.
    """
    competitions = match_competitions(fixtures)
    spans = appearances.select("match_id", "player_id", "team_id").join(playing_spans(events), ["match_id", "player_id"], "left").fillna(
        {"came_at": -1, "left_at": LAST_INDEX}
    )
    value = F.expr("max(coalesce(nanvl(shot_statsbomb_xg, 0D), 0D))").alias("xg")
    shots = events.where(f"type = 'Shot' AND period <> {SHOOT_OUT_PERIOD}").groupBy("match_id", "id", "index", F.col("team_id").alias("shot_team_id")).agg(value)
    inside = F.expr("shots.match_id = spans.match_id AND shots.index > came_at AND shots.index < left_at")
    seen = spans.alias("spans").join(shots.alias("shots"), inside, "left").groupBy("spans.match_id", "player_id", "team_id").agg(
        F.expr("sum(CASE WHEN shot_team_id = team_id THEN xg ELSE 0D END)").alias("xg_for"),
        F.expr("sum(CASE WHEN shot_team_id <> team_id THEN xg ELSE 0D END)").alias("xg_against"),
    )
    players = seen.join(competitions, "match_id").groupBy(*COMPETITION, "team_id", "player_id").agg(
        F.count("*").alias("matches"), F.sum("xg_for").alias("xg_for"), F.sum("xg_against").alias("xg_against")
    )

    made = match_xg(events)
    conceded = made.select("match_id", F.col("team_id").alias("other_id"), F.col("xg").alias("other_xg"))
    both = made.join(conceded, "match_id").groupBy("match_id", "team_id", "xg").agg(
        F.expr("sum(CASE WHEN other_id <> team_id THEN other_xg ELSE 0D END)").alias("xg_against")
    )
    teams = both.join(competitions, "match_id").groupBy(*COMPETITION, "team_id").agg(
        F.sum("xg").alias("team_xg_for"), F.sum("xg_against").alias("team_xg_against")
    )
    return players.join(teams, [*COMPETITION, "team_id"]).select(
        *COMPETITION, "team_id", "player_id", "matches", "xg_for", "xg_against", "team_xg_for", "team_xg_against"
    )
