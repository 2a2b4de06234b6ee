"""Season jobs over the stored events table: clock, minutes, metrics and the
player-season table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import metrics as M
from touchline.operators import playing_time as PT
from touchline.operators import star_schema
from touchline.operators.digest import event_digest
from touchline.sources.events import read_events
from touchline.sources.fixtures import match_competitions
from touchline.storage import new_run_dir, read_table, replace_table, shared_dir


def _digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_digest(read_events(spark, tables_dir))


def _match_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.match_players(_digest(spark, tables_dir))


def match_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elapsed match time of every event and its match's end."""
    events = read_events(spark, tables_dir)
    return PT.match_clock(events, PT.half_end_lengths_ms(events))


def period_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First- and second-half lengths per match from the latest Half End clocks."""
    return PT.period_lengths(read_events(spark, tables_dir))


def attach_period_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event row with its match's half lengths."""
    events = read_events(spark, tables_dir)
    return PT.attach_period_lengths(events, PT.half_end_lengths_ms(events))


def appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's appearance per match with the first name and team seen."""
    return PT.appearances(_match_players(spark, tables_dir))


def interval_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest sub-on, sub-off and dismissal per match and player."""
    return PT.interval_bounds(_match_players(spark, tables_dir))


def match_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes played per player per match."""
    return PT.match_minutes(_match_players(spark, tables_dir))


def season_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes per player summed over the season."""
    return PT.season_minutes(_match_players(spark, tables_dir))


def team_minutes_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and team: minutes against 11 x match length less dismissals."""
    return PT.team_minutes_reconciliation(_match_players(spark, tables_dir))


def matches_without_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored matches whose end is unknown because a Half End is missing."""
    return PT.matches_without_end(_digest(spark, tables_dir))


def modal_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's most frequent position."""
    return M.modal_position(_digest(spark, tables_dir))


def counting_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season goals, shots, assists, key passes, passes, tackles, interceptions,
    blocks and non-penalty xG per player."""
    return M.counting_metrics(_match_players(spark, tables_dir))


def progression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season progressive passes, progressive carries and completed dribbles."""
    return M.progression_metrics(_match_players(spark, tables_dir))


def pass_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass completion percentage per player."""
    return M.pass_completion(_match_players(spark, tables_dir))


def player_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-column player-season table (not stored)."""
    return M.player_season_from_digest(_digest(spark, tables_dir))


def per90_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen season totals as rates per 90 minutes."""
    return M.per90_rates(player_season(spark, tables_dir))


def player_season_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player-season rows per competition and season."""
    fixtures = read_table(spark, tables_dir, "fixtures")
    keys = ["competition_id", "season_id"]
    return M.player_season_from_digest(_digest(spark, tables_dir), keys, match_competitions(fixtures))




def progressive_actions(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Completed passes and carries tagged progressive or not."""
    from touchline.functions.geometry import is_progressive_sql

    events = read_events(spark, tables_dir).where("type = 'Carry' OR (type = 'Pass' AND pass_outcome IS NULL)")
    end = F.expr("CASE WHEN type = 'Pass' THEN pass_end_location ELSE carry_end_location END").alias("end_location")
    flagged = events.select("id", "match_id", "type", "player_id", "location", end)
    return flagged.select(
        "id", "match_id", "type", "player_id", F.expr(is_progressive_sql("location", "end_location", threshold)).alias("progressive")
    )


def build_star_schema(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Competitions, seasons, teams, players and matches as dimension tables, shots
    and player matches as fact tables; returns the player-match fact.

    Each table takes the place of an earlier one beneath ``output``; without it
    they go to a new folder.
    """
    shared_dir(spark)
    folder = output or new_run_dir(spark, "star")
    events, fixtures = read_events(spark, tables_dir), read_table(spark, tables_dir, "fixtures")
    # Both the fact and three dimensions read this table of player matches.
    players = PT.match_players(event_digest(events)).checkpoint()
    shots = replace_table(star_schema.shot_fact(events), f"{folder}/shots")
    for name, table in star_schema.dimensions(players, shots, fixtures).items():
        replace_table(table, f"{folder}/{name}")
    return replace_table(star_schema.player_match_fact(players, fixtures), f"{folder}/player_matches")
