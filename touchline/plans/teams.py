"""Team jobs: standings, expected-goals trends, season profiles, and the threat
that players add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import on_pitch, passing, possessions, teams, threat
from touchline.operators import playing_time as PT
from touchline.operators.digest import event_digest
from touchline.sources.events import read_events
from touchline.storage import new_run_dir, read_table, shared_dir


def league_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The league table of every competition and season after each match week."""
    return teams.league_standings(read_table(spark, tables_dir, "fixtures"))


def team_xg_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's expected goals by match, with rolling means against results."""
    return teams.team_xg_trend(read_events(spark, tables_dir), read_table(spark, tables_dir, "fixtures"))


def expected_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every league table beside the one that the shots deserved."""
    return teams.expected_league_table(read_events(spark, tables_dir), read_table(spark, tables_dir, "fixtures"))


def team_season_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season metrics of every team, made and conceded, ranked in its competition."""
    return teams.team_season_profiles(event_digest(read_events(spark, tables_dir)), read_table(spark, tables_dir, "fixtures"))


def player_threat_added(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """What players add by moving the ball to better zones. The value of each
    zone is written to ``output``, or to a new folder without one."""
    shared_dir(spark)
    folder = output or new_run_dir(spark, "threat")
    events = read_events(spark, tables_dir)
    actions = threat.zone_actions(events).checkpoint()
    threat.zone_values(actions).write.parquet(f"{folder}/zone_values")
    minutes = PT.season_minutes(PT.match_players(event_digest(events)))
    return threat.player_threat_added(actions, spark.read.parquet(f"{folder}/zone_values"), minutes)


def possession_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match cut into possession chains, with how each began and ended."""
    return possessions.possession_chains(read_events(spark, tables_dir))


def player_xg_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected goals of the possessions that each player takes part in."""
    return possessions.player_xg_chain(read_events(spark, tables_dir), read_table(spark, tables_dir, "fixtures"))


def team_passing_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The players through whom each team's passing runs."""
    return passing.team_passing_hubs(read_events(spark, tables_dir), read_table(spark, tables_dir, "fixtures"))


def on_pitch_xg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each team makes and concedes while each player is on the pitch."""
    events = read_events(spark, tables_dir)
    appearances = PT.appearances(PT.match_players(event_digest(events)))
    return on_pitch.on_pitch_xg(events, appearances, read_table(spark, tables_dir, "fixtures"))
