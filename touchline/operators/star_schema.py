"""Dimensions and facts from which any metric can be grouped by competition,
season, team, player or match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import ms_to_minutes
from touchline.operators.digest import XG_SCALE
from touchline.operators.metrics import RATE_SOURCES
from touchline.sources.fixtures import latest_listings

SHOT_COLUMNS = ["match_id", "team_id", "player_id", "index", "period", "minute", "shot_type", "shot_outcome", "shot_body_part", "shot_statsbomb_xg"]


def player_match_fact(match_players: DataFrame, fixtures: DataFrame) -> DataFrame:
    """One row for each appearance with team, opponent, minutes and the thirteen
    totals. Competition, season and opponent are null for an unlisted match."""
    listed = latest_listings(fixtures).select("match_id", "competition_id", "season_id", "home_team_id", "away_team_id")
    opponent = F.expr("CASE team_id WHEN home_team_id THEN nullif(away_team_id, team_id) WHEN away_team_id THEN home_team_id END")
    totals = [(F.col("xg_units") / F.lit(XG_SCALE) + F.col("xg_large") if m == "npxg" else F.col(m)).alias(m) for m in RATE_SOURCES]
    return match_players.where("has_own_row").join(listed, "match_id", "left").select(
        "match_id", "player_id", "competition_id", "season_id", "team_id", opponent.alias("opponent_id"),
        ms_to_minutes(F.col("minutes_ms")).alias("minutes"), *totals,
    )


def shot_fact(events: DataFrame) -> DataFrame:
    """One row for each shot, copies once."""
    return events.where("type = 'Shot'").groupBy("id").agg(F.min(F.struct(*SHOT_COLUMNS)).alias("shot")).select("id", "shot.*")


def named(ids: DataFrame, key: str) -> DataFrame:
    """One row for each ``key`` of (key, name, latest): its latest name, if any has one."""
    name = F.max(F.when(F.col("name").isNotNull(), F.struct("latest", "name")))
    return ids.where(F.col(key).isNotNull()).groupBy(key).agg(name.alias("named")).select(key, "named.name")


def dimensions(match_players: DataFrame, shots: DataFrame, fixtures: DataFrame) -> dict[str, DataFrame]:
    """Competitions, seasons, teams, players and matches with every id that the
    facts or the match list use. Names come from the latest listing, those of
    players and unlisted teams from their latest match."""
    by_listing, by_match = F.unix_micros(F.col("last_updated").cast("timestamp")), F.col("match_id") - F.lit(2**62)

    def listed(key: str, name: str) -> DataFrame:
        return fixtures.select(F.col(key), F.col(name).alias("name"), by_listing.alias("latest"))

    def unnamed(key: str) -> DataFrame:
        return shots.select(key, F.lit(None).cast("string").alias("name"), F.lit(None).cast("long").alias("latest"))

    sides = [listed(f"{side}_team_id", f"{side}_team_name").withColumnRenamed(f"{side}_team_id", "team_id") for side in ("home", "away")]
    seen = match_players.where("has_own_row")
    teams = sides[0].union(sides[1]).union(seen.select("team_id", F.col("team").alias("name"), by_match.alias("latest"))).union(unnamed("team_id"))
    players = seen.select("player_id", F.col("player").alias("name"), by_match.alias("latest")).union(unnamed("player_id"))
    matches = seen.select("match_id").union(shots.select("match_id")).union(fixtures.select("match_id")).where("match_id IS NOT NULL").distinct()
    details = latest_listings(fixtures).select(
        "match_id", "match_date", "competition_id", "season_id", "home_team_id", "away_team_id", "home_score", "away_score", "match_status"
    )
    return {
        "competitions": named(listed("competition_id", "competition_name"), "competition_id"),
        "seasons": named(listed("season_id", "season_name"), "season_id"),
        "teams": named(teams, "team_id"),
        "players": named(players, "player_id"),
        "matches": matches.join(details, "match_id", "left"),
    }
