"""The match list (fixtures). A match can be listed more than once; the listing
with the latest ``last_updated`` wins (copies with equal stamps are identical)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AVAILABLE = "available"


def latest_listings(fixtures: DataFrame) -> DataFrame:
    """One row per match_id: its latest listing, all columns kept.

    ``max_by`` over a struct keeps this a single aggregation on match_id.
    """
    cols = [c for c in fixtures.columns if c != "match_id"]
    latest = fixtures.groupBy("match_id").agg(
        F.max_by(F.struct(*cols), F.col("last_updated")).alias("listing")
    )
    return latest.select("match_id", "listing.*")


def match_competitions(fixtures: DataFrame) -> DataFrame:
    """match_id -> competition_id, season_id by the latest listing."""
    return latest_listings(fixtures.select("match_id", "competition_id", "season_id", "last_updated")).drop("last_updated")


def load_match_list(fixtures: DataFrame, competition_id: int, season_id: int) -> DataFrame:
    """Matches of one competition and season, one row per match, any status.

    Listings are filtered before picking the latest so the scan pushes the
    competition and season predicates down to Parquet.
    """
    scoped = fixtures.where((F.col("competition_id") == competition_id) & (F.col("season_id") == season_id))
    return latest_listings(scoped).select(
        "match_id", "match_date", "home_team_id", "away_team_id", "home_score", "away_score",
        "match_status", "last_updated",
    )


def available_matches(fixtures: DataFrame, competition_id: int, season_id: int) -> DataFrame:
    """Distinct match_id listed under the ids with status available in any listing."""
    return (
        fixtures.where(
            (F.col("competition_id") == competition_id)
            & (F.col("season_id") == season_id)
            & (F.col("match_status") == AVAILABLE)
        )
        .select("match_id")
        .distinct()
    )
