"""Each team's passing network and the players through whom it runs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.teams import COMPETITION
from touchline.sources.fixtures import match_competitions

DAMPING = 0.85
PRECISION = 1e-12
HUBS = "competition_id long, season_id long, team_id long, player_id long, passes_made long, passes_received long, score double"


def network_scores(source: np.ndarray, target: np.ndarray, passes: np.ndarray, players: int, damping: float) -> np.ndarray:
    """The share of a long walk along passes that each player gets, with a jump
    to any player at a chance of 1 - ``damping`` and from those who never pass.

    Each step brings the scores nearer by the damping factor, and the last one is
    smaller than the precision. Memory is in proportion to the links.
    """
    made = np.bincount(source, passes, players)
    share = passes / made[source]
    scores = np.full(players, 1 / players)
    moved = 1.0
    while moved > PRECISION:
        spread = (1 - damping + damping * scores[made == 0].sum()) / players
        following = spread + damping * np.bincount(target, share * scores[source], players)
        moved = np.abs(following - scores).sum()
        scores = following
    return scores


def team_passing_hubs(events: DataFrame, fixtures: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Passes made and received by every player of each team's network in a
    competition and season, and the player's weight in it.

    Only completed passes between two known players count, copies of an id once.
    Events are added up to one row for each pair of players before a network,
    which is as large as a squad, is gathered.
    """
    passes = events.where("type = 'Pass' AND pass_outcome IS NULL AND player_id <> pass_recipient_id").select(
        "match_id", "team_id", "player_id", "pass_recipient_id", "id"
    ).distinct()
    by_match = passes.groupBy("match_id", "team_id", "player_id", "pass_recipient_id").agg(F.count("*").alias("passes"))
    links = by_match.join(match_competitions(fixtures), "match_id").groupBy(*COMPETITION, "team_id", "player_id", "pass_recipient_id").agg(
        F.sum("passes").alias("passes")
    )

    def scored(network: pd.DataFrame) -> pd.DataFrame:
        ends = network[["player_id", "pass_recipient_id"]].to_numpy()
        players, place = np.unique(ends, return_inverse=True)
        source, target = place.reshape(ends.shape).T
        count = network["passes"].to_numpy(np.float64)
        return pd.DataFrame({
            **{key: network[key].iat[0] for key in (*COMPETITION, "team_id")}, "player_id": players,
            "passes_made": np.bincount(source, count, len(players)).astype(np.int64),
            "passes_received": np.bincount(target, count, len(players)).astype(np.int64),
            "score": network_scores(source, target, count, len(players), damping),
        })

    return links.groupBy(*COMPETITION, "team_id").applyInPandas(scored, HUBS)
