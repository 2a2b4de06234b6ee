"""Players whose percentile profiles are most alike within their pool."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.teams import COMPETITION
from touchline.storage import shared_dir

NEIGHBOURS = 10
BLOCK_PLAYERS = 1000
POOL = [*COMPETITION, "position_group"]
FOUND = "competition_id long, season_id long, position_group string, player_id long, neighbour_id long, distance double"


def nearest(players: np.ndarray, profiles: np.ndarray, others: np.ndarray, other_profiles: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(player, neighbour, distance) of each player's ``k`` nearest others; equal
    distances go to the lower id, pairs without a common metric to nobody."""
    order = np.argsort(others)
    others, other_profiles = others[order], other_profiles[order]
    found = []
    for player, profile in zip(players, profiles):
        apart = (other_profiles - profile) ** 2
        common = (~np.isnan(apart)).sum(axis=1)
        distance = np.sqrt(np.nansum(apart, axis=1) / np.maximum(common, 1)).round(6)
        distance[(common == 0) | (others == player)] = np.inf
        best = np.argsort(distance, kind="stable")[:k]
        found += [(player, others[i], distance[i]) for i in best if distance[i] < np.inf]
    return found


def similar_players(percentiles: DataFrame, k: int = NEIGHBOURS, block: int = BLOCK_PLAYERS) -> DataFrame:
    """The ``k`` nearest players of every pool member by the root mean square
    difference of percentiles, over the metrics that both have.

    ``percentiles`` has the pool's keys, player_id, metric and percentile. A pool
    is dealt into blocks, and each task compares two of them and keeps the best of
    each player, so all pairs are considered but none are stored.
    """
    shared_dir(percentiles.sparkSession)
    # Sorted by metric; a missing percentile keeps its place as NaN.
    entry = F.struct("metric", F.coalesce("percentile", F.lit(float("nan"))).alias("percentile"))
    members = percentiles.groupBy(*POOL, "player_id").agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        *POOL, "player_id", F.col("entries.percentile").alias("profile")
    ).checkpoint()
    blocks = members.groupBy(*POOL).agg(F.expr(f"CAST(ceil(count(*) / {block}) AS INT)").alias("blocks"))
    dealt = members.join(blocks, POOL).withColumn("own", F.expr("CAST(pmod(xxhash64(player_id), blocks) AS INT)"))
    every = F.expr("explode(sequence(0, blocks - 1))")
    asking = dealt.withColumn("other", every).select(*POOL, F.col("own").alias("a"), F.col("other").alias("b"), "player_id", "profile", F.lit(True).alias("asks"))
    asked = dealt.withColumn("other", every).select(*POOL, F.col("other").alias("a"), F.col("own").alias("b"), "player_id", "profile", F.lit(False).alias("asks"))

    def compared(pair: pd.DataFrame) -> pd.DataFrame:
        profiles, ids, asks = np.stack(pair["profile"].to_numpy()), pair["player_id"].to_numpy(), pair["asks"].to_numpy(bool)
        found = nearest(ids[asks], profiles[asks], ids[~asks], profiles[~asks], k) if asks.any() and not asks.all() else []
        rows = pd.DataFrame(found, columns=["player_id", "neighbour_id", "distance"])
        return rows.assign(**{key: pair[key].iat[0] for key in POOL})[[*POOL, "player_id", "neighbour_id", "distance"]]

    best = asking.union(asked).groupBy(*POOL, "a", "b").applyInPandas(compared, FOUND)
    order = Window.partitionBy(*POOL, "player_id").orderBy("distance", "neighbour_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(*POOL, "player_id", "rank", "neighbour_id", "distance")
