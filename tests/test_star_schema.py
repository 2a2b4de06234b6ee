"""Facts and dimensions fit together and add up to the player-season table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from touchline.plans import season
from touchline.storage import read_latest


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_facts_join_their_dimensions_and_add_up(spark, data_root, tmp_path, tables):
    tables_dir, folder = os.path.join(data_root, tables), str(tmp_path)
    fact = season.build_star_schema(spark, tables_dir, folder)
    shots = read_latest(spark, f"{folder}/shots")
    events = spark.read.parquet(f"{tables_dir}/match_events.parquet")
    assert shots.count() == events.where("type = 'Shot'").select("id").distinct().count() > 0
    assert fact.count() == season.appearances(spark, tables_dir).count()
    for name, key, facts in (
        ("competitions", "competition_id", [fact]), ("seasons", "season_id", [fact]), ("teams", "team_id", [fact, shots]),
        ("players", "player_id", [fact, shots]), ("matches", "match_id", [fact, shots]),
    ):
        dimension = read_latest(spark, f"{folder}/{name}")
        assert dimension.where(F.col(key).isNull()).isEmpty() and dimension.count() == dimension.select(key).distinct().count()
        for table in facts:
            assert table.join(dimension, key).count() == table.where(F.col(key).isNotNull()).count()
    keys, totals = ["competition_id", "season_id", "player_id"], ["np_goals", "shots", "passes_completed", "progressive_passes"]
    summed = fact.where("competition_id IS NOT NULL").groupBy(keys).agg(*(F.sum(c).alias(c) for c in totals), F.round(F.sum("npxg"), 9).alias("npxg"))
    table = season.player_season_by_competition(spark, tables_dir).select(*keys, *totals, F.round("npxg", 9).alias("npxg"))
    assert summed.exceptAll(table).isEmpty() and table.exceptAll(summed).isEmpty()
    # Every total has a value, and each team meets the other one listed.
    assert fact.where("npxg IS NULL OR shots IS NULL OR opponent_id = team_id").isEmpty()
