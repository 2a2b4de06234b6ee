"""Landed files, lasting loads and published files, on small made-up tables."""

from __future__ import annotations

import json
import os

import pytest
from helpers import events, half_ends
from pyspark.sql import functions as F

from touchline.operators import metrics as M
from touchline.operators import playing_time as PT
from touchline.operators.digest import event_digest
from touchline.plans import publishing
from touchline.sources import provider


def landings(spark, bodies):
    rows = [(f"events/{i}.json", i, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, match_id long, body string").withColumn("landed_at", F.lit("2024-01-01").cast("timestamp"))


def test_exports_to_one_root_replace_own_files_and_keep_others(spark, small_tables, tmp_path):
    root = str(tmp_path / "published")
    docs = publishing.export_peer_profiles(spark, small_tables, floor=0, root=root).collect()
    assert len(docs) > 3
    departed = os.path.join(root, os.path.dirname(docs[0]["path"]), "departed_player.json")
    with open(departed, "w", encoding="utf-8") as file:
        file.write("{}")
    before = {p: open(os.path.join(root, p), "rb").read() for p in (d["path"] for d in docs)}
    publishing.export_peer_profiles(spark, small_tables, floor=0, root=root).collect()
    assert {p: open(os.path.join(root, p), "rb").read() for p in before} == before
    assert os.path.exists(departed)


def test_a_published_folder_keeps_its_timestamps(spark, small_tables, tmp_path):
    """The second run finds the first one's files and lists only what it writes."""
    root = str(tmp_path / "published")
    first = {r["path"]: r["generated_at"] for r in publishing.export_peer_profiles(spark, small_tables, floor=0, root=root, when="2030-01-01").collect()}
    assert "2030-01-01" in first.values()
    with open(os.path.join(root, "other.json"), "w", encoding="utf-8") as file:
        file.write("{}")
    written = {r["path"]: r["bytes"] for r in publishing.write_profile_documents(spark, small_tables, floor=0, root=root, when="2031-01-01").collect()}
    assert {p for p in written if not p.endswith("/index.json")} == set(first) and len(written) == len(first) + 1
    for path, stamp in first.items():
        with open(os.path.join(root, path), encoding="utf-8") as file:
            assert json.load(file)["generated_at"] == stamp
        assert os.path.getsize(os.path.join(root, path)) == written[path]


def test_merge_keeps_players_with_short_rows(spark):
    headers = spark.createDataFrame(
        [("standard", 0, "", "Age"), ("shooting", 0, "", "Age"), ("shooting", 1, "", "SoT")],
        "stat_table string, col_pos int, header_group string, header_stat string",
    )
    rows = spark.createDataFrame(
        [("standard", "L", "1", "T", "Ana", ["20"]), ("shooting", "L", "1", "T", "Ana", ["20", "7"]), ("shooting", "L", "1", "T", "Bo", ["31"]), ("shooting", "L", "1", "T", "Cy", [])],
        "stat_table string, league string, season string, team string, player string, cells array<string>",
    )
    merged = provider.merge_provider_stat_tables(headers, rows, provider.merged_column_names(headers))
    assert sorted(r["player"] for r in merged.collect()) == ["Ana", "Bo", "Cy"]


def test_every_finite_expected_goal_counts(spark):
    shots = [{"type": "Shot", "player_id": 1, "shot_type": t, "shot_statsbomb_xg": x} for t, x in ((None, 2.5e6), ("Open Play", 0.25), ("Penalty", 9.0), (None, float("nan")), (None, None))]
    row = M.player_season_from_digest(event_digest(events(spark, shots + half_ends()))).first()
    assert row["npxg"] == 2.5e6 + 0.25 and (row["shots"], row["np_goals"]) == (5, 0)


def test_first_team_seen_follows_the_order_of_any_period_and_index(spark):
    rows = [
        {"player_id": 1, "period": 17, "index": 5, "team": "Late"}, {"player_id": 1, "period": 16, "index": 2_000_000_000, "team": "Early"},
        {"player_id": 1, "period": 17, "index": 4, "team": "Middle"},
    ]
    digest = event_digest(events(spark, rows + half_ends()))
    assert PT.appearances(PT.match_players(digest)).first()["team"] == "Early"
    plan = digest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
