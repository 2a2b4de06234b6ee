"""Team tables and threat values on small seasons worked out by hand, and their
laws on whole tables."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import events, half_ends
from touchline.operators import teams, threat
from touchline.operators.digest import event_digest
from touchline.plans import season
from touchline.plans import teams as team_jobs

FIXTURE = (
    "match_id long, match_week int, match_date string, kick_off string, home_team_id long, away_team_id long, home_score int, "
    "away_score int, competition_id long, season_id long, last_updated timestamp"
)


def fixtures(spark, *matches):
    rows = [(i, week, date, "15:00", home, away, hs, as_, 1, 1, None) for i, week, date, home, away, hs, as_ in matches]
    return spark.createDataFrame(rows, FIXTURE).withColumn("last_updated", F.timestamp_seconds(F.lit(0)))


def test_standings_have_idle_teams_and_form_by_date(spark):
    listed = fixtures(
        spark,
        (1, 1, "2024-03-01", 1, 2, 2, 0),  # postponed: week 1, played last
        (2, 2, "2024-02-01", 3, 1, 1, 1),
        (3, 3, "2024-04-01", 2, 3, None, None),
    )
    table = {(r["match_week"], r["team_id"]): r for r in teams.league_standings(listed).collect()}
    assert set(table) == {(w, t) for w in (1, 2) for t in (1, 2, 3)}
    assert [table[1, t]["place"] for t in (1, 2, 3)] == [1, 3, 2]
    assert table[1, 3]["played"] == 0 and table[1, 3]["form"] == ""
    last = table[2, 1]
    assert (last["points"], last["home_points"], last["away_points"], last["form"]) == (4, 3, 1, "DW")


def test_form_keeps_the_latest_five(spark):
    listed = fixtures(spark, *((i, i, f"2024-01-{i:02}", 1, 2, int(i > 6), 0) for i in range(1, 8)))
    assert teams.league_standings(listed).where("match_week = 7 AND team_id = 1").first()["form"] == "DDDDW"


def test_xg_counts_copies_once_and_leaves_shoot_outs_out(spark):
    shot = {"type": "Shot", "team_id": 1, "shot_statsbomb_xg": 0.5}
    rows = [
        {**shot, "id": "a"}, {**shot, "id": "a"}, {**shot, "id": "b", "period": 5}, {**shot, "id": "c", "shot_statsbomb_xg": float("nan")},
        {"team_id": 2}, {**shot, "id": "d", "match_id": 2, "shot_statsbomb_xg": 0.25},
    ]
    listed = fixtures(spark, (1, 1, "2024-01-01", 1, 2, 1, 0), (2, 2, "2024-01-08", 2, 1, 0, 0), (3, 3, "2024-01-15", 1, 2, 1, 0))
    trend = {(r["match_id"], r["team_id"]): r for r in teams.team_xg_trend(events(spark, rows), listed).collect()}
    assert set(trend) == {(1, 1), (1, 2), (2, 1), (2, 2)}
    assert (trend[1, 1]["xg_for"], trend[1, 2]["xg_against"]) == (0.5, 0.5)
    assert trend[2, 1]["rolling_xg_diff"] == pytest.approx(0.375)
    assert trend[2, 1]["overperformance"] == pytest.approx(0.5 - 0.375)


def test_team_profiles_credit_the_opponent(spark):
    rows = [{"team_id": 1, "player_id": 10}, {"team_id": 1, "player_id": 10}, {"team_id": 1}, {"team_id": 2, "player_id": 20}]
    found = teams.team_season_profiles(event_digest(events(spark, rows)), fixtures(spark, (1, 1, "2024-01-01", 1, 2, 0, 0)))
    passes = {r["team_id"]: r for r in found.where("metric = 'passes_attempted'").collect()}
    assert (passes[1]["total"], passes[1]["conceded"], passes[1]["percentile"]) == (2, 1, 100)
    assert (passes[2]["total"], passes[2]["conceded"], passes[2]["percentile"]) == (1, 2, 50)


def test_team_totals_add_up_to_the_players(spark, small_tables):
    by_team = team_jobs.team_season_profiles(spark, small_tables).groupBy("metric").agg(F.sum("total")).collect()
    players = season.player_season_by_competition(spark, small_tables)
    by_player = players.agg(*(F.sum(m).alias(m) for m, _ in by_team)).first()
    for metric, total in by_team:
        assert total > 0 and total == pytest.approx(by_player[metric])


def test_zone_values_solve_their_equations():
    random = np.random.default_rng(3)
    moves = random.integers(0, 4, (6, 6)).astype(float)
    moves[4:, :4] = 0  # play never leaves the last two zones, where nobody scores
    goals = np.array([0, 2, 0, 1, 0, 0.0])
    actions = moves.sum(axis=1) + goals + 1
    expected = np.zeros(6)
    for _ in range(5000):
        expected = (goals + moves @ expected) / actions
    assert np.allclose(threat.solve_zone_values(moves, goals, actions), expected, atol=1e-12)


def test_threat_is_credited_to_the_mover(spark):
    carry = {"type": "Carry", "player_id": 10, "location": [60.0, 40.0], "carry_end_location": [119.0, 40.0]}
    shot = {"type": "Shot", "player_id": 20, "location": [121.0, 40.0]}
    rows = [carry, {**carry, "carry_end_location": [float("nan"), 1.0]}, {**shot, "shot_outcome": "Goal"}, {**shot, "shot_outcome": "Saved"}]
    actions = threat.zone_actions(events(spark, rows + half_ends())).cache()
    minutes = spark.createDataFrame([(10, 45.0), (20, 0.0)], "player_id long, minutes double")
    found = {r["player_id"]: r[1:] for r in threat.player_threat_added(actions, threat.zone_values(actions), minutes).collect()}
    # One of two shots from the end zone scores, so it is worth a half. All play
    # from the start zone leads there, so it is worth as much: nothing is gained.
    assert found == {10: (1, 0.0, 0.0), 20: (0, 0.0, None)}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", ["league_standings", "team_xg_trend", "team_season_profiles", "player_threat_added"])
def test_jobs_return_each_key_once(spark, data_root, job, tables):
    keys = {
        "league_standings": ["competition_id", "season_id", "match_week", "team_id"], "team_xg_trend": ["match_id", "team_id"],
        "team_season_profiles": ["competition_id", "season_id", "team_id", "metric"], "player_threat_added": ["player_id"],
    }[job]
    found = getattr(team_jobs, job)(spark, os.path.join(data_root, tables)).cache()
    assert found.count() == found.select(keys).distinct().count() > 0


def test_expected_points_of_every_way_a_match_can_end(spark):
    listed = fixtures(spark, (1, 1, "2024-01-01", 1, 2, 2, 0), (2, 2, "2024-01-02", 2, 1, 1, 1), (3, 3, "2024-01-03", 1, 2, 0, 1), (4, 4, "2024-01-04", 1, 2, 0, 1))
    shots = {1: [(1, 0.5)], 2: [(1, 0.3), (2, 0.6), (2, 0.1), (1, 7.0), (2, float("nan")), (2, None), (9, 0.9)], 3: []}
    rows = [{"match_id": m, "team_id": t, "type": "Shot", "shot_statsbomb_xg": x} for m, taken in shots.items() for t, x in taken]
    table = events(spark, rows + [{"match_id": 3, "team_id": 1}, {"match_id": 1, "team_id": 2, "type": "Shot", "period": 5, "shot_statsbomb_xg": 0.9}])
    found = {(r["match_id"], r["team_id"]): r["expected_points"] for r in teams.expected_points(table.union(table), listed).collect()}
    expected = {}
    for match, taken in shots.items():
        chances = [(t, min(max(x or 0.0, 0.0), 1.0) if x == x else 0.0) for t, x in taken if t in (1, 2)]
        points = {1: 0.0, 2: 0.0}
        for goals in itertools.product((0, 1), repeat=len(chances)):
            chance = math.prod(p if g else 1 - p for g, (_, p) in zip(goals, chances))
            lead = sum(g if t == 1 else -g for g, (t, _) in zip(goals, chances))
            points[1] += chance * (3 if lead > 0 else lead == 0)
            points[2] += chance * (3 if lead < 0 else lead == 0)
        expected |= {(match, t): p for t, p in points.items()}
    assert found == pytest.approx(expected) and found[1, 1] == 2.0 and found[1, 2] == 0.5
    places = {r["team_id"]: (r["matches"], r["points"], r["place"], r["expected_place"]) for r in teams.expected_league_table(table, listed).collect()}
    assert places == {1: (3, 4, 1, 1), 2: (3, 4, 1, 2)}
