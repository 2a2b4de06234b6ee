"""Passing hubs, possession credit, similar players and links between providers,
each against a plain calculation or cases worked out by hand."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from helpers import events

from touchline.operators import identity, passing, possessions, similarity

FIXTURES = "match_id long, competition_id long, season_id long, competition_name string, season_name string, last_updated int"


def fixtures(spark, *match_ids):
    return spark.createDataFrame([(i, 7, 2023, "Premier-League", "2023/2024", 1) for i in match_ids], FIXTURES)


def test_hubs_solve_the_dense_equations(spark):
    rng = random.Random(4)
    made = [(rng.randrange(1, 8), rng.randrange(1, 9), team) for _ in range(90) for team in (31, 32)]
    rows = [{"player_id": a, "pass_recipient_id": b, "team_id": team} for a, b, team in made]
    # Neither a misplaced pass nor one without a recipient counts.
    rows += [{"player_id": 1, "pass_recipient_id": 50, "pass_outcome": "Out"}, {"player_id": 51}]
    table = events(spark, rows)
    found = passing.team_passing_hubs(table.union(table.limit(9)), fixtures(spark, 1)).collect()
    for team in (31, 32):
        passes = np.zeros((9, 9))
        for a, b, t in made:
            passes[a, b] += t == team and a != b
        used = np.flatnonzero(passes.sum(0) + passes.sum(1))
        n, links = len(used), passes[np.ix_(used, used)]
        sent = links.sum(1, keepdims=True)
        walk = np.where(sent > 0, links / np.maximum(sent, 1), 1 / n)
        scores = np.linalg.solve(np.eye(n) - 0.85 * walk.T, np.full(n, 0.15 / n))
        rows = {r["player_id"]: r for r in found if r["team_id"] == team}
        assert sorted(rows) == used.tolist() and sum(r["score"] for r in rows.values()) == pytest.approx(1)
        assert [rows[p]["score"] for p in used] == pytest.approx(scores.tolist(), abs=1e-9)
        assert [rows[p]["passes_made"] for p in used] == sent.ravel().tolist()


def test_credit_of_a_chain(spark):
    """A passes to B, B sets up C, C shoots."""
    chain = {"possession": 1, "possession_team_id": 31}
    rows = [{**chain, "player_id": 1}, {**chain, "player_id": 2, "pass_shot_assist": True}, {**chain, "player_id": 3, "type": "Shot", "shot_statsbomb_xg": 0.3}]
    rows += [{"possession": 2, "possession_team_id": 32, "player_id": 1}]
    table = events(spark, rows)
    credit = {r["player_id"]: (r["chains"], r["xg_chain"], r["xg_buildup"]) for r in possessions.player_xg_chain(table.union(table), fixtures(spark, 1)).collect()}
    assert credit == {1: (1, 0.3, 0.3), 2: (1, 0.3, 0.0), 3: (1, 0.3, 0.0)}
    chains = possessions.possession_chains(table.union(table)).orderBy("chain").collect()
    assert [(c["chain"], c["team_id"], c["n_events"], c["completed_passes"], c["outcome"]) for c in chains] == [(1, 31, 3, 2, "shot"), (2, 32, 1, 0, "none")]


@pytest.mark.parametrize("block", [3, 1000])
def test_similar_players_equal_brute_force(spark, block):
    rng = random.Random(8)
    profiles = {(pool, i): [rng.choice([None, 10.0, 50.0, 90.0]) for _ in "abc"] for pool in ("Forward", "Defender") for i in range(14)}
    rows = [(1, 2, pool, i, metric, value) for (pool, i), values in profiles.items() for metric, value in zip("abc", values)]
    table = spark.createDataFrame(rows, "competition_id long, season_id long, position_group string, player_id long, metric string, percentile double")
    found = {(r["position_group"], r["player_id"], r["rank"], r["neighbour_id"], r["distance"]) for r in similarity.similar_players(table, 4, block).collect()}
    expected = set()
    for (pool, i), mine in profiles.items():
        near = []
        for (other_pool, j), theirs in profiles.items():
            both = [(a - b) ** 2 for a, b in zip(mine, theirs) if a is not None and b is not None]
            if other_pool == pool and i != j and both:
                near.append((round(math.sqrt(sum(both) / len(both)), 6), j))
        expected |= {(pool, i, rank, j, d) for rank, (d, j) in enumerate(sorted(near)[:4], 1)}
    assert found == expected


def test_links_between_providers(spark):
    squad = [(1, "José Álvarez"), (1, "Pepe"), (2, "Bo Ek"), (3, "Bo Ek"), (4, "Ana de la Cruz"), (5, "Mia Lund"), (6, "Mia Berg"), (7, "ß")]
    table = events(spark, [{"player_id": i, "player": n, "team": "Reds"} for i, n in squad] + [{"player_id": 8, "player": "Zoe", "team": "Blues"}])
    # Names as a second provider might write them, made up for the test.
    asked = ["José Álvarez", "Pepe", " jose ALVAREZ", "Bo Ek", "Ana Cruz", "Mia", "Mia Lund Berg", "Zoe", "ø", "ß"]
    rows = spark.createDataFrame([("ENG-Premier-League", "2324", "Reds", n, 1) for n in asked + asked[:2]], "league string, season string, team string, player string, x int")
    found = {r["player"]: (r["match_kind"], r["n_candidates"], r["player_id"]) for r in identity.link_provider_players(rows, table, fixtures(spark, 1)).collect()}
    assert found == {
        "José Álvarez": ("exact", 1, 1), "Pepe": ("exact", 1, 1), " jose ALVAREZ": ("folded", 1, 1), "Bo Ek": ("exact", 2, None), "Ana Cruz": ("partial", 1, 4),
        "Mia": ("partial", 2, None), "Mia Lund Berg": ("partial", 2, None), "Zoe": ("none", 0, None), "ø": ("none", 0, None), "ß": ("exact", 1, 7)}
