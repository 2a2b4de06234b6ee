"""Percentiles, pools, slugs, manifests and name search."""

from __future__ import annotations

import pytest
from touchline.operators import ranking as R


def _pct(spark, values):
    pool = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "player_id bigint, np_goals_per90 double")
    got = {r["player_id"]: r["percentile"] for r in R.percentile_rank(pool).collect()}
    return [got[i] for i in range(len(values))]


def test_percentile_examples(spark):
    assert _pct(spark, [1.0, 2.0, 3.0]) == pytest.approx([100 / 3, 200 / 3, 100.0], rel=1e-12)
    assert _pct(spark, [1.0, 2.0]) == [50.0, 100.0]


def test_ties_share_average_rank_and_nulls_are_left_out(spark):
    got = _pct(spark, [0.0, 0.0, 5.0, None])
    assert got == [50.0, 50.0, 100.0, None]
    tied_max = _pct(spark, [1.0, 3.0, 3.0])
    assert tied_max[1] < 100.0


def test_mean_percentile_law(spark, small_tables):
    from touchline.plans import ranking

    pool = ranking.peer_pool(spark, small_tables, "Midfielder", 0)
    long = R.long_percentiles(pool).collect()
    by_metric = {}
    for r in long:
        if r["percentile"] is not None:
            by_metric.setdefault(r["metric"], []).append(r["percentile"])
    for values in by_metric.values():
        n = len(values)
        assert abs(sum(values) / n - 50 * (n + 1) / n) < 1e-9


def test_pool_floor_is_inclusive(spark):
    table = spark.createDataFrame(
        [(1, "Center Forward", 900.0), (2, "Center Forward", 899.0), (3, "Left Back", 3000.0)],
        "player_id bigint, position string, minutes double",
    )
    assert [r["player_id"] for r in R.peer_pool(table).collect()] == [1]


def test_unknown_category_fails(spark):
    chart = spark.createDataFrame([("m", "M", "nope", 1, True)], "metric string, label string, category_key string, ordinal int, higher_is_better boolean")
    cats = spark.createDataFrame([("attacking", "Attacking", "#fff", 1)], "category_key string, label string, color string, ordinal int")
    with pytest.raises(Exception, match="unknown category key: nope"):
        R.category_enrichment(chart, cats).collect()


def test_profile_rows_by_name_take_lowest_id_and_outsiders_raise(spark):
    pool = spark.createDataFrame(
        [(7, "Ana", "Center Forward", 1000.0, 1.0), (3, "Ana", "Left Wing", 950.0, 2.0), (5, "Bo", "Right Wing", 990.0, 3.0)],
        "player_id bigint, player string, position string, minutes double, np_goals_per90 double",
    )
    assert R.player_id_by_name(pool, "Ana") == 3
    with pytest.raises(KeyError):
        R.player_id_by_name(pool, "ana")
    chart = spark.createDataFrame(
        [(1, "np_goals_per90", "NP goals", "Attacking", "attacking", True)],
        "metric_ordinal int, metric string, label string, category_label string, category_key string, higher_is_better boolean",
    )
    rows = R.player_profile_rows(pool, 3, chart).collect()
    assert [(r["metric"], r["column"], r["value"]) for r in rows] == [("NP goals", "np_goals_per90", 2.0)]
    assert rows[0]["percentile"] == pytest.approx(200 / 3, rel=1e-12)
    with pytest.raises(KeyError):
        R.player_profile_rows(pool, 99, chart)


def test_pools_are_ranked_side_by_side(spark):
    """Each pool counts its own members only, for every metric."""
    rows = [
        (1, 1, "Center Forward", 950.0, 1.0, 5.0), (1, 2, "Left Wing", 900.0, 3.0, None), (1, 3, "Right Wing", 899.9, 9.0, 9.0),
        (1, 4, "Left Back", 2000.0, 0.5, 1.0), (2, 1, "Center Forward", 1000.0, 1.0, 5.0), (2, 5, "Left Wing", 901.0, 1.0, 4.0),
    ]
    table = spark.createDataFrame([(c, 9, *r) for c, *r in rows], "competition_id long, season_id long, player_id long, position string, minutes double, np_goals_per90 double, shots_per90 double")
    found = {(r["competition_id"], r["player_id"], r["metric"]): (r["percentile"], r["n"]) for r in R.all_group_percentiles(table, 900, ["np_goals_per90", "shots_per90"]).collect()}
    assert found == {
        (1, 1, "np_goals_per90"): (50.0, 2), (1, 2, "np_goals_per90"): (100.0, 2), (1, 1, "shots_per90"): (100.0, 1), (1, 2, "shots_per90"): (None, 1),
        (1, 4, "np_goals_per90"): (100.0, 1), (1, 4, "shots_per90"): (100.0, 1),
        (2, 1, "np_goals_per90"): (75.0, 2), (2, 5, "np_goals_per90"): (75.0, 2), (2, 1, "shots_per90"): (100.0, 2), (2, 5, "shots_per90"): (50.0, 2),
    }


def test_leaderboard_order_ties_and_length(spark):
    rows = [(5, 900.0, 2.0), (3, 1000.0, 2.0), (1, 899.0, 9.0), (2, 950.0, None), (4, 990.0, 3.0), (6, 990.0, 1.0)]
    table = spark.createDataFrame([(i, f"p{i}", m, v) for i, m, v in rows], "player_id long, player string, minutes double, shots_per90 double")
    assert [(r["rank"], r["player_id"]) for r in R.per90_leaderboard(table, "shots_per90", 900, 3).collect()] == [(1, 4), (2, 3), (3, 5)]
    assert R.per90_leaderboard(table, "shots_per90").count() == 4
