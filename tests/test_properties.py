"""Properties checked against brute-force versions, and plan shape checks."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from touchline.operators import ranking as R

#: Names and their slugs before any number is added.
SLUGS = {
    "José": "jose", "Jose": "jose", "jose": "jose", "Jose 2": "jose_2", "Jose 2 2": "jose_2_2", "Index": "index", "index 3": "index_3",
    "Ørn": "rn", "ßø": "", "ﬁn": "fin", "Ana-Lú": "ana_lu", " Bo ": "bo", "2": "2",
}


def brute_force_percentiles(values):
    present = [v for v in values if v is not None]
    n = len(present)
    out = []
    for v in values:
        if v is None:
            out.append(None)
            continue
        below = sum(1 for x in present if x < v)
        equal = sum(1 for x in present if x == v)
        out.append((below + (equal + 1) / 2) / n * 100)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.sampled_from([0.0, 0.5, 1.0, 1.5, 2.25, 3.0])), min_size=1, max_size=15))
def test_percentiles_match_brute_force(spark, values):
    pool = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "player_id bigint, np_goals_per90 double")
    ranked = R.long_percentiles(pool, ["np_goals_per90"]).collect()
    got = {r["player_id"]: r["percentile"] for r in ranked}
    assert [got[i] for i in range(len(values))] == brute_force_percentiles(values)


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_grain_jobs_run_no_python(spark, small_tables):
    from touchline.plans import season

    for job in (season.match_minutes, season.player_season_by_competition, season.counting_metrics, season.match_clock):
        plan = _plan(job(spark, small_tables))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_ranking_windows_are_partitioned(spark, small_tables):
    from touchline.plans import ranking

    plan = _plan(ranking.all_group_percentiles(spark, small_tables))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    assert windows and all("], [], [" not in line for line in windows)
