"""Team tables: league standings, expected-goals trends and season profiles.

Everything below event grain has a row for each team and match, so windows by
team or competition stay as small as a season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.digest import XG_SCALE
from touchline.operators.metrics import RATE_SOURCES
from touchline.sources.fixtures import latest_listings, match_competitions

COMPETITION = ["competition_id", "season_id"]
FORM_MATCHES = 5
TREND_MATCHES = 10
SHOOT_OUT_PERIOD = 5

SIDES = (
    "inline(array("
    "struct(home_team_id AS team_id, away_team_id AS opponent_id, home_score AS goals_for, away_score AS goals_against, true AS at_home), "
    "struct(away_team_id AS team_id, home_team_id AS opponent_id, away_score AS goals_for, home_score AS goals_against, false AS at_home)))"
)


def played_matches(fixtures: DataFrame) -> DataFrame:
    """Two rows, one for each team, of every match whose latest listing has both
    scores and two different teams."""
    played = latest_listings(fixtures).where("home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id")
    return played.selectExpr("match_id", *COMPETITION, "match_week", "match_date", "kick_off", SIDES)


def league_standings(fixtures: DataFrame, form_matches: int = FORM_MATCHES) -> DataFrame:
    """The table of every competition and season after each match week.

    Each week with a played match has a row for every team listed that season,
    idle ones included. Teams level on points, goal difference and goals share
    a place. form holds the latest results, oldest first.
    """
    played = played_matches(fixtures).withColumns({
        "result": F.expr("CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END"),
        "earned": F.expr("CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END"),
    })
    weekly = played.groupBy(*COMPETITION, "match_week", "team_id").agg(
        F.count("*").alias("played"),
        *(F.count_if(F.col("result") == letter).alias(name) for letter, name in (("W", "won"), ("D", "drawn"), ("L", "lost"))),
        F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"), F.sum("earned").alias("points"),
        F.expr("sum(if(at_home, earned, 0))").alias("home_points"), F.expr("sum(if(at_home, 0, earned))").alias("away_points"),
        F.collect_list(F.struct("match_date", "kick_off", "match_id", "result")).alias("results"),
    )
    weeks = played.select(*COMPETITION, "match_week").distinct()
    teams = latest_listings(fixtures).select(*COMPETITION, F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct()
    rows = weeks.join(teams, COMPETITION).join(weekly, [*COMPETITION, "match_week", "team_id"], "left")

    so_far = Window.partitionBy(*COMPETITION, "team_id").orderBy("match_week").rowsBetween(Window.unboundedPreceding, 0)
    totals = ["played", "won", "drawn", "lost", "goals_for", "goals_against", "points", "home_points", "away_points"]
    # By date: a postponed match of an early week can be the latest result.
    results = F.sort_array(F.flatten(F.collect_list("results").over(so_far)))
    table = rows.select(
        *COMPETITION, "match_week", "team_id", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals), results.alias("results")
    )
    order = Window.partitionBy(*COMPETITION, "match_week").orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    form = F.expr(f"array_join(slice(results.result, greatest(size(results) - {form_matches - 1}, 1), {form_matches}), '')")
    return table.select(*COMPETITION, "match_week", "team_id", F.rank().over(order).alias("place"), *totals, form.alias("form"))


def match_xg(events: DataFrame) -> DataFrame:
    """match_id, team_id and xg of every team with event rows in a match.

    Penalties count, shoot-outs don't; copies of a shot count once, and a
    missing value is 0.
    """
    shot = f"type = 'Shot' AND period <> {SHOOT_OUT_PERIOD}"
    value = F.expr(f"CASE WHEN {shot} THEN coalesce(nanvl(shot_statsbomb_xg, 0D), 0D) ELSE 0D END")
    shots = events.groupBy("match_id", "team_id", F.expr(f"CASE WHEN {shot} THEN id END").alias("shot_id")).agg(F.max(value).alias("xg"))
    return shots.groupBy("match_id", "team_id").agg(F.sum("xg").alias("xg"))


def team_xg_trend(events: DataFrame, fixtures: DataFrame, matches: int = TREND_MATCHES) -> DataFrame:
    """Each team's expected and actual goals in every match with events, and
    their mean differences over its latest ``matches`` matches of the season.

    A positive overperformance says that results run ahead of expected goals.
    """
    xg = match_xg(events)
    rows = (
        played_matches(fixtures)
        .join(xg.select("match_id").distinct(), "match_id", "left_semi")
        .join(xg.withColumnRenamed("xg", "xg_for"), ["match_id", "team_id"], "left")
        .join(xg.select("match_id", F.col("team_id").alias("opponent_id"), F.col("xg").alias("xg_against")), ["match_id", "opponent_id"], "left")
        .fillna(0.0, ["xg_for", "xg_against"])
    )
    latest = Window.partitionBy("season_id", "team_id").orderBy("match_date", "kick_off", "match_id").rowsBetween(1 - matches, 0)
    return rows.select(
        "match_id", "team_id", "season_id", "match_date", "xg_for", "xg_against", "goals_for", "goals_against",
        F.avg(F.col("xg_for") - F.col("xg_against")).over(latest).alias("rolling_xg_diff"),
        F.avg(F.col("goals_for") - F.col("goals_against")).over(latest).alias("rolling_goal_diff"),
    ).withColumn("overperformance", F.col("rolling_goal_diff") - F.col("rolling_xg_diff"))


def team_season_profiles(digest: DataFrame, fixtures: DataFrame) -> DataFrame:
    """The thirteen season metrics of every team, made and conceded, with the
    percentile of the rate per match among the competition's teams.

    ``digest`` is an event digest. Only rows with a player count towards a
    metric; a match counts for a team with any event row in it.
    """
    sums = [m for m in RATE_SOURCES if m != "npxg"] + ["xg_units", "xg_large"]
    by_match = digest.where("own").groupBy("match_id", "team_id").agg(*(F.expr(f"coalesce(sum({c}) FILTER (WHERE subject_id IS NOT NULL), 0)").alias(c) for c in sums))
    whole_match = Window.partitionBy("match_id")
    both = by_match.select("match_id", "team_id", *sums, *((F.sum(c).over(whole_match) - F.col(c)).alias(f"{c}_conceded") for c in sums))
    season = both.join(match_competitions(fixtures), "match_id").groupBy(*COMPETITION, "team_id").agg(
        F.count("*").alias("matches"), *(F.sum(f"{c}{side}").alias(f"{c}{side}") for c in sums for side in ("", "_conceded"))
    )
    for side in ("", "_conceded"):
        season = season.withColumn(f"npxg{side}", F.col(f"xg_units{side}") / F.lit(XG_SCALE) + F.col(f"xg_large{side}"))
    pairs = ", ".join(f"'{m}', CAST({m} AS DOUBLE), CAST({m}_conceded AS DOUBLE)" for m in RATE_SOURCES)
    long = season.selectExpr(*COMPETITION, "team_id", "matches", f"stack({len(RATE_SOURCES)}, {pairs}) AS (metric, total, conceded)")
    rated = long.withColumn("total_per_match", F.col("total") / F.col("matches"))
    rivals = Window.partitionBy(*COMPETITION, "metric")
    equal = F.count("*").over(Window.partitionBy(*COMPETITION, "metric", "total_per_match"))
    average_rank = F.rank().over(rivals.orderBy("total_per_match")) + (equal - 1) / F.lit(2.0)
    return rated.withColumn("percentile", average_rank / F.count("*").over(rivals) * F.lit(100.0)).select(
        *COMPETITION, "team_id", "metric", "matches", "total", "conceded", "total_per_match", "percentile"
    )


#: From the chances of the shots so far to those with one more, whose chance is p.
ONE_MORE_SHOT = "zip_with(concat(transform(d, x -> x * (1 - p)), array(0D)), concat(array(0D), transform(d, x -> x * p)), (x, y) -> x + y)"


def expected_points(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Earned and expected points of both teams of every match with events and a
    result. Each shot is a goal by its own chance, independent of the others.

    An opponent's shot that misses counts like an own goal, so that one count of
    such successes compares both teams: they are level where it equals the number
    of the opponent's shots.
    """
    value = F.expr("max(least(greatest(coalesce(nanvl(shot_statsbomb_xg, 0D), 0D), 0D), 1D))").alias("chance")
    shots = events.where(f"type = 'Shot' AND period <> {SHOOT_OUT_PERIOD}").groupBy("match_id", "id", F.col("team_id").alias("shot_team_id")).agg(value)
    stored = events.select("match_id").distinct()
    played = played_matches(fixtures).join(stored, "match_id", "left_semi")
    # A match holds some dozens of shots.
    matches = played.where("at_home").join(shots, "match_id", "left").groupBy("match_id", F.col("team_id").alias("home_id")).agg(
        F.expr("sort_array(collect_list(CASE shot_team_id WHEN team_id THEN chance WHEN opponent_id THEN 1 - chance END))").alias("chances"),
        F.expr("CAST(count_if(shot_team_id = opponent_id) AS INT)").alias("level"),
    )
    spread = matches.select("match_id", "home_id", "level", F.expr(f"aggregate(chances, array(1D), (d, p) -> {ONE_MORE_SHOT})").alias("spread"))
    total = "aggregate(slice(spread, {}), 0D, (x, y) -> x + y)"
    chances = spread.selectExpr(
        "match_id", "spread[level] AS drawn", f"{total.format('level + 2, size(spread)')} AS home_wins", f"{total.format('1, level')} AS away_wins"
    )
    return played.join(chances, "match_id").selectExpr(
        "match_id", *COMPETITION, "team_id", "CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points",
        "3 * if(at_home, home_wins, away_wins) + drawn AS expected_points",
    )


def expected_league_table(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each competition's table beside the one that its shots deserved. Teams with
    equal points share a place; expected points are compared to six decimals."""
    table = expected_points(events, fixtures).groupBy(*COMPETITION, "team_id").agg(
        F.count("*").alias("matches"), F.sum("points").alias("points"), F.sum("expected_points").alias("expected_points")
    )
    rivals = Window.partitionBy(*COMPETITION)
    return table.withColumns({
        "place": F.rank().over(rivals.orderBy(F.desc("points"))),
        "expected_place": F.rank().over(rivals.orderBy(F.desc(F.round("expected_points", 6)))),
    })
