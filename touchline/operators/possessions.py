"""Possession chains: runs of events in which one team keeps the ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.clock import clock_ms, ms_to_seconds
from touchline.operators.teams import COMPETITION, SHOOT_OUT_PERIOD
from touchline.sources.fixtures import match_competitions

INVOLVING_TYPES = ("Pass", "Carry", "Dribble", "Shot")
SHOT_XG = "CASE WHEN type = 'Shot' THEN coalesce(nanvl(shot_statsbomb_xg, 0D), 0D) ELSE 0D END"


def chained_events(events: DataFrame) -> DataFrame:
    """Events, copies of one id once, with the number of their chain in the match
    and ``elapsed_ms``, the match clock. A chain ends where the possession, its
    team or the period changes. Windows hold one match."""
    columns = [
        "match_id", "id", "index", "period", "possession", "possession_team_id", "team_id", "player_id", "type", "location",
        "pass_outcome", "pass_shot_assist", "pass_goal_assist", "shot_outcome", "shot_statsbomb_xg",
    ]
    match = Window.partitionBy("match_id")
    order = match.orderBy("index", "id")
    timed = events.select(*columns, clock_ms("timestamp").alias("clock_ms"))
    once = timed.withColumn("copy", F.lag("id").over(order).eqNullSafe(F.col("id")) & F.col("id").isNotNull()).where("NOT copy")
    run = F.struct("possession", "possession_team_id", "period")
    starts = once.withColumn("starts", (~F.lag(run).over(order).eqNullSafe(run)).cast("int"))
    first_half = F.max(F.expr("CASE WHEN type = 'Half End' AND period = 1 THEN clock_ms END")).over(match)
    return starts.withColumns({
        "chain": F.sum("starts").over(order).cast("int"),
        "elapsed_ms": F.when(F.col("period") == 1, F.col("clock_ms")).otherwise(first_half + F.col("clock_ms")),
    }).drop("copy", "starts", "clock_ms")


def possession_chains(events: DataFrame) -> DataFrame:
    """One row for each chain: how it began, how long it lasted and what came of it.

    Its length and number of events take in the opponent's; all else counts the
    possession team's own events.
    """
    own = "team_id = possession_team_id"
    x = "get(location, 0)"
    chains = chained_events(events).groupBy("match_id", "chain", "period", F.col("possession_team_id").alias("chain_team_id")).agg(
        F.count("*").alias("n_events"),
        ms_to_seconds(F.max("elapsed_ms") - F.min("elapsed_ms")).alias("seconds"),
        F.expr(f"min_by({x}, struct(index, id)) FILTER (WHERE {own} AND abs({x}) < double('Infinity'))").alias("start_x"),
        F.expr(f"count_if({own} AND type = 'Pass' AND pass_outcome IS NULL)").alias("completed_passes"),
        F.expr(f"sum(CASE WHEN {own} THEN {SHOT_XG} ELSE 0D END)").alias("xg"),
        F.expr(f"CASE WHEN count_if({own} AND type = 'Shot' AND shot_outcome = 'Goal') > 0 THEN 'goal' "
               f"WHEN count_if({own} AND type = 'Shot') > 0 THEN 'shot' ELSE 'none' END").alias("outcome"),
    )
    return chains.withColumnRenamed("chain_team_id", "team_id").select(
        "match_id", "chain", "period", "team_id", "n_events", "seconds", "start_x", "completed_passes", "xg", "outcome"
    )


def player_xg_chain(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Expected goals of the chains that each player takes part in, and of those
    where they neither shoot nor set up a shot, by competition and season."""
    own = chained_events(events).where(f"team_id = possession_team_id AND period <> {SHOOT_OUT_PERIOD}")
    acted = ", ".join(f"'{t}'" for t in INVOLVING_TYPES)
    roles = own.groupBy("match_id", "chain", "player_id").agg(
        F.sum(F.expr(SHOT_XG)).alias("player_xg"),
        F.expr(f"count_if(type IN ({acted})) > 0").alias("took_part"),
        F.expr("count_if(type = 'Shot' OR pass_shot_assist OR pass_goal_assist) > 0").alias("finished"),
    )
    chain_xg = F.sum("player_xg").over(Window.partitionBy("match_id", "chain"))
    credited = roles.withColumn("xg", chain_xg).where("took_part AND player_id IS NOT NULL")
    return credited.join(match_competitions(fixtures), "match_id").groupBy(*COMPETITION, "player_id").agg(
        F.count("*").alias("chains"), F.sum("xg").alias("xg_chain"), F.expr("sum(CASE WHEN finished THEN 0D ELSE xg END)").alias("xg_buildup")
    )
