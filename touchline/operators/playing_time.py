"""Match clock, half lengths, appearances and minutes played.

Elapsed match time is the clock in period 1 and first-half length + clock in
every later period (extra time and shoot-outs are placed as if in the second
half). A match's end is the sum of its two half lengths; a missing Half End
leaves everything that depends on it null.

Minutes per appearance: ``on`` is the sub-on time or 0; ``off`` is the sub-off
time or the match end, cut short by a dismissal; minutes are
``max(off - on, 0) / 60``. Times are held in integer milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.clock import clock_ms, ms_to_minutes, ms_to_seconds
from touchline.operators.digest import COUNTING_TOTALS, PROGRESSION_TOTALS

STARTING_PLAYERS = 11


def period_lengths_ms(digest: DataFrame) -> DataFrame:
    """match_id, first_half_ms, second_half_ms: latest Half End clock per half."""
    return digest.groupBy("match_id").agg(
        F.max("half_end_1").alias("first_half_ms"),
        F.max("half_end_2").alias("second_half_ms"),
    )


def half_end_lengths_ms(events: DataFrame) -> DataFrame:
    """match_id, first_half_ms, second_half_ms from the Half End rows alone.

    The type predicate reaches the Parquet scan, so only those rows are read;
    matches without a Half End are absent (their lengths are null after a
    left join).
    """
    half_ends = events.where("type = 'Half End' AND period IN (1, 2)").select(
        "match_id", "period", clock_ms("timestamp").alias("clock_ms")
    )
    return half_ends.groupBy("match_id").agg(
        F.expr("max(CASE WHEN period = 1 THEN clock_ms END) AS first_half_ms"),
        F.expr("max(CASE WHEN period = 2 THEN clock_ms END) AS second_half_ms"),
    )


def period_lengths(events: DataFrame) -> DataFrame:
    """First- and second-half length of every match, null without a Half End."""
    clock = F.when(F.col("type") == "Half End", clock_ms("timestamp"))
    lengths = events.groupBy("match_id").agg(
        F.max(F.when(F.col("period") == 1, clock)).alias("first_half_ms"),
        F.max(F.when(F.col("period") == 2, clock)).alias("second_half_ms"),
    )
    return lengths.select(
        "match_id",
        ms_to_seconds(F.col("first_half_ms")).alias("first_half_s"),
        ms_to_seconds(F.col("second_half_ms")).alias("second_half_s"),
    )


def match_clock(events: DataFrame, lengths_ms: DataFrame) -> DataFrame:
    """Every event row with its clock, elapsed time and its match's end."""
    clock = clock_ms("timestamp")
    ev = events.select("id", "match_id", "period", clock.alias("clock_ms"))
    joined = ev.join(lengths_ms, "match_id", "left")
    elapsed = F.when(F.col("period") == 1, F.col("clock_ms")).otherwise(F.col("first_half_ms") + F.col("clock_ms"))
    return joined.select(
        "id",
        "match_id",
        "period",
        ms_to_seconds(F.col("clock_ms")).alias("clock_s"),
        ms_to_seconds(elapsed).alias("elapsed_s"),
        ms_to_seconds(F.col("first_half_ms") + F.col("second_half_ms")).alias("match_end_s"),
    )


def attach_period_lengths(events: DataFrame, lengths_ms: DataFrame) -> DataFrame:
    """Every event row, repeated rows included, with its match's half lengths."""
    return events.select("id", "match_id", "period", "timestamp").join(lengths_ms, "match_id", "left").select(
        "id",
        "match_id",
        "period",
        "timestamp",
        ms_to_seconds(F.col("first_half_ms")).alias("first_half_s"),
        ms_to_seconds(F.col("second_half_ms")).alias("second_half_s"),
    )


def _first_non_null(value: str, key: str) -> str:
    """First non-null value of a digest column in event order under one of
    the two clock conventions; the match's half lengths pick one later."""
    return f"min_by({value}, CASE WHEN own AND {value} IS NOT NULL THEN {key} END) AS {value}_{key}"


def _earliest_elapsed(p1: str, later: str) -> str:
    """Earliest elapsed time from the earliest period-1 clock and the earliest
    later-period clock; ``least`` skips nulls, as a min over rows does."""
    return f"least({p1}, first_half_ms + {later})"


def _pick(value: str) -> str:
    return f"CASE WHEN first_half_ms IS NOT NULL THEN {value}_key_known ELSE {value}_key_unknown END AS {value}"


_TOTALS = COUNTING_TOTALS + PROGRESSION_TOTALS + ("xg_units", "xg_large")


def match_players(digest: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (match, subject): appearance facts, bounds and totals.

    ``digest`` is the event digest (with any extra keys). The team rows of
    the digest (no subject) are aggregated too, so each match's half lengths
    come from a window over this small table instead of a second pass over
    the events. Output columns: keys, match_id, player_id, has_own_row,
    player, team, team_id, on_ms, sub_off_ms, card_ms, match_end_ms,
    minutes_ms, the twelve metric counts, xg_units and xg_large.
    """
    aggregates = [
        "max(own) AS has_own_row",
        *[_first_non_null(v, k) for v in ("player", "team", "team_id") for k in ("key_known", "key_unknown")],
        "min(CASE WHEN NOT own THEN sub_p1 END) AS on_p1",
        "min(CASE WHEN NOT own THEN sub_later END) AS on_later",
        "min(CASE WHEN own THEN sub_p1 END) AS off_p1",
        "min(CASE WHEN own THEN sub_later END) AS off_later",
        "min(CASE WHEN own THEN card_p1 END) AS card_p1",
        "min(CASE WHEN own THEN card_later END) AS card_later",
        "max(half_end_1) AS half_end_1",
        "max(half_end_2) AS half_end_2",
        *[f"sum(CASE WHEN own THEN {name} ELSE 0 END) AS {name}" for name in _TOTALS],
    ]
    grouped = digest.groupBy(*keys, "match_id", "subject_id").agg(*[F.expr(a) for a in aggregates])
    match = Window.partitionBy("match_id")
    timed = grouped.withColumn("first_half_ms", F.max("half_end_1").over(match)).withColumn(
        "second_half_ms", F.max("half_end_2").over(match)
    ).where("subject_id IS NOT NULL")
    bounds = timed.selectExpr(
        *keys,
        "match_id",
        "subject_id AS player_id",
        "has_own_row",
        _pick("player"),
        _pick("team"),
        _pick("team_id"),
        f"{_earliest_elapsed('on_p1', 'on_later')} AS on_ms",
        f"{_earliest_elapsed('off_p1', 'off_later')} AS sub_off_ms",
        f"{_earliest_elapsed('card_p1', 'card_later')} AS card_ms",
        "first_half_ms + second_half_ms AS match_end_ms",
        *_TOTALS,
    )
    return bounds.withColumn(
        "minutes_ms",
        F.expr(
            "CASE WHEN least(coalesce(sub_off_ms, match_end_ms), card_ms) IS NOT NULL "
            "THEN greatest(least(coalesce(sub_off_ms, match_end_ms), card_ms) - coalesce(on_ms, 0), 0) END"
        ),
    )


def appearances(mp: DataFrame) -> DataFrame:
    """Each player's appearance in each match with first name and team seen.

    A player named only as a replacement, with no row of their own, has none.
    """
    return mp.where("has_own_row").select("match_id", "player_id", "player", "team", "team_id")


def interval_bounds(mp: DataFrame) -> DataFrame:
    """Earliest sub-on, sub-off and dismissal times in elapsed seconds."""
    return mp.where(
        F.col("on_ms").isNotNull() | F.col("sub_off_ms").isNotNull() | F.col("card_ms").isNotNull()
    ).select(
        "match_id",
        "player_id",
        ms_to_seconds(F.col("on_ms")).alias("on_s"),
        ms_to_seconds(F.col("sub_off_ms")).alias("off_s"),
        ms_to_seconds(F.col("card_ms")).alias("card_s"),
    )


def match_minutes(mp: DataFrame) -> DataFrame:
    """Minutes per appearance; null when the match end is unknown and the
    player neither left nor was sent off."""
    return mp.where("has_own_row").select(
        "match_id",
        "player_id",
        "player",
        "team",
        "team_id",
        ms_to_minutes(F.col("minutes_ms")).alias("minutes"),
        ms_to_seconds(F.col("match_end_ms")).alias("match_end"),
    )


def season_minutes(mp: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Season minutes per player (0.0 when every match is unknown) and the
    first non-null name in event order across matches."""
    return (
        mp.where("has_own_row")
        .groupBy(*keys, "player_id")
        .agg(
            F.min_by("player", F.when(F.col("player").isNotNull(), F.col("match_id"))).alias("player"),
            ms_to_minutes(F.coalesce(F.sum("minutes_ms"), F.lit(0))).alias("minutes"),
        )
    )


def team_minutes_reconciliation(mp: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Per match and team: do minutes add up to 11 x match length less the
    time lost to dismissals? Every team is reported, balanced or not."""
    own = mp.where("has_own_row").where(F.col("match_end_ms").isNotNull())
    lost_ms = F.when(
        F.col("card_ms").isNotNull() & (F.col("sub_off_ms").isNull() | (F.col("card_ms") < F.col("sub_off_ms"))),
        F.col("match_end_ms") - F.col("card_ms"),
    )
    per_team = own.groupBy("match_id", "team_id").agg(
        F.coalesce(F.sum("minutes_ms"), F.lit(0)).alias("team_ms"),
        F.coalesce(F.sum(lost_ms), F.lit(0)).alias("lost_ms"),
        F.max("match_end_ms").alias("match_end_ms"),
    )
    expected = (F.lit(STARTING_PLAYERS) * F.col("match_end_ms") - F.col("lost_ms")) / F.lit(60_000.0)
    team_minutes = ms_to_minutes(F.col("team_ms"))
    shortfall = expected - team_minutes
    return per_team.select(
        "match_id",
        "team_id",
        team_minutes.alias("team_minutes"),
        expected.alias("expected_minutes"),
        shortfall.alias("shortfall"),
        (F.abs(shortfall) <= F.lit(tolerance)).alias("balanced"),
    )


def matches_without_end(digest: DataFrame) -> DataFrame:
    """Stored matches whose end time is unknown because a Half End is missing."""
    per_match = digest.groupBy("match_id").agg(
        F.max("half_end_1").alias("first_half_ms"),
        F.max("half_end_2").alias("second_half_ms"),
        F.count_distinct(F.when(F.col("own"), F.col("subject_id"))).alias("players"),
    )
    return per_match.where(F.col("first_half_ms").isNull() | F.col("second_half_ms").isNull()).select(
        "match_id",
        F.col("first_half_ms").isNotNull().alias("has_first"),
        F.col("second_half_ms").isNotNull().alias("has_second"),
        "players",
    )
