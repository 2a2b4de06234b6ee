"""Season metrics per player: modal position, totals, pass completion and
per-90 rates, assembled into the 31-column player-season table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.positions import SUBSTITUTE
from touchline.operators.digest import COUNTING_TOTALS, PROGRESSION_TOTALS, XG_SCALE
from touchline.operators.playing_time import match_players, season_minutes
from touchline.storage import shared_dir

# The ten counting totals in table order (npxg is a sum, the rest are counts).
COUNTING_COLUMNS = (
    "np_goals", "npxg", "shots", "assists", "key_passes", "passes_attempted", "passes_completed",
    "tackles_won", "interceptions", "blocks",
)
PROGRESSION_COLUMNS = PROGRESSION_TOTALS
RATE_SOURCES = COUNTING_COLUMNS + PROGRESSION_COLUMNS

PLAYER_SEASON_COLUMNS = (
    "player", "player_id", "position", "minutes",
    *COUNTING_COLUMNS,
    "pass_completion_pct",
    *[f"{c}_per90" for c in COUNTING_COLUMNS],
    *PROGRESSION_COLUMNS,
    *[f"{c}_per90" for c in PROGRESSION_COLUMNS],
)


def pass_completion_pct(attempted: Column, completed: Column) -> Column:
    """Completed share of attempted passes in percent; null with no attempt."""
    return F.when(attempted > 0, F.lit(100.0) * completed.cast("double") / attempted.cast("double"))


def modal_position(digest: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The position each player holds on most of their rows.

    Null and ``Substitute`` labels are ignored; repeated rows count each time;
    ties go to the smallest label in code-point order.
    """
    counts = (
        digest.where(
            F.col("own") & F.col("subject_id").isNotNull() & F.col("position").isNotNull()
            & (F.col("position") != F.lit(SUBSTITUTE))
        )
        .groupBy(*keys, "subject_id", "position")
        .agg(F.sum("n_rows").alias("n"))
    )
    return counts.groupBy(*keys, "subject_id").agg(
        F.min_by("position", F.struct((-F.col("n")).alias("n"), F.col("position"))).alias("position")
    ).withColumnRenamed("subject_id", "player_id")


def season_totals(mp: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per player: first name across matches, minutes and the thirteen totals."""
    aggregates = [
        "min_by(player, CASE WHEN player IS NOT NULL THEN match_id END) AS player",
        "coalesce(sum(minutes_ms), 0) / 60000.0D AS minutes",
        *[f"sum({c}) AS {c}" for c in COUNTING_TOTALS + PROGRESSION_TOTALS],
        f"CAST(sum(xg_units) AS DOUBLE) / {XG_SCALE!r}D + sum(xg_large) AS npxg",
    ]
    return mp.where("has_own_row").groupBy(*keys, "player_id").agg(*[F.expr(a) for a in aggregates])


def rate_expressions() -> dict[str, str]:
    """SQL for pass completion and the thirteen per-90 rates."""
    rates = {f"{c}_per90": f"CASE WHEN minutes > 0 THEN CAST({c} AS DOUBLE) * 90.0D / minutes END" for c in RATE_SOURCES}
    rates["pass_completion_pct"] = (
        "CASE WHEN passes_attempted > 0 THEN 100.0D * CAST(passes_completed AS DOUBLE) / CAST(passes_attempted AS DOUBLE) END"
    )
    return rates


def with_rates(table: DataFrame) -> DataFrame:
    """Add pass completion and the thirteen per-90 rates."""
    return table.withColumns({name: F.expr(sql) for name, sql in rate_expressions().items()})


def player_season_from_digest(
    digest: DataFrame,
    keys: Sequence[str] = (),
    match_keys: DataFrame | None = None,
) -> DataFrame:
    """The player-season table from an event digest.

    ``match_keys`` (match_id plus ``keys``) scopes the table, for example by
    competition and season; matches it does not list are left out.
    """
    scoped = digest if match_keys is None else digest.join(match_keys, "match_id", "inner")
    # Minutes and modal position both read the digest; checkpointing it (a
    # table far smaller than the events) keeps the events to a single scan.
    shared_dir(digest.sparkSession)
    scoped = scoped.checkpoint(eager=True)
    mp = match_players(scoped, keys)
    totals = season_totals(mp, keys)
    positions = modal_position(scoped, keys)
    table = with_rates(totals.join(positions, [*keys, "player_id"], "left"))
    return table.select(*keys, *PLAYER_SEASON_COLUMNS)


def counting_metrics(mp: DataFrame) -> DataFrame:
    return season_totals(mp).select("player_id", *COUNTING_COLUMNS)


def progression_metrics(mp: DataFrame) -> DataFrame:
    return season_totals(mp).select("player_id", *PROGRESSION_COLUMNS)


def pass_completion(mp: DataFrame) -> DataFrame:
    totals = season_totals(mp)
    return totals.select(
        "player_id",
        "passes_attempted",
        "passes_completed",
        pass_completion_pct(F.col("passes_attempted"), F.col("passes_completed")).alias("pass_completion_pct"),
    )


def per90_rates(player_season: DataFrame) -> DataFrame:
    return player_season.select("player_id", "minutes", *[f"{c}_per90" for c in RATE_SOURCES])


__all__ = [
    "PLAYER_SEASON_COLUMNS",
    "counting_metrics",
    "match_players",
    "modal_position",
    "pass_completion",
    "per90_rates",
    "player_season_from_digest",
    "progression_metrics",
    "season_minutes",
    "season_totals",
]
