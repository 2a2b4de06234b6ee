"""Profiles of the stored events table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_frequency_profile(events: DataFrame) -> DataFrame:
    """Rows per event type and per position (null position as its own value),
    plus the total row count and the number of distinct matches.

    Rows are first counted per (type, position) in one partial aggregation;
    the four summaries are then cheap aggregations of that small table.
    """
    cells = events.groupBy("type", "position").agg(F.count(F.lit(1)).alias("n"))
    by_type = cells.groupBy("type").agg(F.sum("n").alias("n_rows")).select(
        F.lit("type").alias("dimension"), F.col("type").alias("value"), "n_rows"
    )
    by_position = cells.groupBy("position").agg(F.sum("n").alias("n_rows")).select(
        F.lit("position").alias("dimension"), F.col("position").alias("value"), "n_rows"
    )
    total = cells.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"), "n_rows"
    )
    matches = events.agg(F.count_distinct("match_id").alias("n_rows")).select(
        F.lit("matches").alias("dimension"), F.lit(None).cast("string").alias("value"), "n_rows"
    )
    return by_type.unionByName(by_position).unionByName(total).unionByName(matches)


def example_events_by_type(events: DataFrame) -> DataFrame:
    """The first stored event (smallest match_id, then index) of each type,
    with every column.

    The smallest match per type comes from a hash aggregation of two narrow
    columns; only that match's rows of the type are then compared on index,
    so the full-width rows are never sorted or shuffled as a whole. Rows
    equal in (match_id, index) are identical copies, so any of them serves.
    """
    first_match = events.groupBy("type").agg(F.min("match_id").alias("match_id"))
    candidates = events.join(first_match, ["type", "match_id"], "left_semi")
    cols = events.columns
    first = candidates.groupBy("type").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("index")).alias("row")
    )
    return first.select("row.*")
