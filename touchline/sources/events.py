"""The stored events table: its schema, the validated scan and column pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.storage import read_table

EVENTS_TABLE = "match_events"

_DOUBLES = T.ArrayType(T.DoubleType())
_STRINGS = T.ArrayType(T.StringType())
_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()

# Columns of the stored events table, in stored order.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _S), ("index", _I), ("period", _I), ("timestamp", _S), ("minute", _I), ("second", _I),
    ("type", _S), ("possession", _I), ("possession_team", _S), ("possession_team_id", _L),
    ("play_pattern", _S), ("team", _S), ("team_id", _L), ("player", _S), ("player_id", _L),
    ("position", _S), ("location", _DOUBLES), ("duration", _D), ("under_pressure", _B),
    ("related_events", _STRINGS), ("pass_end_location", _DOUBLES), ("pass_length", _D),
    ("pass_height", _S), ("pass_outcome", _S), ("pass_recipient", _S), ("pass_recipient_id", _L),
    ("pass_goal_assist", _B), ("pass_shot_assist", _B), ("carry_end_location", _DOUBLES),
    ("shot_statsbomb_xg", _D), ("shot_outcome", _S), ("shot_type", _S), ("shot_body_part", _S),
    ("shot_end_location", _DOUBLES), ("duel_type", _S), ("duel_outcome", _S),
    ("interception_outcome", _S), ("dribble_outcome", _S), ("substitution_outcome", _S),
    ("substitution_replacement", _S), ("substitution_replacement_id", _L),
    ("foul_committed_card", _S), ("bad_behaviour_card", _S),
    ("tactics", T.StructType([T.StructField("formation", _I), T.StructField("lineup_size", _I)])),
    ("match_id", _L), ("fetched_at", T.TimestampNTZType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(name, dtype) for name, dtype in EVENT_FIELDS])

# Columns every metric job reads; a table without them cannot be processed.
REQUIRED_COLUMNS = (
    "match_id", "type", "player", "player_id", "team", "team_id", "position", "period", "minute",
    "second", "timestamp", "shot_outcome", "shot_type", "shot_statsbomb_xg", "pass_outcome",
    "pass_goal_assist", "pass_shot_assist", "duel_type", "duel_outcome", "interception_outcome",
    "substitution_replacement", "substitution_replacement_id", "foul_committed_card",
    "bad_behaviour_card",
)

# Columns read by the progression metrics; added as typed nulls when absent.
OPTIONAL_COLUMNS = {
    "location": T.ArrayType(T.DoubleType()),
    "pass_end_location": T.ArrayType(T.DoubleType()),
    "carry_end_location": T.ArrayType(T.DoubleType()),
    "dribble_outcome": T.StringType(),
}


class MissingColumnsError(KeyError):
    """Raised when an events table lacks required columns; names all of them."""


def validate_events(events: DataFrame) -> DataFrame:
    """Check the required columns and add absent optional ones as typed nulls."""
    present = set(events.columns)
    missing = [c for c in REQUIRED_COLUMNS if c not in present]
    if missing:
        raise MissingColumnsError(f"events table is missing required columns: {', '.join(missing)}")
    absent = {name: F.lit(None).cast(dtype) for name, dtype in OPTIONAL_COLUMNS.items() if name not in present}
    return events.withColumns(absent) if absent else events


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated scan of the stored events table."""
    return validate_events(read_table(spark, tables_dir, EVENTS_TABLE))


def is_nested_type(dtype: T.DataType) -> bool:
    """Struct and map columns, and lists of them, are nested; scalar lists are not."""
    if isinstance(dtype, (T.StructType, T.MapType)):
        return True
    if isinstance(dtype, T.ArrayType):
        return isinstance(dtype.elementType, (T.StructType, T.MapType))
    return False


def prune_nested_columns(events: DataFrame) -> tuple[DataFrame, list[str]]:
    """Drop nested columns, judged by type rather than sampled values.

    Returns the pruned frame and the sorted dropped names.
    """
    dropped = sorted(f.name for f in events.schema.fields if is_nested_type(f.dataType))
    return (events.drop(*dropped) if dropped else events), dropped
