"""Profiling jobs over the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import names as N
from touchline.operators import profiling as PR
from touchline.sources.events import read_events


def event_frequency_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event type and position, total rows and distinct matches."""
    return PR.event_frequency_profile(read_events(spark, tables_dir))


def example_events_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first stored event of each type."""
    return PR.example_events_by_type(read_events(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str, needle: str = "Álvarez") -> DataFrame:
    """Stored name spellings containing ``needle``, with their row counts."""
    return N.name_variants(read_events(spark, tables_dir), needle)
