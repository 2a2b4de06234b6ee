"""Jobs over the second provider's stat tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import identity
from touchline.sources import provider as PV
from touchline.sources.events import read_events
from touchline.storage import read_table


def flatten_stat_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snake-case names for every provider header, marking repeats."""
    return PV.flatten_stat_headers(read_table(spark, tables_dir, "provider_headers"))


def metric_coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which wanted xG and progression leaves each provider table supplies."""
    return PV.metric_coverage_audit(read_table(spark, tables_dir, "provider_headers"))


class MergeGateClosed(RuntimeError):
    """The standard table lacks a wanted expected-goals or progression field."""


def merge_provider_stat_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider tables merged into one wide row per league, season, team
    and player; only when the standard table carries every wanted field."""
    headers = read_table(spark, tables_dir, "provider_headers")
    if not PV.merge_gate_open(PV.metric_coverage_audit(headers)).first()["proceed"]:
        raise MergeGateClosed("the standard table lacks wanted xG or progression fields; not merging")
    return PV.merge_provider_stat_tables(headers, read_table(spark, tables_dir, "provider_rows"), PV.merged_column_names(headers))


def multi_field_player_lookup(
    spark: SparkSession, tables_dir: str, player: str | None = None, team: str | None = None, league: str | None = None
) -> DataFrame:
    """Look a player up in the merged provider table. Without texts, the
    lookup is the first search-box query that carries team and league filters."""
    if player is None:
        first = (
            read_table(spark, tables_dir, "name_queries")
            .where(F.col("team").isNotNull() & F.col("league").isNotNull() & (F.trim("query") != ""))
            .orderBy("query_id")
            .select("query", "team", "league")
            .first()
        )
        player, team, league = (first["query"].strip(), first["team"], first["league"]) if first else ("", "", "")
    return PV.multi_field_player_lookup(merge_provider_stat_tables(spark, tables_dir), player, team or "", league or "")


def link_provider_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player of the provider's tables with the player id of the match events."""
    return identity.link_provider_players(
        read_table(spark, tables_dir, "provider_rows"), read_events(spark, tables_dir), read_table(spark, tables_dir, "fixtures")
    )
