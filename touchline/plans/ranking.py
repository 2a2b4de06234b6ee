"""Ranking jobs: position groups, pools, percentiles and leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import ranking as R
from touchline.operators import similarity
from touchline.plans import season
from touchline.storage import read_table


def position_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's modal position mapped to a peer group, or to none."""
    return R.position_groups(season.player_season(spark, tables_dir))


def peer_pool(spark: SparkSession, tables_dir: str, group: str = R.DEFAULT_GROUP, floor: float = R.DEFAULT_FLOOR) -> DataFrame:
    """Players of one position group with at least ``floor`` season minutes."""
    return R.peer_pool(season.player_season(spark, tables_dir), group, floor)


def forward_np_goals_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forwards with at least 900 minutes ranked on non-penalty goals per 90."""
    pool = peer_pool(spark, tables_dir, "Forward", 900)
    ranked = R.long_percentiles(pool, ["np_goals_per90"], carry=["player", "minutes"])
    return ranked.select("player_id", "player", "minutes", F.col("value").alias("np_goals_per90"), "percentile")


def percentile_rank(spark: SparkSession, tables_dir: str, metric: str = "np_goals_per90") -> DataFrame:
    """One metric's percentile within the default pool."""
    return R.percentile_rank(peer_pool(spark, tables_dir), metric)


def chart_metric_names(spark: SparkSession, tables_dir: str) -> list[str]:
    rows = read_table(spark, tables_dir, "chart_metrics").orderBy("ordinal").select("metric").collect()
    return [r["metric"] for r in rows]


def pool_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chart metric ranked within the default pool, one column each."""
    return R.pool_percentiles(peer_pool(spark, tables_dir), chart_metric_names(spark, tables_dir))


def all_group_percentiles(spark: SparkSession, tables_dir: str, floor: float = R.DEFAULT_FLOOR) -> DataFrame:
    """Every chart metric within every competition, season and group pool."""
    return R.all_group_percentiles(
        season.player_season_by_competition(spark, tables_dir), floor, chart_metric_names(spark, tables_dir)
    )


def category_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart metrics with category label and colour in configured order."""
    enriched = R.category_enrichment(read_table(spark, tables_dir, "chart_metrics"), read_table(spark, tables_dir, "metric_categories"))
    return enriched.select("seq", "metric", "label", "category_key", "category_label", "color")


def busiest_pool_player(pool: DataFrame) -> int | None:
    """The pool member with the most minutes (ties: lowest id), if any."""
    row = pool.orderBy(F.desc("minutes"), "player_id").select("player_id").first()
    return None if row is None else int(row["player_id"])


def player_profile_rows(
    spark: SparkSession, tables_dir: str, player_id: int | None = None, player_name: str | None = None
) -> DataFrame:
    """One pool player's chart metrics with value, percentile and category.

    The player is given by id, or by exact name (the lowest id carrying it);
    with neither, the pool member with the most minutes is shown, and an
    empty pool shows nothing. A given player outside the pool raises
    ``KeyError``.
    """
    pool = peer_pool(spark, tables_dir)
    enriched = R.category_enrichment(read_table(spark, tables_dir, "chart_metrics"), read_table(spark, tables_dir, "metric_categories"))
    if player_id is None and player_name is not None:
        player_id = R.player_id_by_name(pool, player_name)
    chosen = busiest_pool_player(pool) if player_id is None else player_id
    if chosen is None:
        return spark.createDataFrame([], R.PROFILE_ROW_SCHEMA)
    return R.player_profile_rows(pool, chosen, enriched)


def per90_leaderboard(
    spark: SparkSession, tables_dir: str, metric: str = "np_goals_per90", floor: float = R.DEFAULT_FLOOR, k: int = 5
) -> DataFrame:
    """Top players above the minutes floor by one per-90 rate."""
    return R.per90_leaderboard(season.player_season(spark, tables_dir), metric, floor, k)


def similar_players(spark: SparkSession, tables_dir: str, k: int = similarity.NEIGHBOURS, floor: float = R.DEFAULT_FLOOR) -> DataFrame:
    """The players most alike to each pool member in its competition, season and group."""
    return similarity.similar_players(all_group_percentiles(spark, tables_dir, floor), k)
