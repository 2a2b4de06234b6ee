"""Peer pools and percentile ranks.

A percentile is the average rank of tied values over the count of non-null
values, times 100: ``100 * (L + (E + 1) / 2) / n`` with L values below and E
values equal. The maximum reaches 100 only when unique and no value gets 0.
Metrics are ranked in long form, so that the same few steps serve every metric
and pool of a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.positions import POSITION_GROUPS, position_group
from touchline.storage import shared_dir

DEFAULT_GROUP = "Forward"
DEFAULT_FLOOR = 900

# Chart metrics in chart order (the chart_metrics table carries the same list).
CHART_METRICS = (
    "np_goals_per90", "npxg_per90", "shots_per90", "assists_per90", "key_passes_per90",
    "pass_completion_pct", "progressive_passes_per90", "progressive_carries_per90",
    "successful_dribbles_per90", "tackles_won_per90", "interceptions_per90", "blocks_per90",
)


def with_position_group(table: DataFrame, mapping=POSITION_GROUPS) -> DataFrame:
    return table.withColumn("position_group", position_group(F.col("position"), mapping))


def position_groups(player_season: DataFrame) -> DataFrame:
    """Each player's modal position and its peer group (null when unmapped)."""
    return with_position_group(player_season).select("player_id", "position", "position_group")


def peer_pool(player_season: DataFrame, group: str = DEFAULT_GROUP, floor: float = DEFAULT_FLOOR) -> DataFrame:
    """Players of one position group with at least ``floor`` minutes."""
    tagged = with_position_group(player_season)
    return tagged.where((F.col("position_group") == F.lit(group)) & (F.col("minutes") >= F.lit(floor)))


def all_pools(player_season: DataFrame, floor: float = DEFAULT_FLOOR) -> DataFrame:
    """Every player in some pool: mapped group and at least ``floor`` minutes."""
    tagged = with_position_group(player_season)
    return tagged.where(F.col("position_group").isNotNull() & (F.col("minutes") >= F.lit(floor)))


def long_percentiles(
    pool: DataFrame,
    metrics: Sequence[str] = CHART_METRICS,
    pool_keys: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (pool member, metric): value, percentile and n, the number
    of non-null values.

    Equal values count once from the start. Distinct values are partitioned by
    range, so each task orders a bounded slice of them whatever the pool's
    size; the number of smaller values is the running count inside the slice
    plus the totals of earlier slices. Checkpoints (player grain) let every use
    see the same slices and the pool be computed once.
    """
    spark = pool.sparkSession
    shared_dir(spark)
    ids, partition = [*pool_keys, "player_id", *carry], [*pool_keys, "metric"]
    narrow = pool.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics]).checkpoint(eager=True)
    long = narrow.unpivot(ids, list(metrics), "metric", "value")
    counts = long.where("value IS NOT NULL").groupBy(*partition, "value").agg(F.count(F.lit(1)).alias("equal"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(slices, *partition, "value").withColumn("slice", F.spark_partition_id())
    inside = Window.partitionBy("slice", *partition).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("below_in_slice", F.coalesce(F.sum("equal").over(inside), F.lit(0))).checkpoint(eager=True)
    earlier = Window.partitionBy(*partition).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = local.groupBy("slice", *partition).agg(F.sum("equal").alias("total")).select(
        "slice", *partition,
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before_slice"),
        F.sum("total").over(Window.partitionBy(*partition)).alias("n"),
    )
    average_rank = F.col("before_slice") + F.col("below_in_slice") + (F.col("equal") + 1) / F.lit(2.0)
    ranks = local.join(totals, ["slice", *partition]).select(
        *partition, "value", (average_rank / F.col("n") * F.lit(100.0)).alias("percentile"), "n"
    )
    ranked = long.join(ranks, [*partition, "value"]).select(*ids, "metric", "value", "percentile", "n")
    # Missing values would all meet on one join key; they only need n.
    sizes = totals.select(*partition, "n").distinct()
    missing = long.where("value IS NULL").join(sizes, partition, "left").select(
        *ids, "metric", "value", F.lit(None).cast("double").alias("percentile"), F.coalesce("n", F.lit(0)).alias("n")
    )
    return ranked.unionByName(missing)


def percentile_rank(pool: DataFrame, metric: str = "np_goals_per90") -> DataFrame:
    """player_id, value and percentile of one metric within the pool."""
    return long_percentiles(pool, [metric]).select("player_id", "value", "percentile")


def pool_percentiles(pool: DataFrame, metrics: Sequence[str] = CHART_METRICS, pool_keys: Sequence[str] = ()) -> DataFrame:
    """Each metric's value and ``{metric}_percentile`` per pool member."""
    long = long_percentiles(pool, metrics, pool_keys)
    ids = [*pool_keys, "player_id"]
    wide = long.groupBy(*ids).pivot("metric", list(metrics)).agg(
        F.first("value").alias("value"), F.first("percentile").alias("percentile")
    )
    return wide.select(
        *ids,
        *[F.col(f"{m}_value").alias(m) for m in metrics],
        *[F.col(f"{m}_percentile").alias(f"{m}_percentile") for m in metrics],
    )


def all_group_percentiles(
    player_season_by_competition: DataFrame,
    floor: float = DEFAULT_FLOOR,
    metrics: Sequence[str] = CHART_METRICS,
) -> DataFrame:
    """Every chart metric ranked within every (competition, season, group) pool."""
    pools = all_pools(player_season_by_competition, floor)
    keys = ["competition_id", "season_id", "position_group"]
    long = long_percentiles(pools, metrics, keys)
    return long.select(
        "competition_id", "season_id", "player_id", "metric", "position_group", "value", "percentile", "n"
    )


def category_enrichment(chart_metrics: DataFrame, categories: DataFrame) -> DataFrame:
    """Chart metrics with category label and colour, in configured order.

    Fails naming the key when a metric's category is not configured. Both
    inputs are configuration tables of a dozen rows, so the global ordering
    window runs on a handful of rows.
    """
    cats = categories.select(
        "category_key",
        F.col("label").alias("category_label"),
        "color",
        F.col("ordinal").alias("category_ordinal"),
    )
    joined = chart_metrics.join(F.broadcast(cats), "category_key", "left")
    checked = joined.withColumn(
        "category_label",
        F.when(
            F.col("category_ordinal").isNull(),
            F.raise_error(F.concat(F.lit("unknown category key: "), F.coalesce(F.col("category_key"), F.lit("null")))),
        ).otherwise(F.col("category_label")),
    )
    order = Window.orderBy("category_ordinal", "ordinal", "metric")
    return checked.select(
        F.row_number().over(order).cast("int").alias("seq"),
        "metric",
        "label",
        "category_key",
        "category_label",
        "color",
        F.col("ordinal").alias("metric_ordinal"),
        F.col("higher_is_better"),
    )


PROFILE_ROW_SCHEMA = (
    "ordinal int, metric string, column string, category string, category_key string, value double, percentile double"
)


def player_id_by_name(pool: DataFrame, name: str) -> int:
    """The lowest player_id whose name is exactly ``name``; ``KeyError`` if none."""
    row = pool.where(F.col("player") == F.lit(name)).agg(F.min("player_id")).first()
    if row is None or row[0] is None:
        raise KeyError(f"{name!r} is not in the comparison pool")
    return int(row[0])


def player_profile_rows(pool: DataFrame, player_id: int, enriched_metrics: DataFrame) -> DataFrame:
    """One pool player's chart metrics in chart order, ranked over the whole
    pool first; raises ``KeyError`` when the player is not in the pool."""
    if pool.where(F.col("player_id") == F.lit(player_id)).limit(1).count() == 0:
        raise KeyError(f"player {player_id} is not in the comparison pool")
    metrics = [r["metric"] for r in enriched_metrics.select("metric").collect()]
    long = long_percentiles(pool, metrics).where(F.col("player_id") == F.lit(player_id))
    return (
        long.join(F.broadcast(enriched_metrics), "metric")
        .select(
            F.col("metric_ordinal").alias("ordinal"),
            F.col("label").alias("metric"),
            F.col("metric").alias("column"),
            F.col("category_label").alias("category"),
            "category_key",
            "value",
            "percentile",
        )
        .orderBy("ordinal")
    )


def per90_leaderboard(
    player_season: DataFrame, metric: str = "np_goals_per90", floor: float = DEFAULT_FLOOR, k: int = 5
) -> DataFrame:
    """Top ``k`` players above the minutes floor by one rate (ties by player_id)."""
    if metric not in CHART_METRICS:
        raise ValueError(f"unknown chart metric: {metric}")
    candidates = player_season.where((F.col("minutes") >= F.lit(floor)) & F.col(metric).isNotNull())
    top = candidates.select("player_id", "player", "minutes", F.col(metric).alias("value")).orderBy(
        F.desc("value"), F.asc("player_id")
    ).limit(k)
    order = Window.orderBy(F.desc("value"), F.asc("player_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "player_id", "player", "minutes", "value")
