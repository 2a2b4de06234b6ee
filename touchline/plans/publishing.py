"""Publishing jobs: slugs, manifests, profile documents and their files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import names as N
from touchline.operators import publish as P
from touchline.operators import ranking as R
from touchline.plans import ranking as RP
from touchline.plans.common import (
    COMPETITION_KEYS, all_competition_pools, chosen_competition, competition_pool, competitions, run_time,
)
from touchline.sources.documents import read_published_profiles as read_profiles
from touchline.sources.documents import read_document_files, write_documents
from touchline.sources.event_store import path_exists
from touchline.storage import new_run_dir, read_table, replace_table, shared_dir

FOLDER_SCOPE = [*COMPETITION_KEYS, "folder", "league", "season"]
POOL_KEYS = [*COMPETITION_KEYS, "position_group"]


def unique_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique file slugs for the default pool, in player_id order."""
    return N.unique_slugs(RP.peer_pool(spark, tables_dir))


def search_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default pool's search manifest rows, sorted by name."""
    pool = RP.peer_pool(spark, tables_dir)
    slugged = pool.join(N.unique_slugs(pool).select("player_id", "slug"), "player_id")
    return P.search_manifest_rows(slugged, []).drop("player_id")


def player_name_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search-box queries matched to manifest players."""
    return N.player_name_search(read_table(spark, tables_dir, "name_queries"), search_manifest(spark, tables_dir))


def competition_manifests(
    spark: SparkSession, tables_dir: str, group: str = R.DEFAULT_GROUP, floor: float = R.DEFAULT_FLOOR
) -> DataFrame:
    """Every competition and season's manifest rows at once."""
    pools = all_competition_pools(spark, tables_dir, floor).where(F.col("position_group") == group)
    slugs = N.unique_slugs(pools, COMPETITION_KEYS).select(*COMPETITION_KEYS, "player_id", "slug")
    slugged = pools.join(slugs, [*COMPETITION_KEYS, "player_id"])
    rows = P.search_manifest_rows(slugged, [*COMPETITION_KEYS, "league", "season"])
    return rows.select(*COMPETITION_KEYS, "league", "season", "ord", "name", "slug", "position", "minutes")


def _chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.category_enrichment(read_table(spark, tables_dir, "chart_metrics"), read_table(spark, tables_dir, "metric_categories"))


def earlier_documents(spark: SparkSession, tables_dir: str, root: str | None) -> DataFrame:
    """(path, body) of the documents that a run may replace: the files under
    ``root`` and, for paths without a file there, the published table."""
    published = read_table(spark, tables_dir, "published_profiles").select("path", "body")
    if root is None or not path_exists(spark, root):
        return published
    files = read_document_files(spark, root)
    return files.unionByName(published.join(files.select("path"), "path", "left_anti"))


def pool_documents(
    spark: SparkSession, tables_dir: str, pools: DataFrame, slug_order: Sequence[str], floor: float,
    when: str | None, provenance: P.Provenance, root: str | None = None,
) -> DataFrame:
    """Profile documents of the pools' members. Timestamps are carried over from
    the files under ``root`` and the published table."""
    # The pools feed slugs, ranks, pool sizes and the documents themselves; a
    # checkpoint (player grain, small) keeps that to one pass over the events.
    shared_dir(spark)
    pools = pools.checkpoint(eager=True)
    slugged = P.slugged_pool(pools, COMPETITION_KEYS, slug_order)
    earlier = earlier_documents(spark, tables_dir, root)
    carried = P.carry_over(slugged, earlier, when or run_time(spark, tables_dir))
    return P.profile_documents(
        carried, _chart(spark, tables_dir), read_table(spark, tables_dir, "metric_categories"),
        pool_keys=POOL_KEYS, floor=floor, provenance=provenance,
    )


def generated_at_carry_over(
    spark: SparkSession, tables_dir: str, competition_id: int | None = None, season_id: int | None = None,
    group: str = R.DEFAULT_GROUP, floor: float = R.DEFAULT_FLOOR, when: str | None = None,
) -> DataFrame:
    """Earlier timestamps kept where the published file holds the same name."""
    competition_id, season_id = chosen_competition(spark, tables_dir, competition_id, season_id)
    pool = competition_pool(spark, tables_dir, competition_id, season_id, group, floor)
    slugged = P.slugged_pool(pool, COMPETITION_KEYS)
    carried = P.carry_over(slugged, read_table(spark, tables_dir, "published_profiles"), when or run_time(spark, tables_dir))
    return carried.select("player_id", "slug", "generated_at", "carried")


def profile_documents(
    spark: SparkSession, tables_dir: str, competition_id: int | None = None, season_id: int | None = None,
    group: str = R.DEFAULT_GROUP, floor: float = R.DEFAULT_FLOOR,
    when: str | None = None, provenance: P.Provenance = P.Provenance(),
) -> DataFrame:
    """Version-3 profile documents of one pool, by default the Forwards of the
    busiest competition. ``when`` is the run time they carry."""
    competition_id, season_id = chosen_competition(spark, tables_dir, competition_id, season_id)
    pool = competition_pool(spark, tables_dir, competition_id, season_id, group, floor)
    docs = pool_documents(spark, tables_dir, pool, (), floor, when, provenance)
    return docs.select("player_id", "body")


def publish(
    spark: SparkSession, docs: DataFrame, root: str, work_dir: str, empty_manifests: DataFrame | None = None
) -> DataFrame:
    """Write profiles and one manifest per folder under ``root``.

    The documents are stored once as a table in ``work_dir`` so the files,
    the manifests and the returned rows all come from one computation.
    Returns the stored document rows.
    """
    stored_path = f"{work_dir}/documents"
    docs.write.parquet(stored_path)
    stored = spark.read.parquet(stored_path)
    manifests = P.manifest_documents(P.search_manifest_rows(stored, FOLDER_SCOPE), FOLDER_SCOPE)
    files = stored.select("path", "body").unionByName(manifests.select("path", "body"))
    if empty_manifests is not None:
        files = files.unionByName(empty_manifests.join(manifests.select("path"), "path", "left_anti"))
    write_documents(files, root).write.parquet(f"{work_dir}/written")
    return stored


def _competition_manifest_stub(spark: SparkSession, tables_dir: str, competition_id: int, season_id: int) -> DataFrame:
    """(path, body) of an empty manifest for one competition, written when
    its pool is empty so the folder always has an index."""
    chosen = (F.col("competition_id") == competition_id) & (F.col("season_id") == season_id)
    return P.empty_manifests(competitions(read_table(spark, tables_dir, "fixtures")).where(chosen))


def export_peer_profiles(
    spark: SparkSession, tables_dir: str, competition_id: int | None = None, season_id: int | None = None,
    group: str = R.DEFAULT_GROUP, floor: float = R.DEFAULT_FLOOR, root: str | None = None,
    when: str | None = None, provenance: P.Provenance = P.Provenance(),
) -> DataFrame:
    """Publish one pool's profiles and manifest under ``root``, replacing files
    of the same name only; without a root, into a new folder tree."""
    if competition_id is None or season_id is None:
        competition_id, season_id = chosen_competition(spark, tables_dir, competition_id, season_id)
    pool = competition_pool(spark, tables_dir, competition_id, season_id, group, floor)
    docs = pool_documents(spark, tables_dir, pool, (), floor, when, provenance, root)
    work = new_run_dir(spark, "export")
    stub = _competition_manifest_stub(spark, tables_dir, competition_id, season_id)
    stored = publish(spark, docs, root or f"{work}/published", work, empty_manifests=stub)
    return stored.select("player_id", "slug", "path", "generated_at", "body")


def write_profile_documents(
    spark: SparkSession, tables_dir: str, competition_id: int | None = None, season_id: int | None = None,
    group: str = R.DEFAULT_GROUP, floor: float = R.DEFAULT_FLOOR, root: str | None = None,
    when: str | None = None, provenance: P.Provenance = P.Provenance(),
) -> DataFrame:
    """Profiles and manifest written under exact names; (path, bytes) of every
    file written, under ``root`` or in a new folder tree without one."""
    competition_id, season_id = chosen_competition(spark, tables_dir, competition_id, season_id)
    pool = competition_pool(spark, tables_dir, competition_id, season_id, group, floor)
    docs = pool_documents(spark, tables_dir, pool, (), floor, when, provenance, root)
    work = new_run_dir(spark, "write")
    stub = _competition_manifest_stub(spark, tables_dir, competition_id, season_id)
    publish(spark, docs, root or f"{work}/published", work, empty_manifests=stub)
    return spark.read.parquet(f"{work}/written")


def export_all_competitions(
    spark: SparkSession, tables_dir: str, floor: float = R.DEFAULT_FLOOR, root: str | None = None,
    when: str | None = None, provenance: P.Provenance = P.Provenance(),
) -> DataFrame:
    """Profiles and manifests of every competition, season and group in one
    run, under ``root`` or in a new folder tree."""
    pools = all_competition_pools(spark, tables_dir, floor)
    docs = pool_documents(spark, tables_dir, pools, ("position_group",), floor, when, provenance, root)
    work = new_run_dir(spark, "export-all")
    stored = publish(spark, docs, root or f"{work}/published", work)
    return stored.select(*COMPETITION_KEYS, "position_group", "player_id", "path", "generated_at")


def read_published_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published search manifests as one row per listed player."""
    from touchline.sources.documents import read_published_manifests as read_manifests

    return read_manifests(read_table(spark, tables_dir, "published_profiles"))


def read_published_profiles(spark: SparkSession, tables_dir: str, slug: str | None = None) -> DataFrame:
    """Published profiles as one row per player and metric."""
    return read_profiles(read_table(spark, tables_dir, "published_profiles"), slug)


def refresh_season(
    spark: SparkSession, tables_dir: str, competition_id: int | None = None, season_id: int | None = None,
    group: str = R.DEFAULT_GROUP, floor: float = R.DEFAULT_FLOOR,
    store_dir: str | None = None, root: str | None = None,
    when: str | None = None, provenance: P.Provenance = P.Provenance(),
) -> DataFrame:
    """Season refresh end to end: events (committed table or ingest), the
    player-season table, the pool and its published profiles and manifest.
    Returns n_players, n_files and the manifest path.

    Loaded events and the player-season table go to ``store_dir`` and published
    files under ``root``; later calls with the same folders build on them. Without
    them each call writes into a new folder.
    """
    from touchline.operators import metrics as M
    from touchline.operators.digest import event_digest
    from touchline.operators.ingest import ensure_events
    from touchline.sources.event_store import EventStore
    from touchline.sources.events import EVENTS_TABLE
    from touchline.storage import table_path

    competition_id, season_id = chosen_competition(spark, tables_dir, competition_id, season_id)
    work = new_run_dir(spark, "refresh")
    fixtures = read_table(spark, tables_dir, "fixtures")
    store = EventStore(committed=table_path(tables_dir, EVENTS_TABLE), increments=f"{store_dir or work}/increments")
    events = ensure_events(spark, store, fixtures, read_table(spark, tables_dir, "raw_event_files"), competition_id, season_id)
    scope = fixtures.where((F.col("competition_id") == competition_id) & (F.col("season_id") == season_id)).select("match_id").distinct()
    season_events = events.join(scope, "match_id", "left_semi")
    player_season = replace_table(M.player_season_from_digest(event_digest(season_events)), f"{store_dir or work}/player_season")
    names = competitions(fixtures).where((F.col("competition_id") == competition_id) & (F.col("season_id") == season_id))
    pool = (
        R.peer_pool(player_season, group, floor)
        .withColumn("competition_id", F.lit(competition_id).cast("bigint"))
        .withColumn("season_id", F.lit(season_id).cast("bigint"))
        .join(F.broadcast(names), COMPETITION_KEYS)
    )
    docs = pool_documents(spark, tables_dir, pool, (), floor, when, provenance, root)
    manifest = _competition_manifest_stub(spark, tables_dir, competition_id, season_id)
    stored = publish(spark, docs, root or f"{work}/published", work, empty_manifests=manifest)
    n_players = stored.count()
    manifest_path = manifest.first()["path"]
    return spark.createDataFrame([(n_players, n_players + 1, manifest_path)], "n_players bigint, n_files bigint, manifest string")
