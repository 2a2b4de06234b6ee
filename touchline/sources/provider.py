"""A second provider's season stat tables: two-level headers, raw cell rows,
the merged per-player table and the metric coverage audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.sqltext import sql_string

ROW_KEYS = ("league", "season", "team", "player")
# Merge order: later tables only add columns the earlier ones lack.
TABLE_ORDER = ("standard", "shooting", "misc")
# Leaf headers the chart needs from the provider, by kind; the merge goes ahead
# only when the standard table carries all of them.
WANTED_LEAVES = {
    "expected": ("xG", "npxG", "xAG"),
    "progression": ("PrgC", "PrgP", "PrgR"),
}
GROUP_HINTS = {"expected": "expected", "progression": "progress"}
GATE_TABLE = "standard"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^\\\\s+|\\\\s+$', '')"


def _dropped(col: str) -> str:
    return f"({_strip(col)} = '' OR lower({_strip(col)}) LIKE 'unnamed%')"


def flatten_stat_headers(headers: DataFrame) -> DataFrame:
    """Snake-case column names from (group, stat) headers, marking repeats.

    Blank and ``Unnamed`` levels are dropped and the rest joined with a space;
    then '%' becomes ' pct', '+' ' plus ', '/' and '-' spaces, and words are
    lower-cased and joined by '_'. ``keep`` marks the first column of each
    name within its table.
    """
    joined = (
        f"CASE WHEN {_dropped('header_group')} AND {_dropped('header_stat')} "
        f"THEN concat(header_group, ' ', header_stat) "
        f"ELSE concat_ws(' ', CASE WHEN NOT {_dropped('header_group')} THEN {_strip('header_group')} END, "
        f"CASE WHEN NOT {_dropped('header_stat')} THEN {_strip('header_stat')} END) END"
    )
    spaced = f"replace(replace(replace(replace({_strip(joined)}, '%', ' pct'), '+', ' plus '), '/', ' '), '-', ' ')"
    words = f"lower({_strip(spaced)})"
    name = f"CASE WHEN {words} = '' THEN '' ELSE array_join(split({words}, '\\\\s+'), '_') END"
    named = headers.select("stat_table", "col_pos", F.expr(name).alias("name"))
    first = F.row_number().over(Window.partitionBy("stat_table", "name").orderBy("col_pos"))
    return named.withColumn("keep", first == 1)


def metric_coverage_audit(headers: DataFrame) -> DataFrame:
    """Which wanted leaves each provider table supplies, and the merge gate.

    One aggregation per table computes every flag, and the rows per wanted
    leaf come from exploding a fixed array, so no table is paired with a
    separate list of leaves.
    """
    flags = []
    for kind, leaves in WANTED_LEAVES.items():
        for leaf in leaves:
            flags.append(f"max(header_stat = {sql_string(leaf)}) AS `found_{leaf}`")
        flags.append(f"max(lower(header_group) LIKE {sql_string('%' + GROUP_HINTS[kind] + '%')}) AS `group_{kind}`")
    per_table = headers.groupBy("stat_table").agg(*[F.expr(f) for f in flags])
    all_found = " AND ".join(f"`found_{leaf}`" for leaves in WANTED_LEAVES.values() for leaf in leaves)
    entries = ", ".join(
        f"named_struct('wanted', {sql_string(leaf)}, 'found', `found_{leaf}`, 'group_present', `group_{kind}`)"
        for kind, leaves in WANTED_LEAVES.items()
        for leaf in leaves
    )
    return per_table.select(
        "stat_table", F.expr(f"({all_found}) AS gate"), F.expr(f"inline(array({entries}))")
    ).select("stat_table", "wanted", "found", "group_present", "gate")


def merge_gate_open(audit: DataFrame) -> DataFrame:
    """One row: whether the standard table carries every wanted leaf."""
    return audit.where(F.col("stat_table") == GATE_TABLE).agg(F.coalesce(F.min("gate"), F.lit(False)).alias("proceed"))


def merge_provider_stat_tables(
    headers: DataFrame, rows: DataFrame, names: Sequence[str], table_order: Sequence[str] = TABLE_ORDER
) -> DataFrame:
    """One wide row per (league, season, team, player) from the stat tables.

    ``names`` lists the output columns in order (the flattened header names,
    first table first); each comes from the first table in ``table_order``
    that has it, as raw cell text. Cells are exploded once and pivoted back,
    which is one shuffle on the row keys instead of a chain of outer joins.
    Names equal to a row key are left to the key. A player with no cell of
    their own in any column still has a row.
    """
    flat = flatten_stat_headers(headers).where("keep").select("stat_table", "col_pos", "name")
    rank = F.expr(
        "CASE stat_table " + " ".join(f"WHEN {sql_string(t)} THEN {i}" for i, t in enumerate(table_order))
        + f" ELSE {len(table_order)} END"
    )
    owner = flat.withColumn("table_rank", rank).withColumn(
        "owner_rank", F.min("table_rank").over(Window.partitionBy("name"))
    ).where("table_rank = owner_rank").select("stat_table", "col_pos", "name")
    cells = rows.select(*ROW_KEYS, "stat_table", F.posexplode_outer("cells").alias("col_pos", "cell"))
    owned = cells.join(owner, ["stat_table", "col_pos"], "left")
    columns = [n for n in names if n not in ROW_KEYS]
    return owned.groupBy(*ROW_KEYS).pivot("name", columns).agg(F.first("cell"))


def merged_column_names(headers: DataFrame, table_order: Sequence[str] = TABLE_ORDER) -> list[str]:
    """The merged table's column names in order; a header catalogue of a few
    dozen rows per table, read once to fix the pivot's output schema."""
    flat = flatten_stat_headers(headers).where("keep")
    rank = {t: i for i, t in enumerate(table_order)}
    seen: dict[str, tuple[int, int]] = {}
    for r in flat.select("stat_table", "col_pos", "name").collect():
        key = (rank.get(r["stat_table"], len(table_order)), r["col_pos"])
        if r["name"] not in seen or key < seen[r["name"]]:
            seen[r["name"]] = key
    return [n for n, _ in sorted(seen.items(), key=lambda kv: kv[1])]


def _contains_ci(col: str, lowered_text: str):
    return F.expr(f"contains(lower({col}), {sql_string(lowered_text)})")


def multi_field_player_lookup(merged: DataFrame, player: str, team: str = "", league: str = "", nearby: int = 40) -> DataFrame:
    """Find a player by player, team and league text (case-insensitive
    substrings), falling back to the player text alone, then to up to
    ``nearby`` sorted names sharing the player text's first character.

    The three stages are evaluated together and only the first non-empty
    stage is kept.
    """
    p, t, lg = player.lower(), team.lower(), league.lower()
    keys = merged.select(*ROW_KEYS)
    stage1 = keys.where(_contains_ci("player", p) & _contains_ci("team", t) & _contains_ci("league", lg)).withColumn("stage", F.lit(1))
    stage2 = keys.where(_contains_ci("player", p)).withColumn("stage", F.lit(2))
    initial = p[:1]
    stage3 = (
        keys.select("player").distinct()
        .where(F.expr(f"startswith(lower(player), {sql_string(initial)})"))
        .orderBy("player").limit(nearby)
        .select(
            F.lit(None).cast("string").alias("league"), F.lit(None).cast("string").alias("season"),
            F.lit(None).cast("string").alias("team"), "player", F.lit(3).alias("stage"),
        )
    )
    hits = stage1.unionByName(stage2).unionByName(stage3)
    first_stage = hits.agg(F.min("stage").alias("first_stage"))
    return hits.join(F.broadcast(first_stage), F.col("stage") == F.col("first_stage")).select(
        F.col("stage").cast("int").alias("stage"), "league", "season", "team", "player"
    )
