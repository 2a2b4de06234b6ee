"""Players of a second provider linked to the player ids of the match events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import slug
from touchline.sources.fixtures import latest_listings
from touchline.storage import shared_dir

#: How a name can match, best first.
KINDS = ("exact", "folded", "partial")
ROW = ["league", "season", "team", "player"]
SQUAD = ["competition", "season", "team"]


def squads(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """competition, season code, team, player_id and name: every spelling that a
    player's events show for a team. '2023/2024' has the code '2324'."""
    names = latest_listings(fixtures.select("match_id", "competition_name", "season_name", "last_updated")).select(
        "match_id", F.col("competition_name").alias("competition"), F.expr("array_join(transform(split(season_name, '/'), y -> right(y, 2)), '')").alias("season")
    )
    spelled = events.where("player_id IS NOT NULL AND player IS NOT NULL").select("match_id", "team", "player_id", F.col("player").alias("name")).distinct()
    return spelled.join(names, "match_id").select(*SQUAD, "player_id", "name").distinct()


def link_provider_players(provider_rows: DataFrame, events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """For every player of the provider's tables: how the name matches a player of
    the same team, competition and season, how many match so, and the player_id
    if there is only one.

    Names match as they are, or without case, accents and padding, or when all
    words of one occur in the other. For the last, one word of the shorter name
    looks up the names that hold it; which word doesn't matter, since all must
    occur, and the longest is the rarest as a rule.
    """
    shared_dir(events.sparkSession)

    def prepared(rows: DataFrame, name: str) -> DataFrame:
        """With the folded name, its words and the longest of them."""
        folded = rows.withColumn("base", slug(F.col(name))).withColumn("words", F.when(F.col("base") != "", F.split("base", "_")))
        return folded.withColumn("word", F.expr("array_max(transform(words, w -> struct(length(w) AS size, w))).w")).checkpoint()

    rows = prepared(provider_rows.select(*ROW).distinct().withColumn("competition", F.expr("substring(league, locate('-', league) + 1)")), "player")
    known = prepared(squads(events, fixtures), "name")
    theirs = known.select(*SQUAD, "player_id", "name", F.col("base").alias("known_base"), F.col("words").alias("known_words"), F.col("word").alias("known_word"))

    def found(hits: DataFrame, kind: str) -> DataFrame:
        return hits.select(*ROW, "player_id", F.lit(KINDS.index(kind)).alias("kind"))

    by_text = rows.join(theirs.withColumn("player", F.col("name")), [*SQUAD, "player"])
    by_base = rows.where("base <> ''").join(theirs.withColumn("base", F.col("known_base")), [*SQUAD, "base"])
    within_theirs = rows.join(theirs.withColumn("word", F.explode(F.array_distinct("known_words"))), [*SQUAD, "word"]).where("size(array_except(words, known_words)) = 0")
    within_ours = rows.withColumn("known_word", F.explode(F.array_distinct("words"))).join(theirs, [*SQUAD, "known_word"]).where("size(array_except(known_words, words)) = 0")
    hits = found(by_text, "exact").union(found(by_base, "folded")).union(found(within_theirs, "partial")).union(found(within_ours, "partial"))

    counted = hits.groupBy(*ROW, "kind").agg(F.count_distinct("player_id").alias("n"), F.min("player_id").alias("player_id"))
    best = counted.groupBy(*ROW).agg(F.min(F.struct("kind", "n", "player_id")).alias("best"))
    kinds = F.array(*map(F.lit, KINDS))
    return rows.select(*ROW).join(best, ROW, "left").select(
        *ROW, F.coalesce(F.get(kinds, F.col("best.kind")), F.lit("none")).alias("match_kind"), F.coalesce("best.n", F.lit(0)).cast("long").alias("n_candidates"),
        F.when(F.col("best.n") == 1, F.col("best.player_id")).alias("player_id"),
    )
