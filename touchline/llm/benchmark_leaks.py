"""Benchmark items that documents contain, by MinHash containment search.

A document that leaks an item is mostly much longer than it, so their overall
similarity says little; what counts is the share of the item's word shingles
that the document contains. Items are partitioned by size. Each size class has
a sketch length, the number of least shingle hashes kept of an item, chosen so
that a document with enough of the item's shingles must hold one of the sketch:
the search misses nothing. Documents it proposes are verified by exact
containment of the shingles' words. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.storage import new_run_dir

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: these scripts have
#: no space between words. Ranges, since looking up each character's script takes long.
UNSPACED = r"[\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3041-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"
#: An item with fewer words than a shingle is looked for inside documents if it
#: has so many letters for each word that it lacks. Others are everyday phrases.
LETTERS_PER_MISSING_WORD = 8
SHORT = f"size(words) BETWEEN 1 AND {SHINGLE_WORDS - 1}"


def telling(letters: int) -> str:
    """Whether a short item is looked for inside documents."""
    return f"({SHORT} AND length(array_join(words, '')) >= {letters} * ({SHINGLE_WORDS} - size(words)))"


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits; each character of
    a script without spaces is a word."""
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    return F.array_remove(F.split(F.lower(spaced), r"[^\p{L}\p{M}\p{N}]+"), "")


def shingles(words: str, shape: str) -> Column:
    """``shape`` of every ``SHINGLE_WORDS`` consecutive items (``s``) of an
    array column; fewer words are one shingle and no words none."""
    last = f"size({words}) - {SHINGLE_WORDS - 1}"
    each = shape.format(s=f"slice({words}, i, {SHINGLE_WORDS})")
    return F.expr(f"if(size({words}) > 0, transform(sequence(1, greatest({last}, 1)), i -> {each}), array())")


def short_passages(n_words: int) -> Column:
    """Hashes of every ``n_words`` consecutive ``words``, unlike those of shingles."""
    return F.expr(f"if(size(words) >= {n_words}, transform(sequence(1, size(words) - {n_words - 1}), i -> xxhash64(slice(words, i, {n_words}), true)), array())")


def not_searched(items: DataFrame, letters: int = LETTERS_PER_MISSING_WORD) -> DataFrame:
    """item_id of the items that are not looked for inside longer documents:
    those without words and those too short to be telling."""
    words = items.select("item_id", F.coalesce(plain_words(F.col("text")), F.array().cast("array<string>")).alias("words"))
    return words.where(f"size(words) = 0 OR {SHORT} AND NOT {telling(letters)}").select("item_id")


def item_sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT, letters: int = LETTERS_PER_MISSING_WORD) -> DataFrame:
    """(shingle_hash, item_id): the least hashes of every item.

    Of n shingles a match may miss (1 - min_containment) * n, so one more than
    that, taken for the largest n of the size class, can't all be missing.
    """
    hashes = F.when(F.expr(telling(letters)), F.array(F.expr("xxhash64(words, true)"))).otherwise(shingles("words", "xxhash64({s})"))
    hashed = items.select("item_id", F.sort_array(F.array_distinct(hashes)).alias("hashes")).where("size(hashes) > 0")
    class_size = F.pow(F.lit(2.0), F.ceil(F.log2(F.size("hashes"))))
    length = (F.floor((1 - min_containment) * class_size + 1e-9) + 1).cast("int")
    return hashed.select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("shingle_hash"))


def find_leaks(
    documents: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT, letters: int = LETTERS_PER_MISSING_WORD
) -> DataFrame:
    """doc_id, item_id and containment of every document that contains at least
    ``min_containment`` of an item's distinct word shingles.

    Case and punctuation don't count. An item of fewer words than a shingle has
    to be contained whole; one that ``not_searched`` lists matches only a
    document that consists of those words. With 0 for ``letters`` every item with a
    word is looked for everywhere. Null and empty texts and documents without
    doc_id match nothing. Repeated rows give one result, with the highest containment
    among rows of the same ids. Other columns are ignored.
    """
    texts = documents.where("text IS NOT NULL").select("doc_id", plain_words(F.col("text")).alias("words"))
    wanted = items.where("text IS NOT NULL").select("item_id", plain_words(F.col("text")).alias("words"))
    # At most one length for each number of words below a shingle's.
    short = wanted.where(telling(letters)).select(F.size("words").alias("n")).distinct().collect()
    hashes = F.concat(shingles("words", "xxhash64({s})"), *(short_passages(r["n"]) for r in short))
    spark = documents.sparkSession
    # The planner broadcasts the sketches if the items' size allows it. Candidates
    # are written, so that it knows their size too: few ones go to the texts.
    candidates = (
        texts.select("doc_id", F.explode(hashes).alias("shingle_hash"))
        .join(item_sketches(wanted, min_containment, letters), "shingle_hash")
        .select("doc_id", "item_id").distinct()
    )
    path = new_run_dir(spark, "leak-candidates")
    candidates.write.parquet(path)
    parts = wanted.select("item_id", F.array_distinct(shingles("words", "concat(' ', array_join({s}, ' '), ' ')")).alias("parts"))
    held = F.expr("size(filter(parts, p -> contains(line, p))) / size(parts)")
    return (
        documents.where("text IS NOT NULL").select("doc_id", "text")
        .join(spark.read.schema(candidates.schema).parquet(path), "doc_id")
        .select("doc_id", "item_id", F.concat(F.lit(" "), F.array_join(plain_words(F.col("text")), " "), F.lit(" ")).alias("line"))
        .join(parts, "item_id")
        .select("doc_id", "item_id", held.alias("containment"))
        .where(F.col("containment") >= min_containment - 1e-9)
        .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
    )
