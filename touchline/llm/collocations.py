"""Phrases whose words occur together far more often than apart.

The texts of a language form a weighted de Bruijn graph. Its edges are the longest
phrases looked at, each joining the phrase without its last word to the one without
its first, and weigh as much as they occur. Only edges are counted from the texts:
a shorter phrase occurs as often as edges leave it, and once more for each piece
that ends before the edge would. Where a phrase always goes on the same way it lies
on a path without branches, and the path is compacted: only its longest phrase stays.

Texts are cut between two words that do not meet often enough for any phrase to
hold both. The pairs are counted by hash, and a bitmap of fixed size tells tasks
which ones may be frequent. It lets some rare pairs through, which costs a little
time and changes no count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import slices
from touchline.storage import shared_dir

MOST_WORDS = 5
LEAST_COUNT = 100
PHRASES = 2000
UNKNOWN = "und"

#: Lower-cases A-Z and turns whatever ends a piece into a full stop, which no word holds.
MARKED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 10)
END = b"."
SLICE_BYTES = 1 << 20
#: Entries that a task tallies before it hands them on.
TALLIED = 1 << 19
PAIR_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: The bitmap of frequent pairs has 2**27 bits (16 MB), in rows of 2**15.
BITMAP_BITS = 27
ROW_BITS = 15


class WordHashes(dict):
    """The hash of each word, remembered; zero for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > TALLIED:
            self.clear()
        self[word] = found = 0 if word == END else xxh64_intdigest(word) | 1
        return found


def word_slices(batches: Iterable[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, list[bytes], int]]:
    """Language, words and piece ends of stretches of text, and how many of them
    are new; up to ``overlap`` more follow, which the next stretch starts with."""
    for batch in slices(batches):
        texts = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts[lang].append(text)
        for lang, together in texts.items():
            text, start, held = END.join(together), 0, []
            while start >= 0:
                # Words hold no space, so none is cut here.
                end = text.find(b" ", start + SLICE_BYTES)
                part = text[start:] if end < 0 else text[start:end]
                words = held + part.translate(MARKED).replace(END, b" . ").split()
                new = len(words) if end < 0 else max(0, len(words) - overlap)
                yield lang, words, new
                held, start = words[new:], end


def pair_hashes(lang: str, words: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every two neighbours in a language, and whether both are words of one piece."""
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = word[:-1] * PAIR_FACTORS[0] + word[1:] * PAIR_FACTORS[1] + np.uint64(hashes[lang.encode()])
    return pairs, (word[:-1] != 0) & (word[1:] != 0)


def frequent_pairs(texts: DataFrame, least_count: int) -> bytes:
    """A bitmap with a bit for the hash of each pair of neighbours that occurs
    ``least_count`` times, and for few others."""

    def tallied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0
        for lang, words, new in word_slices(batches, 1):
            pairs, joined = pair_hashes(lang, words, hashes)
            held.append(pairs[:new][joined[:new]])
            size += len(held[-1])
            if size > 4 * TALLIED:
                yield counted(held)
                held, size = [], 0
        if size:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    often = texts.mapInArrow(tallied, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    bit = F.shiftrightunsigned("pair", 64 - BITMAP_BITS)
    rows = often.groupBy(F.shiftright(bit, ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit((1 << ROW_BITS) - 1))).alias("bits"))
    bitmap = np.zeros((1 << BITMAP_BITS - ROW_BITS, 1 << ROW_BITS - 3), np.uint8)
    # At most 4,096 rows of 4 KB, however large the texts are.
    for row, bits in rows.toLocalIterator():
        bitmap[row] = np.frombuffer(bits, np.uint8)
    return bitmap.tobytes()


def longest_phrases(texts: DataFrame, most_words: int, least_count: int) -> DataFrame:
    """lang, phrase and n: for every word, the phrase of up to ``most_words`` words
    that starts with it, ended early where its piece ends or two words rarely meet."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_pairs(texts, least_count))

    def tallied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tally = WordHashes(), defaultdict(Counter)
        bitmap = np.frombuffer(frequent.value, np.uint8)
        for lang, words, new in word_slices(batches, most_words - 1):
            pairs, joined = pair_hashes(lang, words, hashes)
            bit = pairs >> np.uint64(64 - BITMAP_BITS)
            joined &= (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            length = np.ones(len(words), np.int64)
            for _ in range(most_words - 1):
                length[:-1] = 1 + joined * length[1:]
            length = length[:new]
            counts = tally[lang]
            counts.update(compress(words, length == 1))
            longer = np.flatnonzero(length > 1)
            counts.update(b" ".join(words[i:i + n]) for i, n in zip(longer.tolist(), length[longer].tolist()))
            if len(counts) > TALLIED:
                yield handed_on(lang, tally.pop(lang))
        for lang, counts in tally.items():
            yield handed_on(lang, counts)

    def handed_on(lang: str, counts: Counter) -> pa.RecordBatch:
        counts.pop(END, None)
        columns = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    found = texts.mapInArrow(tallied, "lang string, phrase binary, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).withColumn("phrase", F.col("phrase").cast("string"))


def words_in(phrase: str) -> str:
    return f"(1 + length({phrase}) - length(replace({phrase}, ' ', '')))"


def mine_collocations(documents: DataFrame, most_words: int = MOST_WORDS, least_count: int = LEAST_COUNT, phrases: int = PHRASES) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's best phrases.

    Pieces of text end at any of ``.,;:!?`` and at line breaks; words are what
    spaces and tabs part, with A-Z in lower case. A phrase of two or more words
    that occurs ``a`` times is cut where its parts, which occur ``l`` and ``r``
    times, explain it best: its score is the lowest of 1000 * a * n / (l * r)
    over all cuts, rounded down, with n the words of the language, and the
    earliest of equal cuts is shown. Phrases that always occur within one longer
    phrase are left out. Equal scores are ranked by a, then by the phrase's bytes.

    Null and empty texts count nothing, documents without lang are a language
    ``und``, and repeated rows count each time. Columns besides text and lang are
    ignored.
    """
    shared_dir(documents.sparkSession)
    texts = documents.where("text IS NOT NULL").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary"))
    edges = longest_phrases(texts, most_words, least_count).checkpoint()
    # What leaves a phrase and what ends with it: all edges that start with it.
    starts = edges.select("lang", "n", "phrase", F.expr(f"explode(sequence(1, {words_in('phrase')}))").alias("words"))
    flow = starts.groupBy("lang", "words", F.expr("substring_index(phrase, ' ', words)").alias("phrase")).agg(F.sum("n").alias("a"))
    frequent = flow.where(F.col("a") >= least_count).checkpoint()

    # A phrase that a longer one always contains is continued by one word just as often.
    within = F.expr("explode(array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words)))").alias("phrase")
    compacted = frequent.where("words > 1").join(frequent.where("words > 2").select("lang", within, "a"), ["lang", "phrase", "a"], "left_anti")

    cuts = compacted.withColumn("k", F.expr("explode(sequence(1, words - 1))")).selectExpr(
        "lang", "phrase", "a", "k", "substring_index(phrase, ' ', k) AS first_part", "substring_index(phrase, ' ', k - words) AS rest"
    )
    firsts = frequent.select("lang", F.col("phrase").alias("first_part"), F.col("a").alias("l"))
    rests = frequent.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    score = F.expr("(1000 * CAST(a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.join(firsts, ["lang", "first_part"]).join(rests, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    found = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # Each part of a language keeps its best, so that no task ranks all phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= phrases)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= phrases)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
