"""Token counts of whole texts through two tiers of remembered pre-tokens.

A byte-level tokenizer never joins text across the start of a run of white
space, so a text's count is the sum over its space-delimited pre-tokens. The
lengths of frequent ones are broadcast once as a compact table; a worker encodes
the others on first sight and keeps them in a cache for all its tasks. Nothing
but the counted rows leaves a task, so no pre-token is ever shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import slices
from touchline.llm.bpe import read_tokenizer, shared_encoder

CACHE_ENTRIES = 600_000
FREQUENT_ENTRIES = 65_536
FREQUENT_FROM_ROWS = 2_000


def pre_tokens(text: str) -> list[str]:
    """The text cut before each space (dropped) and each line feed (kept)."""
    return text.replace("\n", " \n").split(" ")


def depends_on_neighbours(piece: str) -> bool:
    """Whether a pre-token lies in a longer run of white space, whose tokens
    can't be told from the piece alone."""
    return not piece or piece[-1].isspace() or piece[0].isspace() and (piece[0] != "\n" or piece[1].isspace())


class PreTokenCounter:
    """Counts tokens by summing remembered pre-token lengths.

    ``frequent`` stays for good. Other lengths are dropped together once
    ``cache_entries`` of them have gathered, which bounds a worker's memory.
    """

    def __init__(self, content: str, frequent: dict[str, int] | None = None, cache_entries: int = CACHE_ENTRIES):
        self.encoder = shared_encoder(content)
        self.cache_entries = cache_entries
        self.lengths: dict[str, int | None] = {}
        self.keep(frequent or {})

    def keep(self, frequent: dict[str, int]) -> None:
        """Take another table of frequent pre-tokens; the cache stays."""
        self.frequent = frequent
        self.limit = len(frequent) + self.cache_entries
        self.lengths.update(frequent)

    def learn(self, cut: list[list[str]]) -> None:
        if len(self.lengths) > self.limit:
            self.lengths = dict(self.frequent)
        known, count = self.lengths, self.encoder.count
        for piece in set().union(*cut).difference(known):
            known[piece] = None if depends_on_neighbours(piece) else count(piece if piece[0] == "\n" else f" {piece}")

    def counts(self, texts: list[str]) -> list[int]:
        if not self.encoder.by_pattern:
            return [self.encoder.count(t) for t in texts]
        cut = [pre_tokens(t) for t in texts]
        first = [self.encoder.count(c.pop(0)) for c in cut]
        self.learn(cut)
        found = []
        for text, start, rest in zip(texts, first, cut):
            try:
                found.append(start + sum(map(self.lengths.__getitem__, rest)))
            except TypeError:  # a None among the lengths
                found.append(self.encoder.count(text))
        return found


@lru_cache(maxsize=1)
def worker_counter(content: str) -> PreTokenCounter:
    """The counter of this worker, whose cache serves all its tasks. Tasks refer
    to a cached function by its name, so each worker makes one counter."""
    return PreTokenCounter(content)


def frequent_pre_tokens(documents: DataFrame, content: str, rows: int = FREQUENT_FROM_ROWS, entries: int = FREQUENT_ENTRIES) -> dict[str, int]:
    """Lengths of the pre-tokens most frequent in about ``rows`` texts, chosen
    by a hash of doc_id.

    The table only saves work: counts don't depend on what it holds.
    """

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                seen.update(pre_tokens(text)[1:])
        pieces = [p for p, n in seen.most_common(entries) if n > 1 and not depends_on_neighbours(p)]
        counter = PreTokenCounter(content)
        counter.learn([pieces])
        yield pa.RecordBatch.from_pydict({"piece": pieces, "n": [counter.lengths[p] for p in pieces]}, pa.schema([("piece", pa.string()), ("n", pa.int64())]))

    share = rows / max(rows, documents.count())
    chosen = documents.where("text IS NOT NULL").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_000)) < share * 1_000_000_000)
    texts = chosen.select("text").repartition(1)
    return {r["piece"]: r["n"] for r in texts.mapInArrow(tally, "piece string, n long").collect()}


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every document.

    Counts are those of the tokenizer's own library on the whole text, without
    begin, end or padding tokens. A null text counts as empty; repeated rows
    are counted each; other columns are ignored.
    """
    content = read_tokenizer(tokenizer_path)
    shared = documents.sparkSession.sparkContext.broadcast((content, frequent_pre_tokens(documents, content)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, frequent = shared.value
        counter = worker_counter(content)
        if counter.frequent is not frequent:
            counter.keep(frequent)
        for batch in slices(batches):
            counts = counter.counts(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
