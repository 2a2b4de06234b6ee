"""Word passages that an earlier document already holds, found and cut.

A window is a run of consecutive words. Consecutive windows of a document that
share a minimiser (the least hash among their short word groups) travel as one
packed string to the bucket of that minimiser, where equal windows of all
documents meet: far fewer bytes move than with a row for each window. In a
bucket the strings arrive sorted by document, so one pass finds for each window
whether an earlier document has it.

Most minimisers occur in one document only. A first pass over bare minimisers
finds those of several documents, and only their strings travel. Windows around
a very common word group would fill its bucket, so each of them travels alone to
a bucket of its own words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.batches import words
from touchline.storage import shared_dir

WINDOW_WORDS = 13
#: Words whose joint hash picks the bucket. Groups of several words keep common
#: words from filling one bucket.
MINIMISER_WORDS = 4
#: Minimisers are hashes of so many bits. Equal ones only send strings to the same
#: bucket, where the words decide.
MINIMISER_BITS = 48
#: A minimiser of more documents than this has its bucket split. Of very large
#: tables, only those with over a COMMON_MOST-th of all entries, which bounds their list.
COMMON_FROM = 1_000
COMMON_MOST = 4_000_000
SLICE_BYTES = 8_000_000
SLICE_WORDS = 2_000_000

PACKED = pa.schema([("minimiser", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("starts", pa.list_(pa.int32())), ("n_windows", pa.int32()), ("packed", pa.binary())])
RANGES = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])

ADDED = T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("kept_text", T.StringType())


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def super_windows(text_words: list[bytes], window: int = WINDOW_WORDS) -> Iterator[tuple[int, int, int]]:
    """(minimiser, first window, end window) of each run of consecutive windows
    with one minimiser."""
    count = len(text_words) - window + 1
    if count < 1:
        return iter(())
    hashes = np.fromiter(map(crc32, text_words), np.uint64, len(text_words))
    width = min(MINIMISER_WORDS, window)
    mixed = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i:len(hashes) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    least = (sliding_min(mixed, window - width + 1) >> np.uint64(64 - MINIMISER_BITS)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    return zip(least[starts].tolist(), starts.tolist(), np.append(starts[1:], count).tolist())


def list_minimisers(batches: Iterable[pa.RecordBatch], window: int = WINDOW_WORDS) -> Iterator[pa.RecordBatch]:
    """(minimiser, own_id, settled, place) of texts (own_id, text), each
    minimiser of a document once in a slice.

    Rows of one minimiser have the same place. Of a minimiser that several
    documents of a slice have, two documents go there; for the others the matter
    is settled, and their place is their own, so a passage in very many documents
    doesn't fill one task.
    """
    found: list[tuple[int, int]] = []
    size = 0

    def columns() -> pa.RecordBatch:
        minimisers, own_ids = np.unique(np.array(found, np.int64), axis=0).T
        starts = np.append(True, minimisers[1:] != minimisers[:-1])
        settled = ~(starts | np.append(starts[1:], True))
        place = np.where(settled, own_ids, minimisers)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (minimisers, own_ids, settled, place)], ["minimiser", "own_id", "settled", "place"])

    for batch in batches:
        for own_id, text in zip(batch.column("own_id").to_pylist(), batch.column("text")):
            text_words = words(text.as_py())
            found.extend((minimiser, own_id) for minimiser, _, _ in super_windows(text_words, window))
            size += len(text_words)
            if size >= SLICE_WORDS:
                if found:  # texts shorter than a window have no minimiser
                    yield columns()
                found, size = [], 0
    if found:
        yield columns()


def shared_by_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(own_id, minimiser) for the minimisers that two documents or more have.

    Rows (minimiser, own_id, settled) come sorted, so a row's neighbours show
    whether another document has its minimiser. The last row waits for the next
    batch.
    """
    rows = np.zeros((3, 0), np.int64)
    for batch in batches:
        arrived = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("minimiser", "own_id", "settled")])
        minimisers, own_ids, shared = rows = np.concatenate([rows, arrived], axis=1)
        linked = (minimisers[1:] == minimisers[:-1]) & (own_ids[1:] != own_ids[:-1])
        shared[1:] |= linked
        shared[:-1] |= linked
        sure = np.flatnonzero(shared[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(own_ids[sure]), pa.array(minimisers[sure])], ["own_id", "minimiser"])
        rows = rows[:, -1:]
    last = rows[:, rows[2] > 0]
    yield pa.RecordBatch.from_arrays([pa.array(last[1]), pa.array(last[0])], ["own_id", "minimiser"])


def common_minimisers(listed: DataFrame) -> np.ndarray:
    """The minimisers, sorted, whose buckets have to be split; ``listed`` has the
    minimisers of each document. At most COMMON_MOST, 8 bytes each."""
    total = listed.agg(F.sum(F.size("minimisers"))).first()[0] or 0
    counts = listed.select(F.explode("minimisers").alias("minimiser")).groupBy("minimiser").count()
    return np.sort(counts.where(F.col("count") > max(COMMON_FROM, total / COMMON_MOST)).select("minimiser").toArrow()["minimiser"].to_numpy())


def found_in(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the values the sorted array holds."""
    at = np.searchsorted(among, values)
    inside = at < len(among)
    inside[inside] = among[at[inside]] == values[inside]
    return inside


def pack_windows(batches: Iterable[pa.RecordBatch], common: np.ndarray, window: int = WINDOW_WORDS) -> Iterator[pa.RecordBatch]:
    """Packed strings of texts (own_id, own_hash, text) for their listed
    minimisers, as ``deal`` sends them to buckets."""
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        for own_id, own_hash, text, listed in zip(*(batch.column(c) for c in ("own_id", "own_hash", "text", "minimisers"))):
            if not listed.is_valid:
                continue
            text_words, shared = words(text.as_py()), set(listed.as_py())
            for minimiser, start, end in super_windows(text_words, window):
                if minimiser in shared:
                    packed = b" ".join(text_words[start:end + window - 1])
                    rows.append((minimiser, own_id.as_py(), own_hash.as_py(), [start], end - start, packed))
                    size += len(packed)
            if size >= SLICE_BYTES:
                yield deal(rows, common, window)
                rows, size = [], 0
    if rows:
        yield deal(rows, common, window)


def deal(rows: list[tuple], common: np.ndarray, window: int = WINDOW_WORDS) -> pa.RecordBatch:
    """The strings of a slice by bucket.

    Where several documents of the slice have the same string, only that of the
    smallest id goes to its bucket. The others are repeats whatever other slices
    hold; they travel without their words, dealt out by document. Strings of
    ``common`` minimisers are taken apart: each of their windows goes to a bucket
    of its own words.
    """
    from xxhash import xxh64_intdigest

    held, repeats = first_holders(rows)
    split = found_in(np.array([r[0] for r in held], np.int64), common)
    windows = []
    for at in np.flatnonzero(split):
        _, own_id, own_hash, starts, n_windows, packed = held[at]
        text_words = packed.split(b" ")
        for i in range(n_windows):
            one = b" ".join(text_words[i:i + window])
            windows.append((xxh64_intdigest(one) >> 1, own_id, own_hash, [s + i for s in starts], 1, one))
    alone, more_repeats = first_holders(windows)
    settled: dict[tuple, list[int]] = {}
    for _, own_id, own_hash, starts, n_windows, _ in repeats + more_repeats:
        settled.setdefault((own_id, own_hash, n_windows), []).extend(starts)
    dealt = [held[at] for at in np.flatnonzero(~split)] + alone
    # Hashes of integers are the same in every process.
    dealt += [(hash((own_id, n)), own_id, own_hash, starts, n, None) for (own_id, own_hash, n), starts in settled.items()]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*dealt), PACKED)], schema=PACKED)


def first_holders(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """The rows of each string's smallest document, and the others. Rows of one
    text with the same string become one row with all their starts."""
    least: dict[bytes, int] = {}
    joined: dict[tuple, tuple] = {}
    for row in rows:
        _, own_id, own_hash, starts, _, packed = row
        if own_id < least.get(packed, own_id + 1):
            least[packed] = own_id
        if (same := joined.setdefault((packed, own_id, own_hash), row)) is not row:
            same[3].extend(starts)
    held, others = [], []
    for row in joined.values():
        (held if row[1] == least[row[5]] else others).append(row)
    return held, others


def covered(starts: Iterable[int], width: int) -> Iterator[tuple[int, int]]:
    """The ranges that stretches of ``width`` words from each start cover."""
    begin = stop = None
    for at in sorted(starts):
        if stop is None or at > stop:
            if stop is not None:
                yield begin, stop
            begin = at
        stop = at + width
    if stop is not None:
        yield begin, stop


def repeated_ranges(batches: Iterable[pa.RecordBatch], window: int = WINDOW_WORDS) -> Iterator[pa.RecordBatch]:
    """Word ranges [start, stop) covered by windows that a smaller doc_id has.

    Rows come sorted by minimiser and doc_id, so the first document seen with a
    window is its smallest. Only one bucket's windows are remembered at a time.
    """
    first: dict[bytes, int] = {}
    waiting: tuple | None = None  # the only row of its bucket so far
    bucket = None
    for batch in batches:
        found: list[tuple] = []

        def look_up(doc_id: int, text_hash: int, starts: list[int], n_windows: int, packed: bytes) -> None:
            text_words = packed.split(b" ")
            hits = [i for i in range(n_windows) if first.setdefault(b" ".join(text_words[i:i + window]), doc_id) < doc_id]
            if hits:
                found.extend((doc_id, text_hash, *r) for r in covered((s + i for s in starts for i in hits), window))

        for minimiser, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[4] is None:
                found.extend((*row[:2], *r) for r in covered(row[2], row[3] + window - 1))
            elif minimiser != bucket:
                bucket, waiting = minimiser, row
                first.clear()
            else:
                if waiting:
                    look_up(*waiting)
                    waiting = None
                look_up(*row)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), RANGES)], schema=RANGES)


def cut_ranges(batches: Iterable[pa.RecordBatch], keep: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The columns ``keep``, n_words, n_removed and the kept words of texts
    with the ranges to cut."""
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, (own_hash, ranges) in zip(batch.column("text"), zip(batch.column("own_hash").to_pylist(), batch.column("ranges").to_pylist())):
            text_words = words(text.as_py())
            counts.append(len(text_words))
            if ranges:
                stays = np.ones(len(text_words), bool)
                for r in ranges:
                    if r["text_hash"] == own_hash:
                        stays[r["start"]:r["stop"]] = False
                text_words = [text_words[i] for i in np.flatnonzero(stays)]
            removed.append(counts[-1] - len(text_words))
            kept.append(b" ".join(text_words))
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, keep), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            [*keep, *ADDED.fieldNames()],
        )


def cut_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, n_words, n_removed and kept_text of every document.

    Words are runs of anything but ASCII white space, compared unchanged. A
    word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller doc_id; documents are compared as they came in, not
    as they are left. kept_text holds the other words, joined by one space. A
    null text has no words. Rows with the same doc_id never cut each other, and
    a row without doc_id is kept whole. Columns besides doc_id and text are
    ignored.
    """
    others = [c for c in keep if c != "text"]
    # Both uses below read this one exchange, as they take the same columns.
    texts = documents.select("text", *others, F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash")).repartition("own_id")

    spark = documents.sparkSession
    shared_dir(spark)
    shared = (
        documents.select(F.col("doc_id").cast("long").alias("own_id"), "text").where("own_id IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(lambda batches: list_minimisers(batches, window), "minimiser long, own_id long, settled boolean, place long")
        .repartition("place").sortWithinPartitions("minimiser", "own_id").mapInArrow(shared_by_documents, "own_id long, minimiser long")
        .groupBy("own_id").agg(F.collect_list("minimiser").alias("minimisers")).checkpoint()
    )
    common = spark.sparkContext.broadcast(common_minimisers(shared))
    ranges = (
        texts.join(shared, "own_id", "left").select(*texts.columns, "minimisers")
        .mapInArrow(lambda batches: pack_windows(batches, common.value, window), "minimiser long, doc_id long, text_hash long, starts array<int>, n_windows int, packed binary")
        .repartition("minimiser").sortWithinPartitions("minimiser", "doc_id")
        .mapInArrow(lambda batches: repeated_ranges(batches, window), "doc_id long, text_hash long, start int, stop int")
        .groupBy(F.col("doc_id").alias("own_id")).agg(F.collect_set(F.struct("text_hash", "start", "stop")).alias("ranges"))
    )
    joined = texts.join(ranges, "own_id", "left").select("text", *others, "own_hash", "ranges")
    return joined.mapInArrow(lambda batches: cut_ranges(batches, keep), T.StructType([*documents.select(*keep).schema, *ADDED]))
