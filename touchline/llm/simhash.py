"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are linked, and links joined into
components. The 64 bits are split into blocks, more of them than bits may
differ, so that a close pair agrees on several whole blocks; fingerprints meet
in a bucket for each choice of so many blocks, where their distance is
verified. A bucket yields links that connect what is close in it, not every
close pair, so large groups of near copies stay cheap. Copies with the same
fingerprint count once from the start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import slices
from touchline.storage import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCKS = 6

#: Row b holds the bits of byte b, lowest first.
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased; words are runs of anything but ASCII white space;
    repeated shingles count each time, and a text with fewer words is one
    shingle. A bit is set where over half of the shingles' XXH64 hashes set it.
    A text without words gives zero.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    count = len(words) - width + 1
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), np.uint64, count)
    lanes = hashes.astype("<u8", copy=False).view(np.uint8).reshape(count, 8) + np.arange(0, 2048, 256)
    per_byte = np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256)
    ones = (per_byte @ BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, fingerprint (long) and the long columns ``keep`` of every document."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()), *map(batch.column, keep)], ["doc_id", "fingerprint", *keep])

    columns = ", ".join(f"{c} long" for c in ("doc_id", "fingerprint", *keep))
    return documents.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(hashed, columns)


def block_masks(max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> list[int]:
    """Masks (signed) of every choice of ``blocks - max_bits`` blocks: two
    fingerprints at most ``max_bits`` apart agree under one of them."""
    if not 0 <= max_bits < blocks:
        raise ValueError("there must be more blocks than bits that may differ")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(block, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """(i, members) links that connect the values at most ``max_bits`` apart.

    A breadth-first walk: each value is compared with those not reached yet,
    so a dense group is done after few comparisons.
    """
    left = np.arange(len(values))
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= max_bits
            if near.any():
                found = left[near]
                yield at, found
                queue.extend(found.tolist())
                left = left[~near]


def links(nodes: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints are close; ``nodes`` has
    node and fingerprint, each fingerprint once. Links join every close pair
    directly or through others of its bucket."""
    masks = block_masks(max_bits, blocks)
    buckets = nodes.select(
        "node", "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "bucket")
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(4)])
            if held is not None:
                rows = np.concatenate([held, rows], axis=1)
            # The last bucket may go on in the next batch.
            changes = np.flatnonzero((rows[2:, 1:] != rows[2:, :-1]).any(axis=0))
            tail = changes[-1] + 1 if len(changes) else 0
            held = rows[:, tail:]
            yield from linked(rows[:, :tail])
        if held is not None:
            yield from linked(held)

    def linked(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1] < 2:
            return
        starts = np.flatnonzero(np.append(True, (rows[2:, 1:] != rows[2:, :-1]).any(axis=0)))
        ends = np.append(starts[1:], rows.shape[1])
        left, right = [], []
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            node, value = rows[0, start:end], rows[1, start:end].view(np.uint64)
            for at, found in close_links(value, max_bits):
                left.append(np.full(len(found), node[at]))
                right.append(node[found])
        if left:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    dealt = buckets.repartition("choice", "bucket").sortWithinPartitions("choice", "bucket")
    return dealt.select("node", "fingerprint", "choice", "bucket").mapInArrow(verify, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node that an
    edge (a, b) touches.

    Alternating star contraction: every node points its larger neighbours,
    then its smaller ones, at the smallest of them, until all edges lead to
    the component's smallest node. Each round is written to the checkpoint
    folder, so neither lineage nor lost executors matter.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        # Large star: neighbours above a node move to its smallest neighbour.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Small star: a node and its smaller neighbours move to the smallest.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        following = small.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        settled = following.count() == edges.count() and following.exceptAll(edges).isEmpty()
        edges = following
        if settled:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    component_id is the smallest doc_id reachable through fingerprints at most
    ``max_bits`` apart, the document's own included. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows are returned
    each, and a row without doc_id takes the component of its fingerprint.
    Columns besides doc_id and text are ignored.
    """
    shared_dir(documents.sparkSession)
    hashed = fingerprints(documents, shingle_words).checkpoint()
    nodes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = components(links(nodes.where("node IS NOT NULL"), max_bits))
    grouped = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    joined = hashed.join(grouped, "fingerprint")
    return joined.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """row_key of one document for each group of near duplicates.

    Groups are told apart by their fingerprints, so every document is in one,
    whatever its doc_id. The smallest doc_id is chosen, a null one only if the
    group has no other, and then the smallest row_key. Needs doc_id, text and
    row_key, a long that tells documents apart.
    """
    shared_dir(documents.sparkSession)
    hashed = fingerprints(documents, shingle_words, ["row_key"])
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    nodes = hashed.groupBy(F.col("fingerprint").alias("node")).agg(F.min(order).alias("first")).checkpoint()
    found = components(links(nodes.select("node", F.col("node").alias("fingerprint")), max_bits))
    grouped = nodes.join(found, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    return grouped.select("first.row_key")
