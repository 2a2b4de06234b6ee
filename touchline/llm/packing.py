"""Documents packed into training sequences by first-fit decreasing.

Documents are dealt at random to tasks. A task cuts each document into whole
sequences and a remainder, gathers the remainders of a group of documents, and
places them, longest first, into the leftmost sequence with room. A tournament
tree over the free space of the sequences finds that place in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import slices
from touchline.llm.bpe import read_tokenizer, shared_encoder

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 16_384
END_ID = 0
#: Sequence ids hold the task's number above these bits and its own count below.
COUNT_BITS = 40

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
FIELDS = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")])


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of every item: items go, longest first, to the lowest bin
    with room. ``lengths`` must lie between 1 and ``capacity``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)  # free[k] is the most room below node k
    placed = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        need, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        placed[item] = (node - leaves, capacity - free[node])
        free[node] -= need
        while node > 1:
            node //= 2
            left, right = free[2 * node], free[2 * node + 1]
            most = left if left > right else right
            if free[node] == most:
                break
            free[node] = most
    return placed


def pack(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    A document's tokens are its ids followed by one end id (0); a null or empty
    text has the end id alone. Columns: doc_id; start and length of the piece
    in those tokens; doc_tokens, their number; sequence_id and offset; ids, the
    piece's tokens as little-endian unsigned 32-bit integers. Pieces follow
    each other in a sequence without gaps. Repeated rows are packed each, and
    columns besides doc_id and text are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        following = TaskContext.get().partitionId() << COUNT_BITS
        rest: list[tuple] = []

        def group() -> pa.RecordBatch:
            nonlocal following, rest
            spots = first_fit_decreasing([r[2] for r in rest], sequence_tokens)
            rows = [(*r[:4], following + spot, offset, r[4]) for r, (spot, offset) in zip(rest, spots)]
            following += 1 + max(spot for spot, _ in spots)
            rest = []
            return as_batch(rows)

        for batch in slices(batches):
            whole = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encoder.ids(text or ""), np.uint32(END_ID)).astype("<u4", copy=False)
                n = len(ids)
                full = n - n % sequence_tokens
                for start in range(0, full, sequence_tokens):
                    whole.append((doc_id, start, sequence_tokens, n, following, 0, ids[start:start + sequence_tokens].tobytes()))
                    following += 1
                if full < n:
                    rest.append((doc_id, full, n - full, n, ids[full:].tobytes()))
            if whole:
                yield as_batch(whole)
            if len(rest) >= group_documents:
                yield group()
        if rest:
            yield group()

    dealt = documents.select(F.col("doc_id").cast("long"), "text").hint("rebalance")
    # A fixed order within a task, so that a task run again packs alike.
    ordered = dealt.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    return ordered.mapInArrow(place, SCHEMA)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FIELDS)], schema=FIELDS)
