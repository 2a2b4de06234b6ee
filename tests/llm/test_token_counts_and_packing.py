import os
import random

import numpy as np
import pyarrow as pa
import pytest
from texts import odd_rows, table
from tokenizers import Tokenizer

from touchline.llm import packing, token_counts
from touchline.llm.batches import slices
from touchline.llm.bpe import read_tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_counts_equal_the_library_on_random_white_space_and_scripts(library):
    rng = random.Random(3)
    parts = [" ", "\n", "a", "'s", "12", ".", "\t", "é", "　", "<|endoftext|>", "\r\n", "中", "՘", "ab"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    content = read_tokenizer(PATH)
    assert token_counts.PreTokenCounter(content).counts(texts) == want
    # What the frequent table and a full cache hold changes nothing.
    small = token_counts.PreTokenCounter(content, {"ab": 1}, cache_entries=3)
    assert [n for i in range(0, 5000, 50) for n in small.counts(texts[i:i + 50])] == want


def test_a_worker_keeps_its_cache_for_later_tasks():
    from pyspark import cloudpickle

    content = read_tokenizer(PATH)
    task = cloudpickle.dumps(lambda: token_counts.worker_counter(content))
    assert cloudpickle.loads(task)() is cloudpickle.loads(task)()


def test_slices_are_bounded_by_bytes():
    texts = ["a" * 50, "b" * 900, "c", "d" * 400, "e" * 400]
    found = [b.column(0).to_pylist() for b in slices([pa.RecordBatch.from_pydict({"text": texts})], 4, 500)]
    assert sum(found, []) == texts and all(len(b) == 1 or sum(map(len, b)) <= 500 for b in found)


def test_odd_rows_are_counted(spark, library):
    found = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(table(spark, odd_rows()), PATH).collect())
    want = sorted((i or 0, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in odd_rows())
    assert found == want


def test_first_fit_decreasing_takes_the_lowest_bin_with_room():
    rng = random.Random(5)
    for n in (1, 2, 3, 50, 400):
        lengths = [rng.randint(1, 100) for _ in range(n)]
        free, want = [], {}
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            spot = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
            if spot == len(free):
                free.append(100)
            want[i] = (spot, 100 - free[spot])
            free[spot] -= lengths[i]
        assert packing.first_fit_decreasing(lengths, 100) == [want[i] for i in range(n)]


def test_packed_sequences_hold_every_token_once(spark, library):
    rows = [(i, t, lang) for i, t, lang in odd_rows() if i not in (6, 9, None)]
    pieces = packing.pack(table(spark, rows), PATH).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text, _ in rows:
        own = pieces[pieces.doc_id == doc_id]
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in own.ids])
        assert ids.tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (own.doc_tokens == len(ids)).all() and own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024


def test_empty_table(spark):
    assert token_counts.count_tokens(table(spark, []), PATH).count() == 0
    assert packing.pack(table(spark, []), PATH).count() == 0
