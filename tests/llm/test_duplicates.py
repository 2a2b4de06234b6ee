import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from texts import odd_rows, prose, table

from touchline.llm import benchmark_leaks, repeated_passages, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut_by_hand(rows, window=13):
    first, texts = {}, [(i, WORD.findall(t or "")) for i, t, _ in rows]
    for i, w in texts:
        for k in range(len(w) - window + 1) if i is not None else ():
            first[tuple(w[k:k + window])] = min(i, first.get(tuple(w[k:k + window]), i))
    found = []
    for i, w in texts:
        keep = [True] * len(w)
        for k in range(len(w) - window + 1) if i is not None else ():
            if first[tuple(w[k:k + window])] < i:
                keep[k:k + window] = [False] * window
        found.append((i or 0, len(w), keep.count(False), " ".join(x for x, stays in zip(w, keep) if stays)))
    return sorted(found)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(2)
    passages = [prose(i, rng.randint(5, 40)) for i in range(8)]
    rows = odd_rows() + [(90, f"{passages[0]} x {passages[1]} " * 30, "en")] + [(100 + i, " ".join(rng.choice([prose(1000 + 7 * i + k, 6), rng.choice(passages)]) for k in range(9)), "en") for i in range(60)]
    found = repeated_passages.cut_repeated_passages(table(spark, rows)).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"], r["kept_text"]) for r in found) == cut_by_hand(rows)


def test_windows_of_a_common_word_group_are_dealt_by_their_words(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON_FROM", 5)
    group = prose(3, 12)
    texts = [f"{prose(2000 + i % 280, 20)} {group} {prose(3000 + i % 290, 20)}" for i in range(300)]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    found = repeated_passages.cut_repeated_passages(table(spark, rows)).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in found) == cut_by_hand(rows)
    # No bucket holds a row of every document.
    listed = [[m for m, _, _ in repeated_passages.super_windows(t.encode().split())] for t in texts]
    batch = pa.RecordBatch.from_pydict({"own_id": list(range(300)), "own_hash": [0] * 300, "text": texts, "minimisers": listed})
    minimisers, counts = np.unique(batch.column("minimisers").values.to_numpy(), return_counts=True)

    def largest_bucket(common):
        dealt = Counter(m for b in repeated_passages.pack_windows([batch], common) for m in b.column("minimiser").to_pylist())
        return max(dealt.values())

    assert largest_bucket(minimisers[:0]) > 5 * largest_bucket(minimisers[counts > 60])


def test_repeats_near_the_end_of_very_long_texts():
    """A word position beyond 2**23 leaves the numbers in range."""
    rows = [(5, 1, 9, [0], 3, b"a b"), (5, 2**62, 9, [2**30], 3, b"a b")]
    first, later = repeated_passages.deal(rows, np.zeros(0, np.int64)).to_pylist()
    assert first["packed"] == b"a b" and later["packed"] is None and later["starts"] == [2**30]


def test_a_line_repeated_in_one_text_is_one_row():
    line = prose(7, 20)
    listed = [[m for m, _, _ in repeated_passages.super_windows(f"{line} {line}".encode().split())]]
    batch = pa.RecordBatch.from_pydict({"own_id": [4], "own_hash": [0], "text": [" ".join([line] * 500)], "minimisers": listed})
    dealt = [r for b in repeated_passages.pack_windows([batch], np.zeros(0, np.int64)) for r in b.to_pylist()]
    assert len(dealt) < 20 and sum(len(r["starts"]) * r["n_windows"] for r in dealt) == 500 * 20 - 12


def test_slices_of_short_texts_only_have_no_minimisers(monkeypatch):
    monkeypatch.setattr(repeated_passages, "SLICE_WORDS", 10)
    texts = [prose(i, 6) for i in range(5)] + [prose(9, 20)] + [prose(i, 6) for i in range(5)]
    batch = pa.RecordBatch.from_pydict({"own_id": list(range(len(texts))), "text": texts})
    found = list(repeated_passages.list_minimisers([batch]))
    assert sum(b.num_rows for b in found) == len({m for m, _, _ in repeated_passages.super_windows(texts[5].encode().split())})


def test_shared_minimisers_are_found_across_batches():
    rng = random.Random(5)
    # Some rows come twice, as from two slices of a repeated document.
    rows = sorted((rng.randrange(40), rng.randrange(12), rng.random() < 0.1) for _ in range(90))
    documents = {}
    for minimiser, own_id, _ in rows:
        documents.setdefault(minimiser, set()).add(own_id)
    want = {(d, m) for m, d, settled in rows if settled or len(documents[m]) > 1}
    for size in (1, 2, 7, 90):
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + size])], ["minimiser", "own_id", "settled"]) for i in range(0, len(rows), size)]
        found = [r for b in repeated_passages.shared_by_documents(batches) for r in b.to_pylist()]
        assert {(r["own_id"], r["minimiser"]) for r in found} == want
    assert sum(b.num_rows for b in repeated_passages.shared_by_documents([])) == 0


def test_fingerprints_follow_the_built_in_hash(spark):
    text = "The THE of\tTHE of the\x0bof É"
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [(" ".join(words[i:i + 3]),) for i in range(len(words) - 2)]
    hashes = [r[0] for r in spark.createDataFrame(shingles, "s string").select(F.xxhash64("s")).collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) & (1 << 64) - 1 == want
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_components_equal_brute_force_on_dense_and_sparse_fingerprints(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(400):  # chains of close fingerprints
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))))
    signed = [v - (1 << 64) if v >> 63 else v for v in dict.fromkeys(values)]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node long, fingerprint long")
    found = {r["node"]: r["component"] for r in simhash.components(simhash.links(nodes)).collect()}
    label = list(range(len(signed)))
    array = np.array(signed).view(np.uint64)
    while True:
        new = [min(label[j] for j in np.flatnonzero(np.bitwise_count(array ^ v) <= 3)) for v in array]
        if new == label:
            break
        label = new
    assert [found.get(i, i) for i in range(len(signed))] == label


def test_near_duplicates_of_odd_rows(spark):
    found = sorted((r["doc_id"] or 0, r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(table(spark, odd_rows())).collect())
    by_id = {i: (f, c) for i, f, c in found}
    assert len(found) == len(odd_rows())
    assert by_id[1] == by_id[2] == by_id[3] == ("0" * 16, 1)
    assert by_id[5][1] == by_id[6][1] == by_id[0][1] == 5
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_leaks_equal_brute_force(spark):
    items = [(i, prose(500 + i, 14 + 3 * i)) for i in range(12)] + [(50, "tiny item"), (51, None), (52, ""), (50, "tiny item")]
    rows = odd_rows() + [(200 + i, f"{prose(i, 900)} {t.upper().replace(' ', ', ')}! {prose(90 + i, 40)}", "en") for i, t in items[:12]]
    rows += [(300, prose(505, 29)[:-40], "en"), (301, "Tiny ITEM.", "en"), (302, "a tiny item here", "en")]

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    want = set()
    for i, t, _ in rows:
        for j, item in items:
            if shingles(item) and len(shingles(item) & shingles(t)) >= 0.8 * len(shingles(item)):
                want.add((i, j))
    found = benchmark_leaks.find_leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(want) and {(r["doc_id"], r["item_id"]) for r in found} == want
    assert {(200 + i, i) for i in range(12)} | {(301, 50)} <= want


def test_short_items_are_found_inside_documents_if_telling(spark):
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "tiny item"), (3, "中国的首都是哪里?"), (4, None), (5, "is it so")], "item_id long, text string")
    rows = [(1, "So, what is 2 + 2 then, my friend?", "en"), (2, "here a tiny item is it so not", "en"), (3, "请问中国的首都是哪里呢", "zh"), (4, "What is 2 2", "en"), (5, "what is 2 and 2", "en")]
    found = benchmark_leaks.find_leaks(table(spark, rows), items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(1, 1, 1.0), (3, 3, 1.0), (4, 1, 1.0)]
    assert sorted(r["item_id"] for r in benchmark_leaks.not_searched(items).collect()) == [2, 4, 5]


def test_scripts_without_spaces_and_items_of_any_length(spark):
    # "What is the capital of Thailand" and a sentence around it.
    thai = "เมืองหลวงของประเทศไทยคืออะไร"
    items = spark.createDataFrame([(1, thai), (2, "tiny item"), (3, "!?")], "item_id long, text string")
    rows = [(1, f"คำถามคือ{thai}ครับ", "th"), (2, "here a tiny item is", "en"), (3, "คำถามคือ", "th"), (None, thai, "th")]
    found = benchmark_leaks.find_leaks(table(spark, rows), items, letters=0).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 2)]
    assert [r["item_id"] for r in benchmark_leaks.not_searched(items, letters=0).collect()] == [3]
