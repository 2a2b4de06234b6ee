import random

import numpy as np
from texts import odd_rows, prose, table

from touchline.llm import languages, quality, toxicity


def test_languages_are_told_apart_and_mixtures_measured(spark):
    train = table(spark, [(i, prose(i, 80, lang), lang) for i in range(60) for lang in ("en", "de")])
    model = languages.fit(train)
    mixed = f"{prose(900, 300)} {prose(901, 100, 'de')}"
    held_out = [(1000 + i, prose(1000 + i, 50, lang), lang) for i in range(40) for lang in ("en", "de")]
    found = languages.identify_languages(table(spark, [*held_out, (1, mixed, None)]), model, keep=["doc_id", "lang"]).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found if r["lang"]]) > 0.95
    shares = next(r["proportions"] for r in found if r["doc_id"] == 1)
    assert abs(shares["en"] - 0.75) < 0.1 and abs(shares["de"] - 0.25) < 0.1


def test_languages_of_odd_rows(spark):
    rows = table(spark, odd_rows())
    found = languages.identify_languages(rows, languages.fit(rows)).collect()
    assert len(found) == len(odd_rows())
    assert all((r["lang_pred"], r["score"]) == ("und", 0) for r in found if r["doc_id"] in (1, 2, 3, 4))
    assert all(0 < r["score"] <= 1 for r in found if r["doc_id"] in (5, 7, 8))
    nothing = languages.fit(table(spark, []))
    assert {r["lang_pred"] for r in languages.identify_languages(rows, nothing).collect()} == {"und"}


def test_text_counts_by_hand():
    assert quality.text_counts("a b c a b c\nx | y\n\nx | y\n") == (12, 12, 2, 1, 12, 0, 0)
    assert quality.repeated_words([b"a", b"b", b"c", b"d", b"a", b"b", b"c"]) == 6
    assert quality.text_counts(None) == (0,) * 7


def test_trees_learn_and_never_reward_a_monotonic_feature():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 2))
    good = ((rows[:, 0] < 0.4) | (rng.random(3000) < 0.1)).astype(float)
    trees = quality.grow(rows, good, [-1, 0])
    assert np.mean((trees.score(rows) >= 0.5) == (rows[:, 0] < 0.4)) > 0.95
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(5, 1, None), (8, 0, 1), (99, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = table(spark, odd_rows())
    found = quality.judge_quality(rows, quality.fit(rows, labels)).collect()
    assert len(found) == len(odd_rows())
    assert all(r["base_failed"] and not r["kept"] for r in found if r["n_words"] < 50)
    assert len(quality.fit(rows, labels.limit(0)).roots) == 0


def test_chain_finds_held_out_toxic_texts(spark):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0  # made-up insults stand for real ones
        words = prose(i, 80).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["blorgface", "snarfling"]))
        rows.append((i, " ".join(words), "en"))
        labels.append((i, int(i % 3 > 0), int(toxic)))
    table_labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    chain = toxicity.fit(table(spark, rows), table_labels.where("doc_id < 300"), ["quality", "toxic"])
    found = toxicity.score_toxicity(table(spark, rows[300:]), chain).collect()
    assert np.mean([(r["toxic_score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in found]) > 0.97


def test_toxicity_of_odd_rows(spark):
    rows = table(spark, odd_rows())
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = toxicity.score_toxicity(rows, toxicity.fit(rows, labels, ["quality", "toxic"])).collect()
    assert len(found) == len(odd_rows()) and max(r["toxic_score"] for r in found) < 0.01
