import importlib
import os
import sys

import pytest
from texts import odd_rows, prose, table

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
pipeline = importlib.import_module("corpus_pipeline")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    leak = prose(77, 30)
    rows = odd_rows() + [(20, f"{prose(21, 200)} {leak}", "en"), (21, prose(22, 200), "en")]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), docs.select(pipeline.COLUMNS).schema)
        kept.append(sorted(r["doc_id"] or 0 for r in docs.collect()))
    assert set(kept[0]) == {0, 5, 6, 7, 8, 9, 10, 11, 20, 21}
    # Two different texts have the id 9.
    assert kept[1] == [5, 7, 8, 9, 9, 10, 11, 20, 21]
    assert {5, 7, 8, 10, 20, 21} <= set(kept[2])
    assert 20 not in kept[3] and {5, 7, 8, 10, 21} <= set(kept[3])


def test_documents_without_an_id_are_treated_like_others(spark, tables):
    leak = spark.read.parquet(f"{tables}/benchmark.parquet").where("item_id = 1").first()["text"]
    passage, alone = prose(30, 40), prose(31, 80)
    leaking, repeating = f"{prose(32, 90)} {leak}", f"{prose(33, 90)} {passage}"
    docs = table(spark, [(None, alone, "en"), (None, alone, "en"), (None, leaking, "en"), (None, repeating, "en"), (1, f"{passage} {prose(34, 90)}", "en"), (1, prose(35, 50), "en")])
    for stage in (pipeline.drop_near_duplicates, pipeline.cut_repeated_passages, pipeline.drop_benchmark_leaks):
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), docs.select(pipeline.COLUMNS).schema)
    want = [(None, alone), (None, prose(33, 90)), (1, f"{passage} {prose(34, 90)}"), (1, prose(35, 50))]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == sorted((i or 0, t) for i, t in want)


def test_unlabelled_documents_are_kept_without_a_language(spark, tables):
    docs = table(spark, [(i, t, None) for i, t, _ in odd_rows()])
    kept = pipeline.identify_languages(spark, docs, tables).collect()
    assert sorted(r["doc_id"] or 0 for r in kept) == [0, 5, 6, 6, 7, 8, 9, 9, 10, 11]
    assert {r["lang"] for r in kept} == {None}


def test_stages_take_an_empty_table(spark, tables):
    empty = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, tables).count() == 0


def test_run_packs_the_kept_documents(spark, tables):
    packed = {r["doc_id"] for r in pipeline.run(spark, tables).select("doc_id").distinct().collect()}
    assert {5, 8, 10, 21} <= packed and not packed & {1, 2, 3, 4, 20}
