"""From raw documents to packed training sequences.

``STAGES`` are applied in order. Each takes (spark, docs, tables_dir) and
returns the documents it keeps with their columns, but for the last, which
returns packed sequences. ``run`` writes each stage's result before the next
one reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import benchmark_leaks, languages, packing, repeated_passages, simhash
from touchline.llm.bpe import tokenizer_file
from touchline.llm.jobs import TOKENIZER
from touchline.storage import new_run_dir, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def row_key() -> Column:
    """A number for each document that is never null; only copies with the same
    doc_id and text share it, also where doc_id is null or given twice."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter or text. Documents without lang get the
    predicted one; it stays null if no document has a lang to learn from."""
    found = languages.identify_languages(docs, languages.fit(docs), keep=COLUMNS)
    # Every score is zero if no language was learned.
    lettered = found.where(r"score > 0 OR text RLIKE r'\p{L}'")
    return lettered.withColumn("lang", F.coalesce("lang", F.when(F.col("score") > 0, F.col("lang_pred")))).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest doc_id. Documents without doc_id come last. Different texts with
    the same doc_id are different documents."""
    keyed = docs.select(*COLUMNS, row_key())
    return keyed.join(simhash.first_of_groups(keyed), "row_key").dropDuplicates(["row_key"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is
    left go. Documents without doc_id come last, in an order by their text."""
    last = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    ordered = docs.select(*COLUMNS, F.col("doc_id").alias("given_id")).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), last))
    cut = repeated_passages.cut_repeated_passages(ordered, keep=["given_id", *COLUMNS[1:]]).withColumnRenamed("given_id", "doc_id")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    kept = cut.where("n_removed < n_words OR n_removed = 0").withColumn("text", text)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = docs.select(*COLUMNS, row_key())
    leaks = benchmark_leaks.find_leaks(keyed.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "row_key", "left_anti").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, tokenizer_file(None, TOKENIZER))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
