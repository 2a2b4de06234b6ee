"""Corpus jobs over a folder of tables: documents, pages, benchmark, labels.

Each job takes (spark, tables_dir), reads its tables whole, and returns one row
for each document or page unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import benchmark_leaks, collocations, languages, packing, quality, repeated_passages, simhash, token_counts, toxicity, url_filters, warc
from touchline.llm.bpe import tokenizer_file
from touchline.storage import new_run_dir, read_table

TOKENIZER = "byte_bpe_50k.json"
HELD_OUT_PART = 5
TOKEN_LIMIT = 512
#: Where page addresses are decided without a look at their words.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def language_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, learned from four fifths of the
    labelled documents and predicted for all; the others are held_out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(HELD_OUT_PART)) == 0
    found = languages.identify_languages(documents, languages.fit(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "proportions")


def cut_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words cut from each document because an earlier one has the passage."""
    cut = repeated_passages.cut_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(document, benchmark item) pairs where the document contains the item."""
    return benchmark_leaks.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document passes the base rules and the learned ones."""
    documents = read_table(spark, tables_dir, "documents")
    judged = quality.judge_quality(documents, quality.fit(documents, read_table(spark, tables_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back: each page's payload and
    the earlier page it repeats, if any."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), new_run_dir(spark, "warc"))
    return warc.read_archives(archives).select(
        warc.page_id_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_id_of(F.col("refers_to")).alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each piece of each document with its place in a training sequence."""
    packed = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir, TOKENIZER))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The number of tokens of each document, and whether it exceeds the limit."""
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(tokenizer_dir, TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is toxic.

    The labels judge quality and toxicity; the chain predicts them in this
    order, so that the second can lean on the first."""
    documents = read_table(spark, tables_dir, "documents")
    chain = toxicity.fit(documents, read_table(spark, tables_dir, "labels"), ["quality", "toxic"])
    scored = toxicity.score_toxicity(documents, chain)
    return scored.select("doc_id", (F.col("toxic_score") >= toxicity.TOXIC_FROM).alias("toxic"), "toxic_score", "quality_score")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its words."""
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases of up to five words that belong together most."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
