"""Bounded samples of labelled documents, which classifiers are fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, categories: list[str], rows: int) -> DataFrame:
    """doc_id, text and the 0/1 ``categories`` of about ``rows`` labelled
    documents, chosen by a hash of doc_id. Rows with a null label are left out."""
    known = labels.select(F.col("doc_id").cast("long"), *(F.col(c).cast("int") for c in categories)).dropna()
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # About ``rows`` rows of a few integers, whatever the tables hold.
    return documents.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
