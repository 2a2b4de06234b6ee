"""Toxic documents found by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees how densely a
text uses telling words and word beginnings, which catch insults in languages
that inflect and compound, and the probabilities that earlier models gave. It learns from
earlier probabilities predicted for documents that the earlier model was not
fitted on, as these are as uncertain as those it will meet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import slices
from touchline.llm.labelled import labelled_texts

FIT_ROWS = 6_000
VOCABULARY = 400
FOLDS = 5
PENALTY = 0.3
STEM_LETTERS = 5
TOXIC_FROM = 0.5
WORD = re.compile(r"\w+")


@dataclass
class Chain:
    """For each category in order: a weight for every term, then for every
    earlier category, and an intercept."""

    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]

    def probabilities(self, densities: np.ndarray) -> np.ndarray:
        """A column for each category from a row of term densities for each text."""
        known = densities
        for weights in self.weights:
            known = np.column_stack([known, predict(known, weights)])
        return known[:, densities.shape[1]:]


def predict(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(rows @ weights[:-1] + weights[-1], -30, 30)))


def fit_linear(rows: np.ndarray, hit: np.ndarray, penalty: float = PENALTY, rounds: int = 12) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept is hardly
    penalised. A category without a hit is never predicted."""
    if not hit.any():
        return np.append(np.zeros(rows.shape[1]), -30.0)
    rows = np.column_stack([rows, np.ones(len(rows))])
    ridge = np.full(rows.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (hit - chance) - ridge * weights
        step = np.linalg.solve((rows.T * (chance * (1 - chance))) @ rows + np.diag(ridge), slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def fit_chain(densities: np.ndarray, hits: np.ndarray, categories: list[str], vocabulary: dict[str, int], folds: int = FOLDS) -> Chain:
    """Fit a model for each column of ``hits`` on the terms and on the
    out-of-fold probabilities of the columns before it."""
    known, fold, weights = densities, np.arange(len(densities)) % folds, []
    for k in range(len(categories)):
        weights.append(fit_linear(known, hits[:, k]))
        if k + 1 < len(categories):
            unseen = np.zeros(len(densities))
            for f in range(folds):
                unseen[fold == f] = predict(known[fold == f], fit_linear(known[fold != f], hits[fold != f, k]))
            known = np.column_stack([known, unseen])
    return Chain(categories, vocabulary, weights)


def term_counts(text: str) -> tuple[Counter[str], int]:
    """How often each lower-cased word and each longer word's first letters
    (marked ``*``) occur, and the number of words."""
    found = WORD.findall(text.lower())
    terms = Counter(found)
    for word, n in list(terms.items()):
        if len(word) > STEM_LETTERS:
            terms[f"{word[:STEM_LETTERS]}*"] += n
    return terms, len(found)


def term_densities(texts: Iterable[str | None], vocabulary: dict[str, int]) -> np.ndarray:
    """A row for each text with the occurrences of each term of the vocabulary
    in a hundred words, at most three; short texts count as somewhat longer."""
    texts = list(texts)
    found = np.zeros((len(texts), len(vocabulary)))
    for row, text in zip(found, texts):
        terms, n_words = term_counts(text or "")
        for term in terms.keys() & vocabulary.keys():
            row[vocabulary[term]] = min(3.0, 100 * terms[term] / (n_words + 50))
    return found


def telling_terms(samples: DataFrame, categories: list[str], size: int = VOCABULARY) -> list[str]:
    """The ``size`` terms whose presence goes along most with some category
    (chi-squared), among those in five texts or more."""

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sorted(term_counts(t)[0]) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string())), *batch.columns[1:]], ["terms", *categories])

    totals = samples.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    rows = samples.select("text", *categories).mapInArrow(listed, ", ".join(["terms array<string>", *(f"{c} int" for c in categories)]))
    counted = rows.select(F.explode("terms").alias("term"), *categories).groupBy("term").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n >= 5")
    scores = []
    for c in categories:
        share = (totals[c] or 0) / max(1, totals["n"])
        scores.append(F.pow(F.col(c) - F.col("n") * share, F.lit(2)) / (F.col("n") * max(share * (1 - share), 1e-9)))
    score = F.greatest(*scores, F.lit(0.0))
    return [r["term"] for r in counted.orderBy(score.desc(), "term").limit(size).collect()]


def fit(documents: DataFrame, labels: DataFrame, categories: list[str], fit_rows: int = FIT_ROWS, vocabulary_size: int = VOCABULARY) -> Chain:
    """A chain over the 0/1 label columns ``categories``, in their order, from
    about ``fit_rows`` labelled documents."""
    samples = labelled_texts(documents, labels, categories, fit_rows)
    vocabulary = {w: i for i, w in enumerate(telling_terms(samples, categories, vocabulary_size))}

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = term_densities(batch.column(1).to_pylist(), vocabulary)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(found), pa.list_(pa.float64())), *batch.columns[2:]], ["doc_id", "densities", *categories])

    columns = ", ".join(["doc_id long", "densities array<double>", *(f"{c} int" for c in categories)])
    table = samples.select("doc_id", "text", *categories).mapInArrow(measure, columns).toArrow().sort_by("doc_id")
    rows = table["densities"].combine_chunks().flatten().to_numpy().reshape(len(table), len(vocabulary))
    hits = np.stack([table[c].to_numpy().astype(float) for c in categories], axis=1)
    return fit_chain(rows, hits, categories, vocabulary)


def score_toxicity(documents: DataFrame, chain: Chain) -> DataFrame:
    """doc_id and, for each category of the chain, its probability in a column
    ``<category>_score``.

    Whole texts are read; a null or empty text gets the scores of a text
    without telling terms. Repeated rows are scored each, and columns besides
    doc_id and text are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(chain))
    names = [f"{c}_score" for c in chain.categories]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = Chain(**shared.value)
        for batch in slices(batches):
            found = fitted.probabilities(term_densities(batch.column(1).to_pylist(), fitted.vocabulary))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T)], ["doc_id", *names])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, ", ".join(["doc_id long", *(f"{n} double" for n in names)]))
