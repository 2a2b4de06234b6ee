"""Quality rules: gradient-boosted trees over statistics of a document's text.

Trees are grown on binned statistics. For chosen statistics the score may only
fall as they grow (more symbols never make a text better). Grown trees are
flattened into arrays, one entry for each node, so that a batch of documents
walks all trees at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import slices, words
from touchline.llm.labelled import labelled_texts

FIT_ROWS = 20_000
TREES = 40
DEPTH = 3
BINS = 32
LEARNING_RATE = 0.2
LEAF_WEIGHT = 1.0
KEEP_FROM = 0.5

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations"]
#: Statistics the trees see, and the direction of the score as they grow (0: free).
FEATURES = {"n_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_lines_per_word": -1, "repeated_share": -1, "capitals_per_char": -1, "exclamations_per_word": -1}


def repeated_words(text_words: list[bytes], window: int = 3) -> int:
    """Words inside windows of consecutive words that occur twice or more."""
    runs = list(zip(*(text_words[i:] for i in range(window))))
    if len(set(runs)) == len(runs):
        return 0
    seen = Counter(runs)
    total = end = 0
    for i, run in enumerate(runs):
        if seen[run] > 1:
            total += i + window - max(i, end)
            end = i + window
    return total


def text_counts(text: str | None) -> tuple[int, ...]:
    """``COUNTS`` of one text; zeros for null.

    Words are runs of anything but ASCII white space. n_dup_lines counts the
    lines with a word that equal an earlier line.
    """
    if not text:
        return (0,) * len(COUNTS)
    text_words = words(text)
    lines = text.split("\n")
    repeats = 0
    if len(set(lines)) < len(lines):
        seen = Counter(lines)
        repeats = sum(n - 1 for line, n in seen.items() if n > 1 and line.strip(WHITE_SPACE))
    octets = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    return (
        len(text_words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), repeats,
        repeated_words(text_words), int(np.count_nonzero(octets - np.uint8(65) < 26)), text.count("!"),
    )


def features(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` from a row of ``COUNTS`` for each document."""
    n_words, chars, symbols, dup_lines, repeated, capitals, exclamations = counts.T.astype(float)
    per_word = np.maximum(n_words, 1)
    return np.stack([n_words, chars / per_word, symbols / per_word, dup_lines / per_word, repeated / per_word, capitals / np.maximum(chars, 1), exclamations / per_word], axis=1)


@dataclass
class Trees:
    """Nodes of all trees. A leaf leads to itself; ``roots`` are the first nodes."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(DEPTH):
            below = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(below, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


def grow(rows: np.ndarray, good: np.ndarray, directions: list[int], trees: int = TREES) -> Trees:
    """Boosted trees for the log-odds of ``good``, each split chosen by the
    second-order gain among those that keep the given directions."""
    share = np.clip(good.mean() if len(good) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots = []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(rows) else np.zeros(0) for c in rows.T]
    binned = np.stack([np.searchsorted(cut, c) for cut, c in zip(cuts, rows.T)], axis=1)
    total = np.full(len(rows), base)

    def weight(gradient, curvature):
        return gradient / (curvature + LEAF_WEIGHT)

    def build(members: np.ndarray, depth: int, low: float, high: float) -> int:
        at = len(nodes)
        g, h = gradient[members].sum(), curvature[members].sum()
        own = float(np.clip(weight(g, h), low, high)) * LEARNING_RATE
        nodes.append([0, np.inf, at, at, own])
        best = (1e-6, None, None, None)
        for k, cut in enumerate(cuts) if depth else ():
            bins = binned[members, k]
            g_left = np.cumsum(np.bincount(bins, gradient[members], len(cut) + 1))[:-1]
            h_left = np.cumsum(np.bincount(bins, curvature[members], len(cut) + 1))[:-1]
            to_left, to_right = np.clip(weight(g_left, h_left), low, high), np.clip(weight(g - g_left, h - h_left), low, high)
            gain = g_left * weight(g_left, h_left) + (g - g_left) * weight(g - g_left, h - h_left) - g * weight(g, h)
            gain[directions[k] * (to_right - to_left) < 0] = 0
            if len(gain) and gain.max() > best[0]:
                i = int(gain.argmax())
                best = (gain[i], k, i, (to_left[i] + to_right[i]) / 2)
        if best[1] is None:
            total[members] += own
            return at
        _, k, i, middle = best
        goes_left = binned[members, k] <= i
        # What lies below either child stays on its side of the middle.
        bounds = {-1: ((middle, high), (low, middle)), 0: ((low, high), (low, high)), 1: ((low, middle), (middle, high))}[directions[k]]
        left = build(members[goes_left], depth - 1, *bounds[0])
        right = build(members[~goes_left], depth - 1, *bounds[1])
        nodes[at] = [k, cuts[k][i], left, right, 0.0]
        return at

    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-total))
        gradient, curvature = good - chance, chance * (1 - chance)
        roots.append(build(np.arange(len(rows)), DEPTH, -np.inf, np.inf))
    columns = list(zip(*nodes)) or [()] * 5
    return Trees(*(np.array(c, t) for c, t in zip(columns, (int, float, int, int, float))), np.array(roots, int), base)


def count_texts(documents: DataFrame, *others: str) -> DataFrame:
    """doc_id, ``COUNTS`` and ``others`` of every document."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = np.array([text_counts(t) for t in batch.column(0).to_pylist()], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, counts.T)], [*batch.schema.names[1:], *COUNTS])

    rows = documents.select("text", F.col("doc_id").cast("long"), *(F.col(c).cast("int") for c in others))
    return rows.mapInArrow(count, ", ".join(["doc_id long", *(f"{c} int" for c in others), *(f"{c} long" for c in COUNTS)]))


def fit(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Trees:
    """Trees grown on about ``fit_rows`` documents with a label ``quality``
    (1 good, 0 bad)."""
    table = count_texts(labelled_texts(documents, labels, ["quality"], fit_rows), "quality").toArrow()
    counts = np.stack([table[c].to_numpy() for c in COUNTS], axis=1)
    return grow(features(counts), table["quality"].to_numpy().astype(float), list(FEATURES.values()))


def judge_quality(documents: DataFrame, trees: Trees, keep_from: float = KEEP_FROM) -> DataFrame:
    """doc_id, ``COUNTS``, base_failed, quality (0 to 1) and kept of every
    document.

    base_failed: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in repeated three-word windows.
    Others are kept if the trees' score reaches ``keep_from``. A null text has
    no words and fails. Repeated rows are judged each, and columns besides
    doc_id and text are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vars(trees))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown = Trees(**shared.value)
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)
            n_words, repeated = counts[:, COUNTS.index("n_words")], counts[:, COUNTS.index("n_repeat_words")]
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            score = grown.score(features(counts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(failed), pa.array(score), pa.array(~failed & (score >= keep_from))],
                [*batch.schema.names, "base_failed", "quality", "kept"],
            )

    columns = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), "base_failed boolean", "quality double", "kept boolean"])
    return count_texts(documents).mapInArrow(judge, columns)
