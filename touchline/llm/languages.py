"""Language proportions of documents, multilingual ones included.

A document is a mixture: each word comes from one of its languages, with the
likelihood that language's character n-grams give the word. Expectation-
maximisation estimates the proportions, first over all languages; then
languages are dropped, the least one first, as long as the likelihood lost is
smaller than the penalty on another parameter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm.batches import slices

GRAM = 3
BUCKETS = 1 << 17
#: Labelled documents that a language's n-grams are counted in, about.
FIT_DOCUMENTS = 3_000
SMOOTHING = 0.5
ROUNDS = 8
UNKNOWN = "und"
SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of n-gram buckets, one column for each language."""

    languages: list[str]
    log_likelihood: np.ndarray


_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letters


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """n-gram buckets of a text's letters, and where in them each word starts.

    Words are runs of letters, lower-cased; each letter gives the n-gram that
    ends with it, padded at the word's start.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[points]
    padded = np.concatenate([np.full(GRAM - 1, SPACE, np.uint32), np.where(is_letter, points, SPACE)])
    count = len(points)
    mixed = padded[GRAM - 1:].astype(np.uint64)
    inside = np.ones(count, bool)
    for back in range(1, GRAM):
        before = padded[GRAM - 1 - back:GRAM - 1 - back + count]
        inside &= before != SPACE
        mixed = mixed * np.uint64(0x100000001B3) + np.where(inside, before, SPACE)
    starts = is_letter & (padded[GRAM - 2:GRAM - 2 + count] == SPACE)
    mixed = mixed[is_letter] * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(47)).astype(np.int64) % BUCKETS, np.flatnonzero(starts[is_letter])


def fit(documents: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Count n-grams in about ``fit_documents`` texts of each non-null lang,
    chosen by a hash of doc_id. Needs doc_id, text and lang."""
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, fit_documents / sizes[lang]))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000)

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[lang] = seen.get(lang, 0) + np.bincount(grams(text)[0], minlength=BUCKETS)
        for lang, n in seen.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at, "n": n[at]})

    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    tallied = chosen.select("text", "lang").mapInArrow(tally, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = tallied.toArrow()
    column = np.array([languages.index(x) for x in table["lang"].to_pylist()], np.int64)
    counts[table["bucket"].to_numpy(), column] += table["n"].to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def expectation_maximisation(likelihood: np.ndarray, lengths: np.ndarray, shares: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of each document, and its log-likelihood under them up to a
    constant. ``likelihood`` has a row for each language and a column for each
    word; documents are runs of ``lengths`` words. ``shares`` are the first
    guess, by language and document; languages at zero stay there."""
    starts = np.append(0, np.cumsum(lengths)[:-1])
    for _ in range(rounds):
        joint = likelihood * np.repeat(shares, lengths, axis=1)
        joint /= joint.sum(axis=0)
        shares = np.add.reduceat(joint, starts, axis=1) / lengths
        shares = (shares / shares.sum(axis=0)).astype(likelihood.dtype)
    total = np.log((likelihood * np.repeat(shares, lengths, axis=1)).sum(axis=0, dtype=np.float64))
    return shares, np.add.reduceat(total, starts)


def proportions(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Language proportions of each text; a row of zeros where it has no letter."""
    found = np.zeros((len(texts), len(model.languages)))
    if not model.languages:
        return found
    rows, scores, lengths = [], [], []
    for i, text in enumerate(texts):
        buckets, starts = grams(text)
        if len(starts):
            rows.append(i)
            lengths.append(len(starts))
            scores.append(np.add.reduceat(model.log_likelihood[buckets], starts))
    if not rows:
        return found
    lengths = np.array(lengths)
    words = np.ascontiguousarray(np.concatenate(scores).T)
    # A floor keeps a word that one language can't explain from deciding alone.
    likelihood = np.exp(np.maximum(words - words.max(axis=0), -30))
    everyone, penalty = np.arange(len(rows)), 0.5 * np.log(lengths)
    even = np.full((len(model.languages), len(rows)), 1 / len(model.languages), likelihood.dtype)
    shares, best = expectation_maximisation(likelihood, lengths, even)
    for _ in range(len(model.languages) - 1):
        fewer = shares.copy()
        fewer[np.where(fewer > 0, fewer, 2).argmin(axis=0), everyone] = 0
        possible = fewer.sum(axis=0) > 0
        fewer[:, ~possible] = shares[:, ~possible]
        fewer, score = expectation_maximisation(likelihood, lengths, fewer / fewer.sum(axis=0))
        better = possible & (score + penalty >= best)
        if not better.any():
            break
        shares[:, better], best[better] = fewer[:, better], score[better]
    found[rows] = shares.T
    return found


def identify_languages(documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, lang_pred, score and proportions of every document.

    lang_pred is the language with the largest proportion and score that
    proportion; ties go to the first name. proportions maps each language found
    to its share. A text that is null or has no letter is ``und`` with score 0,
    and so is every text if no language was learned. Only the text is looked
    at; repeated rows are judged each, and other columns are ignored.
    """
    added = T.StructType.fromDDL("lang_pred string, score double, proportions map<string,double>")
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.log_likelihood))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = LanguageModel(*shared.value)
        names = np.array([*learned.languages, UNKNOWN], dtype=object)
        for batch in slices(batches):
            found = proportions([t or "" for t in batch.column("text").to_pylist()], learned)
            score = found.max(axis=1, initial=0)
            top = np.where(score > 0, found.argmax(axis=1) if found.shape[1] else 0, len(names) - 1)
            shares = [[(names[k], float(row[k])) for k in np.flatnonzero(row)] for row in found]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(names[top], pa.string()), pa.array(np.minimum(score, 1.0)), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                [*keep, *added.fieldNames()],
            )

    rows = documents.select("text", *(c for c in keep if c != "text"))
    return rows.mapInArrow(judge, T.StructType([*rows.select(*keep).schema, *added]))
