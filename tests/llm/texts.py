"""Small document tables for the corpus tests. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ranges int, fingerprint string, n_words long"
SYLLABLES = {"en": ["th", "er", "ing", "ou", "whe", "tion"], "de": ["sch", "ung", "keit", "ein", "ver", "ü"]}


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n_words))


def table(spark, rows):
    """(doc_id, text, lang) rows with columns whose names operators use too."""
    return spark.createDataFrame([(i, t, lang, None, len(t or ""), 7, "x", 1) for i, t, lang in rows], SCHEMA)


def odd_rows():
    """Nulls, empty and very long texts, ties and repeated rows."""
    shared = prose(1, 60)
    return [
        (1, None, "en"), (2, "", None), (3, " \n\t ", "en"), (4, "123 !!! 456", "en"), (5, shared, "en"),
        (6, shared, "en"), (6, shared, "en"), (7, f"{prose(2, 30, 'de')} {shared} {prose(3, 30)}", "de"),
        (8, prose(4, 60_000), "en"), (9, "word", "en"), (9, prose(5, 80, "de"), "de"), (None, shared, None),
        (10, prose(6, 300, "de"), "de"), (11, "é 中文 <|endoftext|> \n\n a  b ", "en"),
    ]
