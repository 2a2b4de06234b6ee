"""Web addresses judged by host and path rules and by the words they contain.

A rule such as ``example.com/en/`` decides for the addresses it fits. All others
are judged by a vocabulary: an Aho-Corasick automaton finds its terms in one walk
over the address, and a term counts only where it stands between word boundaries,
so that ``essex`` or ``middlesex`` hold no term. One strict term rejects an
address; soft terms, each harmless alone, reject it if several different ones meet.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.batches import slices

ALLOW, BLOCK = "allow", "block"

#: Terms that leave no doubt: adult sites, unlicensed drugs, gambling, link spam.
STRICT_TERMS = (
    "porn", "porno", "pornhub", "xxx", "hentai", "milf", "camgirl", "camgirls", "sex cam", "sex cams", "sex tube",
    "viagra", "cialis", "cheap pills", "buy pills", "online casino", "casino bonus", "spam farm", "link farm", "warez",
)
#: Terms that are common on such sites and also elsewhere.
SOFT_TERMS = (
    "adult", "amateur", "babe", "babes", "bet", "betting", "bonus", "buy", "cam", "cams", "casino", "cheap", "crack",
    "dating", "discount", "erotic", "escort", "escorts", "free", "girls", "hot", "jackpot", "keygen", "loan", "naked",
    "nude", "pharmacy", "pills", "poker", "replica", "sex", "sexy", "slots", "spam", "teen", "torrent", "tube",
)
#: So many different soft terms reject an address.
SOFT_LIMIT = 2

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BETWEEN_WORDS = re.compile(r"[\W_]+")
RESULT = "page_id long, host string, path string, rule string, verdict string, strict_hits int, soft_hits int, soft_terms int"


class Judgement(NamedTuple):
    host: str
    path: str
    rule: str | None
    verdict: str
    strict_hits: int
    soft_hits: int
    soft_terms: int


def host_and_path(url: str | None) -> tuple[str, str]:
    """The host, A-Z lower-cased, and the path up to a query or fragment; both
    empty for a null address or one without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    place = re.split(r"[?#]", rest, maxsplit=1)[0]
    host, slash, path = place.partition("/")
    return host.translate(LOWER), slash + path


class UrlFilter:
    """Rules and vocabulary, ready to judge addresses.

    ``rules`` are (verdict, host and path) pairs. A rule fits its host and all
    subdomains where the path starts with the rule's; the longest one decides.
    """

    def __init__(self, rules: Iterable[tuple[str, str]] = (), strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT):
        import ahocorasick

        self.soft_limit = soft_limit
        self.rules: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.rules.setdefault(host, []).append((slash + path, rule, verdict))
        self.terms = ahocorasick.Automaton()
        for term in soft:
            self.terms.add_word(term, (term, False))
        for term in strict:
            self.terms.add_word(term, (term, True))
        self.terms.make_automaton()

    def rule_for(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict."""
        fitting = []
        domain = host
        while domain:
            fitting += [(rule, verdict) for start, rule, verdict in self.rules.get(domain, ()) if path.startswith(start)]
            domain = domain.partition(".")[2]
        return max(fitting, key=lambda found: len(found[0]), default=None)

    def hits(self, url: str | None) -> tuple[int, int, int]:
        """Occurrences of strict terms, of soft terms, and how many different
        soft terms occur. Percent codes are read as the characters they stand
        for, and any run of other signs as one space between words."""
        # A space at either end makes every word boundary a space.
        text = BETWEEN_WORDS.sub(" ", f" {unquote(url or '').lower()} ")
        strict, soft = 0, []
        if len(self.terms):
            for last, (term, is_strict) in self.terms.iter(text):
                if text[last + 1] == " " and text[last - len(term)] == " ":
                    strict += is_strict
                    soft += [] if is_strict else [term]
        return strict, len(soft), len(set(soft))

    def judge(self, url: str | None) -> Judgement:
        host, path = host_and_path(url)
        strict, soft, different = self.hits(url)
        rule, verdict = self.rule_for(host, path) or (None, BLOCK if strict or different >= self.soft_limit else ALLOW)
        return Judgement(host, path, rule, verdict, strict, soft, different)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (), strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """page_id, host, path, deciding rule and verdict of every page's url, with
    the number of strict hits, soft hits and different soft terms.

    ``rules`` and terms are settings of the caller and travel with the tasks;
    nothing is shuffled. A null url is allowed, with empty host and path. Rows
    are judged one by one, so repeated ones are returned each, also with a null
    page_id. Columns besides page_id and url are ignored.
    """

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        url_filter = UrlFilter(rules, strict, soft, soft_limit)
        for batch in slices(batches, 4096):
            found = pa.Table.from_pylist([url_filter.judge(u)._asdict() for u in batch.column(1).to_pylist()], schema=FOUND)
            yield from found.add_column(0, "page_id", batch.column(0)).to_batches()

    return pages.selectExpr("CAST(page_id AS LONG)", "url").mapInArrow(judged, RESULT)


FOUND = pa.schema([(name, pa.int32() if name.endswith(("hits", "terms")) else pa.string()) for name in Judgement._fields])
