import pytest

from touchline.llm.url_filters import UrlFilter, host_and_path, judge_urls

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


@pytest.mark.parametrize("url, place", [
    ("https://WWW.Example.com/En/a?b#c", ("www.example.com", "/En/a")), ("http://x.org?q=/a", ("x.org", "")), ("http://x.org#/a", ("x.org", "")),
    ("x.org/a", ("", "")), ("a://b://c", ("b:", "//c")), ("http://", ("", "")), (None, ("", "")), ("", ("", "")), ("http://É.com/é", ("É.com", "/é")),
])
def test_host_and_path(url, place):
    assert host_and_path(url) == place


@pytest.mark.parametrize("url, rule", [
    ("http://a.com/x", "com/"), ("http://a.example.com/en/x", "example.com/en/"), ("http://m.www.example.com/en/x", "www.example.com/en/"),
    ("http://badexample.com/en/x", "com/"), ("http://example.com/EN/x", "com/"), ("http://a.com", None), ("http://b.net/es/", "net/es/"), ("http://b.net/es", None),
])
def test_the_longest_fitting_rule_decides(url, rule):
    judged = UrlFilter(RULES).judge(url)
    assert judged.rule == rule
    assert judged.verdict == dict((r, v) for v, r in RULES).get(rule, "allow")


@pytest.mark.parametrize("url, hits, verdict", [
    ("http://vile.org/", (1, 0, 0), "block"), ("http://devilement.org/vilest", (0, 0, 0), "allow"), ("http://a.org/red-red", (0, 2, 1), "allow"),
    ("http://red.org/Blue_sea", (0, 2, 2), "block"), ("http://a.org/deep%20sea", (1, 0, 0), "block"), ("http://a.org/deep--sea", (1, 0, 0), "block"),
    ("http://a.org/%76ile", (1, 0, 0), "block"), ("http://a.org/?q=blue#red", (0, 2, 2), "block"), (None, (0, 0, 0), "allow"),
])
def test_terms_count_between_word_boundaries(url, hits, verdict):
    judged = UrlFilter(strict=["vile", "deep sea"], soft=["red", "blue"]).judge(url)
    assert judged[4:] == hits and judged.verdict == verdict


def test_odd_rows_and_an_empty_table(spark):
    rows = [(1, None, 5), (1, None, 5), (None, "http://a.org/porn", 5), (2, "http://a.org/" + "free-" * 100_000, 5), (3, "", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict int")
    found = sorted((r.page_id or 0, r.verdict, r.soft_hits) for r in judge_urls(pages).collect())
    assert found == [(0, "block", 0), (1, "allow", 0), (1, "allow", 0), (2, "allow", 100_000), (3, "allow", 0)]
    assert judge_urls(pages.limit(0)).collect() == []
    assert judge_urls(pages, strict=[], soft=[]).count() == 5
