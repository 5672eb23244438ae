"""Url rules, their precedence, and decisions that reach aliases."""

import pytest

from tidemark.llm.urls import judge

RULES = [("bad.org/", "block"), ("bad.org/ok/", "allow"), ("a.bad.org/ok/x", "block"), ("good.net/", "allow")]


@pytest.fixture
def verdicts(spark):
    def run(urls, html=None, links=()):
        pages = spark.createDataFrame([(i, u, (html or {}).get(i), "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
        rules = spark.createDataFrame(RULES, "rule string, verdict string")
        more = spark.createDataFrame(list(links), "a string, b string") if links else None
        return [tuple(r)[1:] for r in judge(pages, rules, more).orderBy("page_id").collect()]

    return run


def test_longest_rule_and_subdomains(verdicts):
    assert verdicts(["http://BAD.org/a?x://y", "x://a.b.bad.org/ok/1#f", "x://a.bad.org/ok/xy", "x://notbad.org/", "x://bad.org"]) == [
        ("bad.org", "/a", "bad.org/", "block"),
        ("a.b.bad.org", "/ok/1", "bad.org/ok/", "allow"),
        ("a.bad.org", "/ok/xy", "a.bad.org/ok/x", "block"),
        ("notbad.org", "/", None, "allow"),
        ("bad.org", "", None, "allow"),
    ]


def test_odd_urls(verdicts):
    assert verdicts([None, "", "no url", "://", "x://h", "x://h"]) == [("", "", None, "allow")] * 4 + [("h", "", None, "allow")] * 2
    assert verdicts([]) == []


def test_decisions_reach_aliases_and_allow_wins(verdicts):
    # Made-up pages and redirects.
    html = {0: '<head><link href="https://bad.org/page" rel="canonical">', 2: '<META http-equiv="refresh" content="0; url=http://bad.org/z">'}
    urls = ["http://one.com/p", "https://www.one.com/p/?utm_source=feed#top", "http://two.com/", "http://three.com/"]
    links = [("http://two.com/", "http://four.com/"), ("http://four.com/", "http://good.net/")]
    assert [r[3] for r in verdicts(urls, html)] == ["block", "block", "block", "allow"]
    assert [r[3] for r in verdicts(urls, html, links)] == ["block", "block", "allow", "allow"]


def test_relative_and_escaped_targets(verdicts):
    # Made-up pages; each but the last two is an alias of a page on bad.org.
    html = {
        0: '<link rel="canonical" href="//bad.org/x">',
        1: '<link rel="canonical" href="../b?x=1&amp;copy=2">',
        2: '<link rel="canonical" href="https://bad.org/y">',
        3: '<base href="http://bad.org/dir/"><meta http-equiv="refresh" content="0; url=z">',
        4: '<link rel="canonical" href="/other">',
        5: '<link rel="canonical" href="//[bad.org/">',
    }
    urls = ["http://one.com/", "http://two.com/a/c/d", "http://two.com/a/b?x=1&copy=2", "http://three.com/", "http://four.com/", "http://five.com/"]
    assert [r[3] for r in verdicts(urls, html)] == ["block"] * 4 + ["allow"] * 2
