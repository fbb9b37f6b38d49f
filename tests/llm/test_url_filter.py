"""URL verdicts on small made-up pages, compared with a plain reading of the rules and links."""

import random

from starling.llm import url_filter

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judged(spark, pages, rules=RULES, redirects=None):
    frame = spark.createDataFrame([(i, url, html, "own") for i, (url, html) in enumerate(pages)],
                                  "page_id long, url string, html string, verdict string")
    links = spark.createDataFrame(redirects, "url string, target string") if redirects else None
    out = url_filter.judge(frame, spark.createDataFrame(rules, url_filter.RULE_FIELDS), ["page_id", "verdict"], links)
    return {r.row.page_id: (r.host, r.path, r.rule, r.verdict) for r in out.collect()}


def by_rules(url):
    """Host, path, rule and verdict of a URL, without aliases."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_rules_equal_plain_reading(spark):
    rng = random.Random(4)
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{rng.choice(['', 'a.', 'B.a.', 'not'])}{rng.choice(['example', 'Else'])}."
            f"{rng.choice(['net', 'com', 'org'])}{rng.choice(['', '/', '/en/1', '/de/2', '/fr/', '/EN/', '/en'])}"
            f"{rng.choice(['', '?u=http://x.net/', '#a/en/'])}" for _ in range(300)]
    urls += [None, "", "net/", "x.net/en/", "://", "http://", "http://net", "http://net/", "a://b://net/", "http://é.net/ü"]
    got = judged(spark, [(u, None) for u in urls])
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule, verdict = by_rules(url)
        assert got[i][:3] == (host, path, rule), url
        assert got[i][3] == verdict or verdict is None


def test_decisions_reach_aliases(spark):
    pages = [
        ("http://site.com/1", '<html><link rel="canonical" href="https://bad.net/1"></html>'),
        ("http://copy.com/1", "<META http-equiv='refresh' content='0; url=http://site.com/1?utm_source=x'>"),
        ("https://www.copy.com/1/#top", None),
        ("http://other.com/1", '<link href=/2 rel=canonical>'),
        ("http://other.com/2", ""),
        ("http://moved.com/3", None),
        ("http://both.com/4", '<link rel="canonical" href="//x.net/4">'),
        ("http://a.org/fr/4", '<link rel="canonical" href="http://both.com/4">'),
        ("http://example.com/%s" % ("x" * 100_000), "<link " * 1000),
    ]
    got = judged(spark, pages, redirects=[("http://moved.com/3", "http://old.net/3"), ("http://moved.com/3", None)])
    assert [got[i][3] for i in range(len(pages))] == [
        "block", "block", "block", "allow", "allow", "block", "allow", "allow", "allow"]
    assert got[7][2] == "org/fr/" and got[0][2] is None


def test_no_pages_and_no_rules(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, url_filter.RULE_FIELDS)
    assert url_filter.judge(empty, rules, ["page_id"]).count() == 0
    some = spark.createDataFrame([(1, "http://x.net/", None)] * 2, empty.schema)
    assert [r.verdict for r in url_filter.judge(some, rules.limit(0), ["page_id"]).collect()] == ["allow"] * 2
