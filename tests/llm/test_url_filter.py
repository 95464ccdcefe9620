"""Verdicts on web addresses, against a plain reading of the rules."""

import random

from ordermend.llm.url_filter import Rule, UrlFilter, filter_urls

RULES = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"), Rule("block", "net/es/")]


def judged(spark, urls, rules=(), **vocabulary):
    pages = spark.createDataFrame([(i, u, "x", i) for i, u in enumerate(urls)], "page_id long, url string, host string, _id long")
    rows = filter_urls(pages, rules, **vocabulary).orderBy("page_id").collect()
    assert [r["page_id"] for r in rows] == list(range(len(urls)))
    return rows


def test_hosts_paths_and_rules(spark):
    urls = {
        "https://Blog.EXAMPLE.com/en/1?x=/en/": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://com/": ("com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://a.net/es/x://y": ("a.net", "/es/x://y", "net/es/", "block"),
        "http://a.net#/es/": ("a.net", "", None, "allow"),
        "a.net/es/": ("", "", None, "allow"),
        "x\n://b.net/es/\n": ("b.net", "/es/\n", "net/es/", "block"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://" + "a." * 50_000 + "com/" + "b" * 100_000: ("a." * 50_000 + "com", "/" + "b" * 100_000, "com/", "allow"),
    }
    for row, want in zip(judged(spark, list(urls), RULES), urls.values()):
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == want


def test_longest_rule_wins():
    """All rules that fit are tried in the plain way."""
    draw = random.Random(3)
    hosts = [".".join(draw.choices("abc", k=draw.randint(1, 3))) for _ in range(40)]
    paths = ["/" + "".join(draw.choices("ab/", k=draw.randint(0, 3))) for _ in range(40)]
    rules = sorted({h + p for h, p in zip(hosts, paths)})
    by_host = UrlFilter(tuple(Rule("block", r) for r in rules))
    for _ in range(500):
        host, path = ".".join(draw.choices("abc", k=draw.randint(1, 4))), "/" + "".join(draw.choices("ab/", k=5))
        fits = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        want = max(fits, key=lambda r: (len(r), r.index("/")), default=None)
        got = by_host.rule_for(host, path)
        assert (got and got.place) == want


def test_vocabulary(spark):
    urls = ["http://good.org/essex/adsorb", "http://x.org/CASINO-night", "http://ads.x.org/ads", "http://ads.x.org/track/1",
            "http://x.org/%63asino", "http://x.org/casinos", "http://x.org/my_casino", "ads casino"]
    rows = judged(spark, urls)
    assert [r["verdict"] for r in rows] == ["allow", "block", "allow", "block", "block", "allow", "block", "block"]
    assert [(r["strict_terms"], r["soft_terms"]) for r in rows][:4] == [(0, 0), (1, 0), (0, 1), (0, 2)]
    assert [r["verdict"] for r in judged(spark, urls, strict=("good",), soft=())][:2] == ["block", "allow"]
    assert {r["verdict"] for r in judged(spark, urls, strict=(), soft=())} == {"allow"}


def test_terms_against_plain_search(spark):
    draw = random.Random(5)
    terms = UrlFilter(strict=("aa", "aab", "b"), soft=("a", "ba"))
    for _ in range(400):
        url = "".join(draw.choices("aab-/", k=12))
        words = set("".join(c if c.isalnum() else " " for c in url).split())
        assert terms.terms_in(url) == (words & {"aa", "aab", "b"}, words & {"a", "ba"})


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(pages, RULES).collect() == []
