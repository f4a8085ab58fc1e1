import random

from accesslens.llm import urls
from accesslens.llm.urls import Rule, UrlTrie, judge_urls

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/d", "block"), Rule("b.net", "", "allow")]


def _by_search(rules, host, path):
    fit = [r for r in rules if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return max(fit, key=lambda r: (len(r.name), len(r.host)), default=None)


def test_trie_equals_a_search_of_all_rules():
    draw = random.Random(2)
    hosts = ["a", "b.a", "c.b.a", "ab", "a.a"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/xy", "//", "/x//y"]
    for _ in range(300):
        names = {(draw.choice(hosts), draw.choice(paths)) for _ in range(6)}
        rules = [Rule(h, p, "block") for h, p in names]
        trie = UrlTrie(rules)
        for host in [*hosts, "", "z.c.b.a", "xb.a"]:
            for path in [*paths, "/x/yz/q"]:
                assert trie.longest(host, path) == _by_search(rules, host, path)


def test_judges_urls(spark, monkeypatch):
    rows = [
        (1, "http://A.Example.NET/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
        (2, "http://example.net/de/", "example.net", "/de/", "net/", "block"),
        (3, "http://example.net", "example.net", "", None, "allow"),
        (4, "https://example.com/den#x", "example.com", "/den", "example.com/d", "block"),
        (5, "//example.net/", "", "", None, "allow"),
        (6, None, "", "", None, "allow"),
        (None, "x://b.net?u=http://c/", "b.net", "", "b.net", "allow"),
        (6, None, "", "", None, "allow"),
        (7, "http://" + "a." * 5000 + "net/" + "x/" * 5000, "a." * 5000 + "net", "/" + "x/" * 5000, "net/", "block"),
    ]
    pages = spark.createDataFrame([(*r[:2], "x") for r in rows], "page_id long, url string, host string")
    whole = judge_urls(pages, RULES)
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(((r[0], *r[2:]) for r in rows), key=repr)
    monkeypatch.setattr(urls, "TRIE_CHARACTERS", 8)  # so that every rule has a trie of its own
    assert set(judge_urls(pages, RULES).collect()) == set(whole.collect())
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], "block").collect()} == {"block"}
