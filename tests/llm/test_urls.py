"""Rules against plain matching, and host ranks against dense power iteration."""

from __future__ import annotations

import numpy as np
import pytest

from tirelire.llm import urls

# Made-up pages that link to each other.
PAGES = [
    (1, "https://News.Example.NET/en/1", '<a href="https://good.org/fr/x">'), (2, "http://good.org/fr/x?q=1", '<a href=//friend.com/>'),
    (3, "http://friend.com/a", "no link"), (4, "http://spam.com/a", '<A HREF="http://bad.net/"> <a href="http://bad.net/2">'),
    (5, "http://bad.net/", None), (6, "http://bad.net?x", ""), (7, None, None), (8, "no host", "//"), (9, "http://www.friend.com/#t://u/", "x"),
    (10, "http://a.example.com/de/1", ""), (11, "http://notorg/fr/", ""), (12, "x://net/://y/", ""), (12, "x://net/://y/", ""),
]


@pytest.fixture(scope="module")
def judged(spark):
    pages = spark.createDataFrame([(*p, 1, 1) for p in PAGES], "page_id long, url string, html string, rank int, graph int")
    return urls.judge_urls(pages).collect()


def test_parts_rules_and_verdicts(judged):
    found = sorted((r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judged if r["rule"])
    assert found == [
        (1, "news.example.net", "/en/1", "example.net/en/", "allow"), (2, "good.org", "/fr/x", "org/fr/", "allow"),
        (5, "bad.net", "/", "net/", "block"), (10, "a.example.com", "/de/1", "example.com/de/", "block"),
        (12, "net", "/://y/", "net/", "block"), (12, "net", "/://y/", "net/", "block"),
    ]
    rest = {r["page_id"]: (r["host"], r["path"], r["verdict"]) for r in judged if not r["rule"]}
    assert rest == {
        3: ("friend.com", "/a", "allow"), 4: ("spam.com", "/a", "block"), 6: ("bad.net", "", "block"), 7: ("", "", "allow"),
        8: ("", "", "allow"), 9: ("www.friend.com", "/", "allow"), 11: ("notorg", "/fr/", "allow"),
    }


def test_ranks_match_dense_iteration(spark):
    links = [("a", "b", 0.5), ("a", "c", 0.5), ("b", "c", 1.0), ("c", "a", 1.0), ("d", "a", 1.0)]
    edges = spark.createDataFrame([("trust", *e) for e in links], "graph string, src string, dst string, share double")
    seeds = spark.createDataFrame([("trust", "b", 1.0)], "graph string, host string, weight double")
    found = {r["host"]: r["rank"] for r in urls.personalised_ranks(edges, seeds).collect()}
    names, flow = "abcd", np.zeros((4, 4))
    for src, dst, share in links:
        flow[names.index(dst), names.index(src)] = share
    exact = np.linalg.solve(np.eye(4) - urls.DAMPING * flow, (1 - urls.DAMPING) * np.array([0, 1, 0, 0]))
    assert [found.get(n, 0.0) for n in names] == pytest.approx(exact, abs=urls.TOLERANCE / (1 - urls.DAMPING))


def test_far_hosts_are_ranked_however_many_seeds_there_are(spark):
    chain = ["s0", "c1", "c2", "c3", "c4"]
    edges = spark.createDataFrame([("trust", a, b, 1.0) for a, b in zip(chain, chain[1:])], "graph string, src string, dst string, share double")
    seeds = spark.createDataFrame([("trust", f"s{i}", 1.0) for i in range(1000)], "graph string, host string, weight double")
    found = {r["host"]: r["rank"] for r in urls.personalised_ranks(edges, seeds).collect()}
    exact = [(1 - urls.DAMPING) * urls.DAMPING**i for i in range(5)]
    assert [found.get(host, 0.0) for host in chain] == pytest.approx(exact, rel=urls.TOLERANCE)


def test_hosts_stand_where_most_of_their_pages_do(spark):
    # Made-up pages: of one host the rules block most, of the other they allow most.
    pages = [("http://a.example.net/de/1", ""), ("http://a.example.net/de/2", ""), ("http://a.example.net/en/1", ""),
             ("http://b.example.net/de/1", ""), ("http://b.example.net/en/1", ""), ("http://b.example.net/en/2", ""),
             ("http://one.com/", "<a href='http://a.example.net/de/1'>"), ("http://two.com/", "<a href='http://b.example.net/en/1'>")]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r["host"]: r["verdict"] for r in urls.judge_urls(table).filter("rule IS NULL").collect()}
    assert found == {"one.com": "block", "two.com": "allow"}


def test_a_blocked_page_does_not_block_its_host(spark):
    # Made-up pages: a large host with one blocked page, and hosts that link to it or to a blocked host.
    bad = "<a href='http://bad.net/1'>"
    pages = [(f"http://example.com/en/{i}", "") for i in range(999)] + [("http://example.com/de/1", "")]
    pages += [("http://bad.net/1", ""), ("http://fan.com/", "<a href='http://example.com/de/1'>"), ("http://ring.com/" + "x" * 90_000, bad),
              ("http://mostly.com/", bad * 2 + "<a href='http://other.com/'>"), ("http://once.com/", bad + "<a href='http://other.com/'>" * 3)]
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {(r["host"], r["verdict"]) for r in urls.judge_urls(table).filter("rule IS NULL").collect()}
    assert found == {("example.com", "allow"), ("fan.com", "allow"), ("ring.com", "block"), ("mostly.com", "block"), ("once.com", "allow")}


def test_no_pages(spark):
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
