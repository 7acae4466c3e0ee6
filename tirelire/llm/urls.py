"""URL filtering by rules and by where a host stands in the link graph.

Rules decide the URLs they fit. For the rest, trust spreads from trusted hosts
along links, and distrust from blocked hosts against them: a host is good if
good hosts link to it, and suspect if much of what it links to is blocked. Both
are personalised PageRanks over host edges. A host is blocked if its distrust is
large, and larger than its trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tirelire.llm.tables import corpus_table, stored

# A rule is a host with a path prefix; it also fits all subdomains of the host.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

# Share of a host's score that it passes on along its links, and the part of a
# seed's score that a step may still add to any host when spreading stops.
DAMPING = 0.7
TOLERANCE = 2e-3
# A host is a seed if the rules decide at least this share of its pages one way.
SEED_SHARE = 0.5
# Distrust from here on is large. A host of which all pages are blocked has 1 - DAMPING,
# one that links only to such hosts has DAMPING times that.
SUSPECT = 0.3 * (1 - DAMPING)

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ABSOLUTE_LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(host: Column) -> Column:
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_url_parts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, host, path)`` per row; host and path are empty for a NULL url or one without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.select(
        "page_id", "url", _lower(F.regexp_extract(url, URL_PARTS, 1)).alias("host"),
        F.regexp_extract(url, URL_PARTS, 2).alias("path"),
    )


def _within(host: Column, domain: str) -> Column:
    return (host == domain) | host.endswith(f".{domain}")


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else NULL."""
    found = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        found = found.when(_within(host, domain) & path.startswith(slash + start), F.lit(rule))
    return found


def _ruling(rule: Column, rules: dict[str, str]) -> Column:
    """What ``rule`` says, NULL if it is NULL."""
    verdict = F.lit(None).cast("string")
    for known, given in rules.items():
        verdict = F.when(rule == known, given).otherwise(verdict)
    return verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """``(src, dst, share)``: links between different hosts, as shares of all links that leave ``src``.

    Besides the absolute links in the html, a host and its parent domain link to
    each other if both have pages.
    """
    parts = pages.select(_lower(F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS, 1)).alias("src"), "html")
    links = parts.filter("html LIKE '%//%'").select(
        "src", F.explode(F.regexp_extract_all("html", F.lit(ABSOLUTE_LINK), F.lit(1))).alias("dst")
    ).groupBy("src", _lower(F.col("dst")).alias("dst")).agg(F.count("*").alias("links"))
    hosts = parts.select("src").distinct()
    parents = hosts.select("src", F.regexp_extract("src", r"^[^.]*\.(.+)$", 1).alias("dst")).join(
        hosts.select(F.col("src").alias("dst")), "dst", "left_semi"
    ).select("src", "dst", F.lit(1).alias("links"))
    back = parents.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "links")
    edges = links.unionByName(parents).unionByName(back).filter("src != dst AND src != '' AND dst != ''").groupBy(
        "src", "dst"
    ).agg(F.sum("links").alias("links"))
    # Both sides are stored, so Spark can split the links of a host that has very many.
    edges = stored(edges, "host-links")
    leaving = stored(edges.groupBy("src").agg(F.sum("links").alias("all_links")), "links-per-host")
    return edges.join(leaving, "src").select("src", "dst", (F.col("links") / F.col("all_links")).alias("share"))


def personalised_ranks(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(graph, host, rank)``: PageRank that restarts at the seeds only.

    ``edges`` has ``(graph, src, dst, share)`` and ``seeds`` ``(graph, host, weight)``:
    several graphs are ranked in one go. Hosts that no seed reaches are absent.
    Weights are taken as they are, so a score does not depend on seeds elsewhere.
    """
    start = seeds.withColumn("rank", (1 - DAMPING) * F.col("weight"))
    ranks = stored(start.select("graph", "host", "rank", F.col("rank").alias("added")), "host-seeds")
    # Each step passes on what the one before it added, and that shrinks with every link passed.
    while not ranks.filter(F.col("added") > TOLERANCE).isEmpty():
        passed = ranks.join(edges, (ranks["host"] == edges["src"]) & (ranks["graph"] == edges["graph"])).select(
            edges["graph"], F.col("dst").alias("host"), (F.col("added") * F.col("share") * DAMPING).alias("added")
        )
        before = ranks.select("graph", "host", "rank", F.lit(0.0).alias("added"))
        ranks = stored(
            passed.withColumn("rank", F.col("added")).unionByName(before).groupBy("graph", "host").agg(
                F.sum("rank").alias("rank"), F.sum("added").alias("added")
            ), "host-ranks",
        )
    return ranks.select("graph", "host", "rank")


def host_standing(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(host, trust, distrust)`` for hosts that the seeds reach.

    A host is a trusted seed if the rules allow at least half of its pages, a
    blocked seed if they block at least half; that share is its weight. So a
    few blocked pages say nothing about the rest of a host, nor about hosts that
    link to it. Distrust runs against the links in the shares of the linking
    host: it tells how much of what a host links to is blocked.
    """
    edges = host_edges(pages)
    against = edges.select(F.lit("distrust").alias("graph"), F.col("dst").alias("src"), F.col("src").alias("dst"), "share")
    both = stored(edges.select(F.lit("trust").alias("graph"), "src", "dst", "share").unionByName(against), "host-edges")
    parts = with_url_parts(pages.select("page_id", "url"))
    ruling = _ruling(fitting_rule(F.col("host"), F.col("path"), rules), rules)
    shares = parts.select("host", ruling.alias("ruling")).groupBy("host").agg(*[
        (F.count_if(F.col("ruling") == given) / F.count("*")).alias(graph) for given, graph in (("allow", "trust"), ("block", "distrust"))
    ])
    seeds = shares.unpivot("host", ["trust", "distrust"], "graph", "weight").filter(F.col("weight") >= SEED_SHARE)
    ranks = personalised_ranks(both, seeds)
    return ranks.groupBy("host").agg(
        F.sum(F.when(F.col("graph") == "trust", F.col("rank")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("graph") == "distrust", F.col("rank")).otherwise(0.0)).alias("distrust"),
    )


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` per row of ``pages``.

    ``verdict`` is that of the longest fitting rule. Without one, a host is
    blocked if its distrust is above ``SUSPECT`` and above its trust; hosts that
    no seed reaches, and urls without a host, are allowed. Urls may be of any
    length. Rows that repeat are judged alike; other columns are ignored.
    """
    parts = with_url_parts(pages).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    # Stored, so that Spark can split the pages of a host that has very many.
    standing = stored(host_standing(pages, rules), "host-standing")
    verdict = _ruling(F.col("rule"), rules)
    suspect = F.coalesce(F.col("distrust") > F.greatest(F.lit(SUSPECT), "trust"), F.lit(False))
    return parts.join(standing, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(verdict, F.when(suspect, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """A verdict for the url of every page of ``pages``."""
    return judge_urls(corpus_table(spark, location, "pages"))
