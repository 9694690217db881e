"""Allow or block pages by rules, and by what links say where no rule fits.

Pages that a rule allows or blocks are seeds. Trust flows from allowed seeds
along links (personalised PageRank); distrust flows from blocked seeds against
them, to hosts that link there. A host with clearly more distrust than trust is
blocked. The graph has one edge per pair of hosts and stays in Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
ROUNDS = 12
"""Steps that trust travels; what goes further is under DAMPING ** ROUNDS, a seventh."""
CHECKPOINT_EVERY = 4
MARGIN = 1.0
"""A host is blocked when its distrust exceeds its trust this many times."""


def host_of(url: str | Column) -> Column:
    """From the first ``://`` to a slash, question mark, hash or the end; A-Z in lower case; else empty."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: str, path: str, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits as ``struct(rule, verdict)``, else null.

    A rule is ``host/path`` and a verdict. It fits its host and all subdomains
    if the path starts with the rule's.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        own = (F.col(host) == name) | F.endswith(F.col(host), F.lit("." + name))
        fits.append(F.when(own & F.startswith(F.col(path), F.lit(slash + rest)), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits)


def host_links(pages: DataFrame, host: str, html: str) -> DataFrame:
    """Links between different hosts: ``source, target, links``."""
    targets = F.regexp_extract_all(F.col(html), F.lit("(?i)href\\s*=\\s*[\"']?(https?://[^\\s\"'<>]+)"), F.lit(1))
    links = pages.select(F.col(host).alias("source"), F.explode(F.transform(targets, host_of)).alias("target"))
    return links.filter("source != '' AND target != '' AND source != target").groupBy("source", "target").agg(F.count("*").alias("links"))


def flow(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, all_weight: float | None = None) -> DataFrame:
    """Personalised PageRank: ``host, rank`` for hosts reached from ``seeds`` (``host, weight``).

    Ranks are shares of ``all_weight``, by default that of the seeds; flows with
    the same one can be compared.
    """
    total = edges.groupBy("source").agg(F.sum("links").alias("total"))
    # Read in every round, so it is written once.
    edges = edges.join(total, "source").select("source", "target", (F.col("links") / F.col("total")).alias("share")).checkpoint()
    all_weight = all_weight or seeds.agg(F.sum("weight")).first()[0] or 1
    start = seeds.select("host", (F.col("weight") / F.lit(float(all_weight))).alias("rank")).checkpoint()
    again = start.select("host", (F.col("rank") * (1 - DAMPING)).alias("rank"))
    ranks = start
    for i in range(1, rounds + 1):
        moved = edges.join(ranks, edges.source == ranks.host).select(F.col("target").alias("host"), (F.col("rank") * F.col("share") * DAMPING).alias("rank"))
        ranks = again.unionByName(moved).groupBy("host").agg(F.sum("rank").alias("rank"))
        if i % CHECKPOINT_EVERY == 0:
            ranks = ranks.checkpoint()
    return ranks


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]], url: str = "url", html: str = "html", margin: float = MARGIN) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest fitting rule decides; elsewhere the host's trust and distrust
    do, and a host that neither reaches is allowed. Pages without a host are
    allowed. Columns of these names, and ``html``, are replaced or dropped.
    """
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    pages = pages.drop(*(c for c in added if c not in (url, html)))
    split = pages.withColumns({"host": host_of(url), "path": path_of(url)}).withColumn("_rule", longest_rule("host", "path", rules))
    links = host_links(split, "host", html)
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    ruled = split.filter("_rule IS NOT NULL AND host != ''").groupBy("host", F.col("_rule.verdict").alias("verdict")).agg(F.count("*").alias("weight")).checkpoint()
    # On one scale: a page that a rule blocks weighs as much as one that a rule allows.
    pages_ruled = ruled.agg(F.sum("weight")).first()[0]
    seeds = {"trust": (links, "allow"), "distrust": (back, "block")}
    flows = {name: flow(edges, ruled.filter(F.col("verdict") == verdict), all_weight=pages_ruled) for name, (edges, verdict) in seeds.items()}
    hosts = reduce(lambda a, b: a.join(b, "host", "full"), [f.withColumnRenamed("rank", name) for name, f in flows.items()])
    # Pages of the largest hosts are spread by adaptive execution; the other side has one row a host.
    judged = split.drop(html).join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_links = F.when(F.col("distrust") > margin * F.col("trust"), "block").otherwise("allow")
    columns = [c for c in pages.columns if c != html]
    return judged.select(*columns, "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_links).alias("verdict"), "trust", "distrust")
