"""Rules, the flow of trust against power iteration, and odd pages."""

import numpy as np

from tests.conftest import data_dir
from tidemark.llm import host_trust
from tidemark.llm.queries import URL_RULES, page_verdicts


def test_rules_hosts_and_paths(spark):
    # Made up for the test.
    cases = {
        "https://Blog.X.org/a?b#c": ("blog.x.org", "/a", "org/", "allow"),
        "http://example.org/es/1": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://www.example.org/en/12#x": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://notexample.org/en/12": ("notexample.org", "/en/12", "org/", "allow"),
        "http://a.com/fr/://b.org/": ("a.com", "/fr/://b.org/", "com/fr/", "allow"),
        "http://a.com?x=/fr/": ("a.com", "", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, None, "own") for i, u in enumerate(cases)], "page_id long, url string, html string, trust string")
    rows = host_trust.judge_pages(pages, URL_RULES).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == cases
    assert host_trust.judge_pages(pages.limit(0), URL_RULES).count() == 0


def test_flow_equals_power_iteration(spark):
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "c", 2), ("c", "a", 1), ("d", "a", 5)]
    names = "abcd"
    matrix = np.zeros((4, 4))
    for s, t, n in edges:
        matrix[names.index(t), names.index(s)] = n / sum(m for x, _, m in edges if x == s)
    seed = np.array([0.25, 0, 0, 0.75])
    rank = seed
    for _ in range(host_trust.ROUNDS):
        rank = (1 - host_trust.DAMPING) * seed + host_trust.DAMPING * matrix @ rank
    got = host_trust.flow(spark.createDataFrame(edges, "source string, target string, links long"), spark.createDataFrame([("a", 1), ("d", 3)], "host string, weight long"))
    got = {r.host: r["rank"] for r in got.collect()}
    assert all(abs(got.get(n, 0) - r) < 1e-12 for n, r in zip(names, rank, strict=True))


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    # Made up for the test: a host without rules that links to a blocked one, and one linked from an allowed one.
    def links(*urls):
        return "".join(f'<a href="{u}">x</a>' for u in urls)

    pages = [(1, "http://bad.com/de/1", ""), (2, "http://ring.net/1", links("http://bad.com/de/1")), (3, "http://good.org/", links("https://friend.net/x")), (4, "http://friend.net/", None)]
    out = host_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), URL_RULES).collect()
    assert {r.page_id: r.verdict for r in out} == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_sample_tables(spark):
    for folder in ("sf0.001", "odd"):
        assert page_verdicts(spark, data_dir(folder)).count() == spark.read.parquet(data_dir(folder) + "/pages.parquet").count()


def test_a_host_with_more_allowed_than_blocked_pages_is_trusted(spark):
    """Made up for the test: many allowed pages elsewhere do not lessen what this host's own say."""
    pages = [(i, f"http://site{i}.org/") for i in range(50)]
    pages += [(100 + i, f"http://mixed.com/fr/{i}") for i in range(3)] + [(103, "http://mixed.com/de/1"), (104, "http://mixed.com/about")]
    pages += [(200, "http://bad.com/fr/1"), (201, "http://bad.com/de/1"), (202, "http://bad.com/de/2"), (203, "http://bad.com/about")]
    df = spark.createDataFrame([(*p, "") for p in pages], "page_id long, url string, html string")
    verdicts = {r.page_id: r.verdict for r in host_trust.judge_pages(df, URL_RULES).collect()}
    assert verdicts[104] == "allow" and verdicts[203] == "block"
