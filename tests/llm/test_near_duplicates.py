"""Near-duplicate groups against a comparison of every two sets."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import near_duplicates as near
from tidemark.llm.components import connected_components
from tidemark.sources.tables import read_table


def brute(rows, words, percent):
    """The number of shingles and the smallest linked key for each (key, text)."""
    sets = []
    for _, text in rows:
        own = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(words, len(own))
        sets.append(frozenset(tuple(own[i : i + size]) for i in range(len(own) - size + 1)) if own else frozenset())
    root = {s: s for s in sets}

    def find(s):
        while root[s] != s:
            s = root[s]
        return s

    holders = defaultdict(set)
    for s in root:
        for x in s:
            holders[x].add(s)
    for s in root:
        shared = defaultdict(int)
        for x in s:
            for t in holders[x]:
                shared[t] += 1
        for t, n in shared.items():
            if 100 * n >= percent * (len(s) + len(t) - n):
                root[find(s)] = find(t)
    least = {}
    for (key, _), s in zip(rows, sets, strict=True):
        if s and key is not None:
            least[find(s)] = min(key, least.get(find(s), key))
    return sorted(str((key, len(s), least.get(find(s)) if s else key)) for (key, _), s in zip(rows, sets, strict=True))


def made_up(groups=12, seed=3):
    """Chains of ever more edited texts, so that links sit close to the limit."""
    draw, rows = random.Random(seed), []
    for g in range(groups):
        text = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([4, 12, 40, 150, 600]))]
        for _ in range(draw.choice([2, 10, 60])):
            rows.append((len(rows), " ".join(text)))
            for _ in range(draw.randrange(1 + len(text) // 40) + draw.randrange(2)):
                text = list(text)
                text[draw.randrange(len(text))] = f"w{draw.randrange(10**6)}"
    return rows


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups(spark, odd_docs, words, percent, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 20 if percent == 90 else near.BLOCK)
    monkeypatch.setattr(near, "COLUMNS", 50 if percent == 90 else near.COLUMNS)
    made = spark.createDataFrame(made_up(), "doc_id long, text string")
    for docs in (made, odd_docs, read_table(spark, data_dir("sf0.01"), "documents"), read_table(spark, data_dir("odd"), "documents"), odd_docs.limit(0)):
        got = near.near_duplicate_groups(docs, words=words, percent=percent).collect()
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got) == brute(rows, words, percent)


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    for percent in (80, 90):
        bands = near.Bands(percent)
        for _ in range(600):
            size = int(draw.integers(1, 400))
            one = np.unique(draw.integers(0, 2**64, size, np.uint64))
            change = int(draw.integers(0, size * (100 - percent) // (100 + percent) + 2))
            drop = int(draw.integers(0, change + 1))
            other = np.unique(np.concatenate([one[drop:], draw.integers(0, 2**64, change, np.uint64)]))
            shared = len(np.intersect1d(one, other))
            if 100 * shared >= percent * (len(one) + len(other) - shared) and len(one) + len(other) > 2 * shared:
                assert len(np.intersect1d(near.signatures(one, bands), near.signatures(other, bands)))
                sketches = [near.sketch_of(one), near.sketch_of(other)]
                assert near.connect_possible(np.array([len(one), len(other)]), sketches, percent).tolist() == [0, 0]


def test_sketches_tell_different_sets_apart():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 2**64, size, np.uint64)) for size in (300, 310, 520, 700)]
    first = near.connect_possible(np.array([len(s) for s in sets]), [near.sketch_of(s) for s in sets], 80)
    assert first.tolist() == [0, 1, 2, 3]


def test_one_document_of_each_group_stays(spark, odd_docs):
    made = spark.createDataFrame([(*r, 0, "x") for r in made_up(6)], odd_docs.schema)
    docs = made.unionByName(odd_docs.withColumn("doc_id", F.col("doc_id") + 10**6))
    left = near.drop_near_copies(docs)
    groups = near.near_duplicate_groups(docs)
    wanted = groups.filter("doc_id <=> component_id").select("doc_id").distinct()
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in wanted.collect()}


def test_components(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100 + draw.randrange(40), 100 + draw.randrange(40)) for _ in range(25)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {n: n for e in links if None not in e and e[0] != e[1] for n in e}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    assert got == root
