"""Collocations against a count of every phrase in plain Python."""

import re
from collections import Counter, defaultdict

import pytest

from tests.conftest import data_dir
from tidemark.llm import collocations, number_filter, queries
from tidemark.sources.tables import read_table


def plain(rows, support=10, longest=3, percent=50, most=2000):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        totals[lang] += 0
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        longer = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not (p in longer and 100 * longer[p] >= percent * a):
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def got(found):
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sample_tables(spark, sf):
    rows = [(r.lang, r.text) for r in read_table(spark, data_dir(sf), "documents").collect()]
    wanted = plain(rows)
    assert wanted and got(queries.document_collocations(spark, data_dir(sf))) == wanted


def test_other_lengths_and_a_full_filter(spark, monkeypatch):
    docs = read_table(spark, data_dir("sf0.001"), "documents").repartition(7)
    rows = [(r.lang, r.text) for r in docs.collect()]
    monkeypatch.setattr(number_filter, "MAX_CELLS", 32768)
    monkeypatch.setattr(collocations, "PORTION", 5_000)
    for longest in (2, 4):
        found = collocations.collocations(docs, support=5, longest=longest, inside_percent=70, most=50)
        assert got(found) == plain(rows, 5, longest, 70, 50)


def test_odd_rows(spark, odd_docs):
    # Made up for the test: overlaps, ties between cuts, pieces of one word, control characters, a null language.
    texts = ["a a a a a a", "x y z. x y z", "\x1cq \x1cq\tw\x0bq w", "É é", None, "", "...", "one", "A\tb  c!A b c"] * 4
    docs = spark.createDataFrame([(None if i % 3 else "und" if i % 2 else "xx", t) for i, t in enumerate(texts)], "lang string, text string")
    docs = docs.unionByName(odd_docs.selectExpr("score AS lang", "text"))
    assert got(collocations.collocations(docs, support=3)) == plain([tuple(r) for r in docs.collect()], 3)
    assert got(collocations.collocations(docs.limit(0))) == []


def test_scores_past_64_bits(spark):
    """Counts as of a corpus of 10 ** 13 words."""
    big = 10**12 + 7
    counts = spark.createDataFrame([("x", "a b", 2, big), ("x", "a", 1, 3 * big + 1), ("x", "b", 1, big + 5)], "lang string, phrase string, words int, n long")
    row = collocations.score_cuts(counts).first()
    assert row.score == 10**6 * big * big // ((3 * big + 1) * (big + 5))
