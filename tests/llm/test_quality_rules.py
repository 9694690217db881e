"""Rule statistics against a plain count, and verdicts on labelled documents that were not learnt from."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import quality_rules, queries
from tidemark.sources.tables import read_table


def plain(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(5)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = len(re.findall("[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics(spark, odd_docs):
    # Made up for the test: runs that overlap themselves, and lines that repeat.
    made = ["a a a a a a", "a a a a a", "a b c d e a b c d e", "x\ny z\nx\n \n \nx ", "1 2 3 4 5 6 1 2 3 4 5 7 1 2 3 4", "é|é <b> \r\né|é <b> \r\n"]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(made, 100)), "doc_id long, text string"))
    forest = quality_rules.train(np.zeros((0, 6)), np.zeros(0))
    for table in (docs, read_table(spark, data_dir("sf0.001"), "documents"), read_table(spark, data_dir("odd"), "documents"), docs.limit(0)):
        rows = quality_rules.judge_quality(table, forest).collect()
        assert len(rows) == table.count()
        for r in rows:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text)
            assert not r.anomalous


def test_columns_with_the_same_names(spark):
    docs = spark.createDataFrame([(1, "one two", "x", 5)], "doc_id long, text string, N_words string, extra int")
    got = quality_rules.judge_quality(docs, quality_rules.train(np.zeros((0, 6)), np.zeros(0)))
    assert got.columns[:3] == ["doc_id", "text", "extra"] and got.first().n_words == 2


def test_paths_in_a_tree():
    """The mean over trees of each row's path, followed by hand."""
    draw = np.random.default_rng(4)
    measured = draw.integers(1, 300, (500, 6))
    forest = quality_rules.train(measured, draw.random(500) < 0.8)
    seen = quality_rules.shares(measured)

    def depth(tree, row):
        node = 0
        while forest.feature[tree, node] >= 0:
            node = 2 * node + (1 if row[forest.feature[tree, node]] <= forest.split[tree, node] else 2)
        return forest.depth[tree, node]

    wanted = [np.mean([depth(t, row) for t in range(quality_rules.TREES)]) for row in seen[:20]]
    assert np.allclose(quality_rules.path_lengths(forest, seen[:20]), wanted)


def test_limit_spares_good_documents():
    paths = np.array([1.0, 2, 2, 3, 4, 5])
    assert quality_rules.best_limit(paths, np.array([0, 0, 0, 1, 1, 1], bool)) == 2.5
    assert quality_rules.best_limit(paths, np.array([0, 0, 1, 1, 1, 1], bool)) == 1.5
    assert quality_rules.best_limit(paths, np.ones(6, bool)) == 0


def test_held_out_documents(spark):
    docs, labels = (read_table(spark, data_dir("sf0.1"), t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    forest = quality_rules.learn(docs, labels.filter(~held_out))
    judged = quality_rules.judge_quality(docs, forest).join(labels.filter(held_out), "doc_id")
    shares = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("anomalous").cast("int")).alias("share")).collect()}
    assert shares[0] > 0.9 and shares[1] < 0.05


def test_report(spark):
    rows = queries.document_quality(spark, data_dir("sf0.01")).collect()
    assert len(rows) == read_table(spark, data_dir("sf0.01"), "documents").count()
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert sum(r.kept for r in rows) > 0.7 * len(rows)


def test_every_labelled_document_sets_the_limit(spark):
    """Made-up texts: the few that trees draw from tell less than all of them."""
    texts = [(i, " ".join(f"{w}{i % 97 + k}" for k, w in enumerate(["plain", "words", "in", "a", "row"] * 4)) if i % 5 else "### $$$ " * (i % 7 + 3)) for i in range(600)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 5 != 0).cast("int").alias("quality"))
    forest = quality_rules.learn(docs, labels, rows=20)
    judged = quality_rules.judge_quality(docs, forest).join(labels, "doc_id").select("path_length", "quality").collect()
    paths, good = np.round([r[0] for r in judged], 3), np.array([r[1] for r in judged]) == 1
    assert forest.limit == quality_rules.best_limit(paths, good) > 0
