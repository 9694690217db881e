"""Benchmark passages against a search that tries every window at every word."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tidemark.llm import decontaminate
from tidemark.sources.tables import read_table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    ws, hit, keys = words(text), set(), set()
    for key, item in items:
        own = words(item)
        size = min(window, len(own))
        wanted = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(ws) - size + 1):
            if tuple(ws[i : i + size]) in wanted:
                hit.update(range(i, i + size))
                keys.add(key)
    return len(ws), len(hit), sorted(str(k) for k in keys if k is not None)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=9), max_size=5), st.lists(st.sampled_from("abcd"), max_size=40), st.integers(1, 5))
def test_automaton(items, text, window):
    items = [(i, " ".join(ws)) for i, ws in enumerate(items)]
    block = [(k, decontaminate.words_of(t.encode())) for k, t in items if t]
    spans, keys = decontaminate.Passages(block, window).find([w.encode() for w in text])
    hit = sum(end - first for first, end in decontaminate.joined(spans))
    assert (len(text), hit, sorted(map(str, keys))) == brute(" ".join(text), items, window)


def test_sample_tables(spark, odd_docs, monkeypatch):
    for folder, block in (("sf0.001", 50_000), ("odd", 50_000), ("sf0.001", 700)):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        docs, items = (read_table(spark, data_dir(folder), t) for t in ("documents", "benchmark"))
        known = [tuple(r) for r in items.select("item_id", "text").collect()]
        rows = decontaminate.find_passages(docs, items).collect()
        assert len(rows) == docs.count()
        rows = [r for r in rows if r.n_hit] + random.Random(1).sample(rows, 20)
        assert any(r.n_hit for r in rows)
        for r in rows:
            assert (r.n_words, r.n_hit, r["items"]) == brute(r.text, known, 10)


def test_passages_go_and_the_rest_stays(spark, odd_docs):
    # Made up for the test.
    passage = "One two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(1, passage), (2, None), (3, "..."), (None, "lone item")], "item_id long, text string")
    rest = " ".join(f"w{i}" for i in range(30))
    texts = spark.createDataFrame([(100, f"Before, {passage.upper()}! After {rest}", 1, "é"), (101, passage, 2, None)], odd_docs.schema)
    out = decontaminate.remove_passages(odd_docs.unionByName(texts), items)
    assert out.columns == odd_docs.columns
    kept = {r.doc_id: r for r in out.filter("doc_id >= 100").collect()}
    assert set(kept) == {100} and kept[100].text == f"Before, ! After {rest}"
    assert out.filter("doc_id < 100 OR doc_id IS NULL").exceptAll(odd_docs).count() == 0 and out.count() == odd_docs.count() + 1
    assert decontaminate.remove_passages(odd_docs, items.limit(0)).exceptAll(odd_docs).count() == 0
    assert decontaminate.remove_passages(odd_docs.limit(0), items).count() == 0
