"""Groups of equal texts against a dictionary, with the filter at full and at tiny size."""

import hashlib
import re
from collections import defaultdict

from tests.conftest import data_dir
from tidemark.llm import exact_duplicates
from tidemark.sources.tables import read_table


def check(docs):
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", r.text or "")].append(r)
    best = {t: min(g, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id or 0)) for t, g in groups.items()}
    digest = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    report = exact_duplicates.copy_report(docs).collect()
    assert len(report) == len(rows)
    kept = defaultdict(int)
    for r in report:
        text = digest[r.text_sha256]
        assert (r.keep_id, r.group_size) == (best[text].doc_id, len(groups[text]))
        kept[text] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) <= {1} and len(kept) == len(groups)
    left = exact_duplicates.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text or "") for r in left.collect()))) == sorted(map(str, ((r.doc_id, r.text or "") for r in best.values())))


def test_sample_tables(spark):
    check(read_table(spark, data_dir("sf0.001"), "documents"))
    check(read_table(spark, data_dir("odd"), "documents"))


def test_odd_rows(odd_docs):
    check(odd_docs)
    check(odd_docs.limit(0))


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "MAX_CELLS", 8)
    check(read_table(spark, data_dir("sf0.001"), "documents"))


def test_texts_without_a_copy_pass_the_filter(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    single, shared = exact_duplicates.split_by_filter(docs)
    copies = docs.count() - docs.select(exact_duplicates.without_blanks("text").alias("t")).distinct().count()
    assert shared.count() < 2.5 * copies and single.count() + shared.count() == docs.count()


def test_columns_may_have_any_names(spark):
    made = [("a b", 2, "x", "1"), ("ab", 1, "y", "2"), ("c", 3, "z", "3")]
    docs = spark.createDataFrame(made, "_row string, _hash long, _block0 string, c0 string")
    left = exact_duplicates.drop_copies(docs, "_row", "_hash")
    assert left.columns == docs.columns and {tuple(r) for r in left.collect()} == {made[0], made[2]}
