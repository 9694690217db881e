"""Held-out accuracy, and whether the offending sentences are found."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import toxicity
from tidemark.llm.queries import document_toxicity
from tidemark.sources.tables import read_table


def test_held_out_documents(spark):
    labels = read_table(spark, data_dir("sf0.1"), "labels").dropDuplicates(["doc_id"])
    scored = document_toxicity(spark, data_dir("sf0.1")).join(labels, "doc_id").filter("held_out").collect()
    right = [r.predicted == r.toxic for r in scored]
    assert len(right) > 100 and sum(right) / len(right) >= 0.97


def test_offending_sentences_and_odd_rows(spark, odd_docs):
    # Made up for the test.
    sample = [(f"Fine words here {i}. More é of them! {'You vile thing.' if i % 2 else 'You kind thing.'}".encode(), i % 2) for i in range(60)]
    model = toxicity.train(sample)
    docs = odd_docs.unionByName(spark.createDataFrame([(50, "É fine. You VILE thing! Bye", 0, ""), (51, "É fine. Bye", 0, "")], odd_docs.schema))
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    text = rows[50].text.encode()
    assert [text[s.start : s.end].decode() for s in rows[50].offending] == [" You VILE thing"]
    assert rows[50].score > 0.7 and all(0 <= r.score < 0.5 for k, r in rows.items() if k != 50)
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_training_without_both_labels(spark, odd_docs):
    labels = odd_docs.select("doc_id", F.lit(0).alias("toxic"))
    model = toxicity.train(toxicity.balanced_sample(odd_docs, labels, "text", "doc_id", "toxic"))
    assert all(r.score < 0.1 for r in toxicity.score_toxicity(odd_docs, model).collect())
    assert toxicity.train([])[0] == {}


def test_long_clean_texts_stay_clean(spark):
    """All clean documents joined into one text, and the same with one toxic document in the middle."""
    docs, labels = (read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels"))
    model = toxicity.train(toxicity.balanced_sample(docs, labels, "text", "doc_id", "toxic"))
    known = docs.join(labels, "doc_id").filter("text IS NOT NULL").select("doc_id", "text", "toxic").orderBy("doc_id").collect()
    clean = "\n".join(r.text for r in known if r.toxic == 0)
    clean = "\n".join([clean] * (1 + 4_000_000 // len(clean)))
    toxic = next(r.text for r in known if r.toxic == 1)
    made = spark.createDataFrame([(0, clean), (1, f"{clean}\n{toxic}\n{clean}")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(made, model).collect()}
    assert scores[0] < 0.5 and scores[1] >= 0.7
