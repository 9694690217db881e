"""Planted documents go, clean ones stay, and texts survive encoding."""

import random

import corpus_pipeline
from tests.conftest import data_dir
from tidemark.sources.tables import read_table


def test_planted_documents(spark, tmp_path):
    draw = random.Random(2)

    def prose(words=80):
        return " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randrange(3, 9))) for _ in range(words))

    # Made up for the test.
    passage = prose(14)
    texts = [(i, prose() + (". Such a vile thing. " if i % 3 == 0 else ". Such a kind thing. ") + prose(20)) for i in range(150)]
    base = prose(200)
    texts += [(1000, base), (1001, base.replace(" ", "\n", 5)), (1002, base + " more"), (1003, prose() + " " + passage + " " + prose()), (1004, passage), (1005, None), (1006, "")]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(140)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    empty = {1005, 1006} & set(out)
    assert set(out) - empty == {i for i in range(150) if i % 3} | {1000, 1003} and len(empty) == 1
    assert passage not in out[1003].text and out[1003].n_chars == len(out[1003].text)
    assert all(r.text == dict(texts)[i] for i, r in out.items() if i != 1003)
    assert all(r.n_tokens * 4 == len(r.ids) == len(r.piece_ends) for r in out.values())


def test_stages_keep_the_columns(spark):
    docs = read_table(spark, data_dir("odd"), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir("odd")).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), data_dir("odd")).count() == 0
