"""From raw documents to token ids for language-model training.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. Between stages the documents are written as Parquet under the
shared folder in ``spark.checkpoint.dir``, so a lost executor repeats part of
one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, exact_duplicates, near_duplicates, pieces, toxicity
from tidemark.llm.queries import tokenizer_file
from tidemark.session import run_dir
from tidemark.sources.tables import read_table

TOXIC = 0.7
"""Documents with this chance of a toxic sentence, or more, are rejected."""


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents with a toxic sentence, as the labelled ones teach it."""
    labels = read_table(spark, tables_dir, "labels")
    model = toxicity.train(toxicity.balanced_sample(docs, labels, "text", "doc_id", "toxic"))
    return toxicity.score_toxicity(docs, model).filter(F.col("score") < TOXIC).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of the documents whose texts differ in blanks at most."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.drop_near_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of ten benchmark words, and reject documents that mostly consist of them."""
    clean = decontaminate.remove_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's SentencePiece ids, their ends in the text, and how many there are."""
    encoded = pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select(*docs.columns, pieces.n_ids("ids").alias("n_tokens"), "ids", "piece_ends")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, in order."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
