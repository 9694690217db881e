"""One callable per corpus query: ``(spark, tables_dir) -> DataFrame``.

Each reads whole tables, applies one operator with production settings and
derives a compact report from the operator's output. Tokenizer files come from
the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import collocations, decontaminate, disclosure, exact_duplicates, hilbert_shards, host_trust, near_duplicates, pieces, quality_rules, text_likelihood, toxicity, whitening
from tidemark.sources.tables import read_table

#: Longest rule first decides; a rule covers a host, its subdomains and a path prefix.
URL_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """A stable fold of a row: CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and how many items it touches."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and the words that would reveal it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = disclosure.find_disclosures(docs)
    return found.select(
        "doc_id",
        *(disclosure.count_of(k).alias(f"n_{k}") for k in disclosure.PATTERNS),
        F.sha2(disclosure.spans_text(F.col("entities")), 256).alias("base_sha256"),
        disclosure.spans_text(F.array_sort(F.concat("entities", "clues"))).alias("spans"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl: by rule, or else by the trust of their host."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return host_trust.judge_pages(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, each a compact range of language, source and length."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert_shards.assign_shards(rows, 8, ["lang", "source", "size"], "size", ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", pieces.n_ids("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a document is toxic, learnt from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(fold("doc_id", 3) != 1)
    model = toxicity.train(toxicity.balanced_sample(docs, labels, "text", "doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, model)
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), F.size("offending").alias("n_offending"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each text stays when copies that differ only in blanks go."""
    return exact_duplicates.copy_report(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, words=3, percent=90).select("doc_id", "n_shingles", "component_id")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log likelihood of every document, learnt from six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = text_likelihood.text_likelihoods(docs, ~held_out, tokenizer_file("piece_bpe_32k.model"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep: those that pass two plain rules and are not odd in their statistics."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    forest = quality_rules.learn(docs, read_table(spark, tables_dir, "labels"))
    judged = quality_rules.judge_quality(docs, forest)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *columns, failed.alias("base_failed"), (~failed & ~F.col("anomalous")).alias("kept"), "path_length")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place along the 32 directions in which all of them vary most."""
    vectors = whitening.usable(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    fitted = whitening.fit(vectors)
    explained = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
