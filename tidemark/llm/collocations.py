"""Phrases whose words keep company more often than their parts would suggest.

Frequent phrases are found by partitioning. Every task belongs to one of a few
shards, and each shard is mined completely at a support lowered in proportion: a
phrase that is frequent overall must reach it in some shard. What any shard finds
frequent is a candidate, and a second reading counts all candidates exactly. The
first reading shuffles 64-bit numbers in place of phrases, and a phrase of three
words is mined only where both its halves were found, so rare phrases, which are
nearly all, cost little.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.hashing import ODD, mix, word_hashes
from tidemark.llm.number_filter import filter_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARDS = 4
PORTION = 4 << 20
"""Bytes of text that a task looks at together."""

BREAK = b"."
#: A-Z to lower case, marks and line ends to breaks between pieces, tabs to blanks.
PIECES = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))

Seen = tuple[list[bytes], list[np.ndarray], list[np.ndarray]]
"""A portion's words, and for each length the numbers and the starts of its phrases."""


def split_words(texts: list[bytes | None]) -> list[bytes]:
    """The texts' words in turn, with ``BREAK`` between pieces."""
    joined = BREAK.join(t or b"" for t in texts).translate(PIECES)
    return joined.replace(BREAK, b" . ").split()


def phrases(texts: list[bytes | None], language: str, longest: int) -> Seen:
    """Phrases of up to ``longest`` words within pieces; their numbers differ between languages."""
    words = split_words(texts)
    hashes = word_hashes(words)
    inside = hashes != word_hashes([BREAK])[0]
    numbers, whole = mix(hashes + word_hashes([language.encode()]) * ODD), inside
    found: Seen = (words, [], [])
    for length in range(1, longest + 1):
        if length > 1:
            numbers = mix(numbers[:-1] * ODD + hashes[length - 1 :])
            whole = whole[:-1] & inside[length - 1 :]
        starts = np.flatnonzero(whole)
        found[1].append(numbers[starts])
        found[2].append(starts)
        if len(numbers) < 2:
            numbers, whole, inside, hashes = numbers[:0], whole[:0], inside[:0], hashes[:0]
    return found


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """Texts by language, a few megabytes at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            text = text.as_py()
            held[language].append(text)
            size += len(text or b"")
            if size >= PORTION:
                yield held
                held, size = defaultdict(list), 0
    yield held


def mine(texts: DataFrame, support: int, pick: Callable[[Seen], list[np.ndarray]], longest: int) -> DataFrame:
    """``number`` of every phrase among those of ``pick`` that is frequent in some shard.

    ``texts`` has the columns ``lang`` and ``text``.
    """
    least = -(-support // SHARDS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            found = [n for lang, own in portion.items() for n in pick(phrases(own, lang, longest))]
            numbers, times = np.unique(np.concatenate(found or [np.empty(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(numbers.view(np.int64)), pa.array(times, pa.int64())], ["number", "n"])

    counted = texts.mapInArrow(count, "number long, n long").withColumn("shard", F.spark_partition_id() % SHARDS)
    return counted.groupBy("shard", "number").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("number").distinct().checkpoint()


def frequent_phrases(texts: DataFrame, support: int, longest: int) -> DataFrame:
    """``lang, phrase, words, n`` of every phrase that occurs ``support`` times or more.

    Phrases have up to ``longest`` words, joined by blanks; ``words`` is their
    number. The empty phrase stands for all words of a language and is always there.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast
    candidates = mine(texts, support, lambda seen: seen[1][:2], min(2, longest))
    for length in range(3, longest + 1):
        halves = broadcast(filter_of(candidates, "number"))

        def pick(seen: Seen, length: int = length, halves=halves) -> list[np.ndarray]:
            numbers, starts = seen[1][length - 1], seen[2][length - 1]
            shorter = np.zeros(len(seen[0]) + 1, bool)
            shorter[seen[2][length - 2]] = halves.value(seen[1][length - 2])
            return [numbers[shorter[starts] & shorter[starts + 1]]]

        candidates = candidates.unionByName(mine(texts, support, pick, length))
    kept = broadcast(filter_of(candidates, "number"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _portions(batches):
            rows: tuple[list, list, list, list] = ([], [], [], [])
            for lang, own in portion.items():
                words, numbers, starts = phrases(own, lang, longest)
                found = [(b"", 0, len(starts[0]))]
                for length in range(1, longest + 1):
                    passed = kept.value(numbers[length - 1])
                    _, first, times = np.unique(numbers[length - 1][passed], return_index=True, return_counts=True)
                    at = starts[length - 1][passed][first].tolist()
                    found += [(b" ".join(words[i : i + length]), length, n) for i, n in zip(at, times.tolist(), strict=True)]
                for column, values in zip(rows, ([lang] * len(found), *zip(*found, strict=True)), strict=True):
                    column.extend(values)
            lang, phrase, length, times = rows
            arrays = [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(length, pa.int32()), pa.array(times, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", "words", "n"])

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, n long")
    counted = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= support) | (F.col("words") == 0))


def _exact(count: str) -> Column:
    return F.col(count).cast("decimal(19,0)")


def score_cuts(counts: DataFrame) -> DataFrame:
    """Add to each phrase of two words or more its weakest cut: ``a, l, r, score``.

    ``a``, ``l`` and ``r`` count the phrase and the parts before and after the
    cut. The score is a millionfold a * a / (l * r), rounded down; of equal
    cuts the first is taken.
    """
    cuts = counts.filter("words > 1").withColumnRenamed("n", "a").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
    for part, count in (("first", "l"), ("rest", "r")):
        own = counts.select(F.col("lang"), F.col("phrase").alias(part), F.col("n").alias(count))
        cuts = cuts.join(own, ["lang", part])
    cuts = cuts.withColumns({"above": _exact("a") * _exact("a") * 1_000_000, "below": _exact("l") * _exact("r")}).withColumn("score", F.expr("above div below"))
    return cuts.groupBy("lang", "phrase", "words", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("weakest")).select("lang", "phrase", "words", "a", "weakest.*")


def longest_forms(scored: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that stand inside a longer one at least ``percent`` times in a hundred."""
    parts = F.split("phrase", " ")
    inner = scored.filter("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
    inner = inner.select("lang", F.array_join(F.slice(parts, F.col("start"), F.col("length")), " ").alias("phrase"), F.col("a").alias("longer"))
    most = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    within = F.coalesce(_exact("longer") * 100 >= _exact("a") * percent, F.lit(False))
    return scored.join(most, ["lang", "phrase"], "left").filter(~within).drop("longer")


def _first_rows(scored: DataFrame, most: int) -> DataFrame:
    """``rank`` of each language's ``most`` best phrases."""
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language keeps its own best, so that no task ranks all of its phrases.
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(parts))
    scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).filter(F.col("rank") <= most)
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("rank") <= most)


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 10, longest: int = 3, inside_percent: int = 50, most: int = 2_000) -> DataFrame:
    """Each language's ``most`` strongest phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Words are split at blanks and tabs, pieces at marks and line ends; A-Z count
    as lower case. All texts count, repeated rows each time. Null and empty texts
    have no words; a null language is ``und``. ``n`` is the language's number of
    words, and the other columns are those of ``score_cuts``.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = frequent_phrases(texts, support, longest).checkpoint()
    scored = longest_forms(score_cuts(counts.filter("words > 0")).checkpoint(), inside_percent)
    words = counts.filter("words = 0").select("lang", "n")
    return _first_rows(scored, most).join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
