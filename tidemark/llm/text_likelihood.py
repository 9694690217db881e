"""How likely whole texts are under a language model learnt from the corpus.

The model spells words in subword pieces. A causal self-attention model gives
the chances of the next piece's class over overlapping windows, and corpus
counts give those of the piece within its class. A word's chance by pieces
includes that of ending there, so the chances of all words add up to one.
Learnt words are also known as wholes; a word's chance is a mean of both.

A few texts give the attention model its first weights. Then every task trains
it on every window of all of its learnt texts, and the weights are averaged, so what
it learns grows with the corpus. Word counts cover every learnt text. Only the most frequent words and the
piece counts, both of bounded size, reach the driver and the workers; counts of
all other words are joined where they are needed.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import attention
from tidemark.llm.arrow_text import remembered, with_text_columns
from tidemark.llm.frequent import most_frequent

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BEGIN = "\u2581"
"""What pieces that begin a word start with."""
WHOLE = 0.5
"""Weight of a word's chance as a whole, against that by pieces. New words have the latter only."""
FREQUENT = 100_000
"""Words whose counts each worker holds. It changes no score: other words' counts are joined."""
CLASSES = 256
TAIL = 48
"""Classes that hold all but the most frequent pieces, as runs of their alphabetical order."""
SAMPLE_ROWS = 1_500
"""Learnt texts that give the attention model its first weights."""
SAMPLE_CHARS = 20_000
"""Longer texts are left to the training over all texts."""
STEPS = 1_500
WINDOWS_AT_ONCE = 256
RATE = 0.001
WORDS_AT_ONCE = 500_000
"""Different words a task counts before it hands them on."""


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII blanks, A-Z in lower case."""
    return (text or b"").lower().split()


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word, n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            words = pa.array(list(seen), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                seen.update(words_of(value.as_py()))
                if len(seen) > WORDS_AT_ONCE:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def load_model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def piece_counts(counts: DataFrame, model_path: str) -> np.ndarray:
    """How often each piece of the vocabulary occurs in the counted words."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_model(model_path)
        total = np.zeros(processor.get_piece_size())
        for batch in batches:
            ids = processor.encode(batch.column(0).to_pylist(), num_threads=1)
            times = np.repeat(batch.column(1).to_numpy(), [len(i) for i in ids])
            total += np.bincount(np.fromiter((p for i in ids for p in i), int, len(times)), times, len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found].astype(int))], ["piece", "n"])

    rows = counts.select("word", "n").mapInArrow(spell, "piece int, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(load_model(model_path).get_piece_size())
    total[[r.piece for r in rows]] = [r.n for r in rows]
    return total


def piece_classes(counts: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's class, the natural log of its share of the class, and which classes begin a word.

    Pieces that begin a word, or end the text, share no class with those that
    go on with one. The last class stands before a text and has no pieces.
    """
    begins = np.array([name.startswith(BEGIN) or name == "</s>" for name in names])
    order = np.argsort(-counts, kind="stable")
    own, rest = np.split(order, [CLASSES - 1 - TAIL])
    classes = np.zeros(len(counts), np.uint8)
    classes[own] = np.arange(len(own))
    for first, kind in ((len(own), begins), (len(own) + TAIL // 2, ~begins)):
        tail = np.array(sorted(rest[kind[rest]], key=names.__getitem__), int)
        if len(tail):
            mass = np.cumsum(counts[tail] + 1)
            classes[tail] = first + np.minimum(mass / mass[-1] * (TAIL // 2), TAIL // 2 - 1).astype(int)
    total = np.bincount(classes, counts + 1, CLASSES)
    return classes, np.log((counts + 1) / total[classes]), np.bincount(classes, begins, CLASSES) > 0


def speller(model_path: str):
    """A function from words to their pieces' ids; each word has one at least."""
    processor = load_model(model_path)
    blank = [processor.piece_to_id(BEGIN)]
    return lambda words: [ids or blank for ids in processor.encode([w.decode() for w in words], num_threads=1)]


def train_on_all(docs: DataFrame, text: str, network: dict[str, np.ndarray], classes: np.ndarray, model_path: str, end: int) -> dict[str, np.ndarray]:
    """Train ``network`` further in every task, and average the results by the windows each has seen.

    Every window of every text is trained on. Only sums of weights leave the
    tasks, and Spark adds them up.
    """
    shared = docs.sparkSession.sparkContext.broadcast((network, classes))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, class_of = shared.value
        trainer = attention.Adam({name: values.copy() for name, values in first.items()})
        spell = speller(model_path)
        look_up = remembered(lambda words: [class_of[ids].tobytes() for ids in spell(words)])
        last, waiting, held, seen = class_of[[end]].tobytes(), [], 0, 0

        def step() -> None:
            trainer.step(RATE, *(np.concatenate(part) for part in zip(*waiting, strict=True)))
            waiting.clear()

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()):
                spelled = b"".join([*look_up(words_of(value.as_py())), last])
                windows = attention.cut_windows(np.frombuffer(spelled, np.uint8), CLASSES - 1)
                for low in range(0, len(windows[0]), WINDOWS_AT_ONCE):
                    waiting.append([part[low : low + WINDOWS_AT_ONCE] for part in windows])
                    held += len(waiting[-1][0])
                    seen += len(waiting[-1][0])
                    if held >= WINDOWS_AT_ONCE:
                        step()
                        held = 0
        if waiting:
            step()
        if seen:
            weights = np.concatenate([[1.0], *(values.ravel() for values in trainer.model.values())]) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights)), pa.int32()), pa.array(weights)], ["place", "total"])

    rows = docs.select(text).mapInArrow(train, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    if not rows:
        return network
    total = np.array([r.total for r in sorted(rows, key=lambda r: r.place)])
    parts = np.split(total[1:] / total[0], np.cumsum([v.size for v in network.values()])[:-1])
    return {name: part.reshape(values.shape).astype(np.float32) for (name, values), part in zip(network.items(), parts, strict=True)}


class Likelihood(NamedTuple):
    """What scoring needs; its size does not depend on the corpus."""

    model_path: str
    network: dict[str, np.ndarray]
    classes: np.ndarray
    shares: np.ndarray
    begins: np.ndarray
    frequent: dict[bytes, int]
    texts: int
    tokens: int
    words: int


def learn(docs: DataFrame, counts: DataFrame, model_path: str, key: str, text: str) -> Likelihood:
    """Fit the model to ``docs``, whose word counts are ``counts``."""
    texts = docs.count()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = {w.encode(): n for w, n in most_frequent(counts, "word", FREQUENT).items()}
    processor = load_model(model_path)
    pieces = piece_counts(counts, model_path)
    pieces[processor.eos_id()] += texts
    end = processor.eos_id()
    classes, shares, begins = piece_classes(pieces, processor.id_to_piece(list(range(len(pieces)))))
    # Hashes choose the first texts, so that no other text is sorted or sent.
    rank = F.xxhash64(key, text)
    short = docs.filter(F.char_length(text) <= SAMPLE_CHARS)
    highest = short.select(rank.alias("rank")).orderBy("rank").limit(SAMPLE_ROWS).agg(F.max("rank")).first()[0]
    sample = short.filter(rank <= F.lit(highest).cast("long")).select(text).limit(SAMPLE_ROWS).collect()
    spell = speller(model_path)
    spelled = [classes[[*(i for ids in spell(words_of(row[0].encode())) for i in ids), end]] for row in sample]
    network = attention.fit(attention.new_model(CLASSES), spelled, CLASSES - 1, STEPS)
    network = train_on_all(docs, text, network, classes, model_path, end)
    return Likelihood(model_path, network, classes, shares, begins, frequent, texts, total[0] + texts, total[1] + (texts > 0))


def score_texts(docs: DataFrame, likelihood: Likelihood, text: str) -> DataFrame:
    """Add ``n_tokens``, ``score`` and what is known of the words' counts.

    ``frequent_tokens`` and ``frequent_logs`` (the sum of log10(count + 1))
    cover frequent words and the end; ``rare`` lists all other words, and
    ``rare_chances`` the natural logs of their chances by pieces, which alone
    are in ``score`` so far.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(likelihood))

    def start():
        model_path, network, classes, shares, begins, frequent, texts, tokens, _ = shared.value
        pieces, end = speller(model_path), load_model(model_path).eos_id()
        class_of, share_of = classes.tolist(), shares.tolist()

        def spell(words: list[bytes]) -> Iterator[tuple[bytes, float, int]]:
            """The classes of each word's pieces, the log of their shares, and the word's count if frequent."""
            for word, ids in zip(words, pieces(words), strict=True):
                yield bytes([class_of[i] for i in ids]), sum([share_of[i] for i in ids]), frequent.get(word, 0)

        look_up = remembered(spell)
        network = attention.reader(network, begins)
        last = classes[[end]].tobytes(), float(shares[end]), texts

        def one(value: bytes | None) -> tuple:
            words = words_of(value)
            spelled, share, count = zip(*look_up(words), last, strict=True)
            windows = attention.cut_windows(np.frombuffer(b"".join(spelled), np.uint8), CLASSES - 1)
            chances, new_word = attention.chances_and_group(network, *windows).astype(float).T
            firsts = np.cumsum([0, *map(len, spelled[:-1])])
            # A word begins where its first piece stands, and ends where another one begins.
            new_word = new_word[firsts]
            by_pieces = np.add.reduceat(chances, firsts) + share - new_word
            by_pieces[:-1] += new_word[1:]
            count = np.array(count, float)
            with np.errstate(divide="ignore"):
                whole = np.log(count / max(tokens, 1))
            score = float(np.logaddexp(by_pieces + np.log(1 - WHOLE), whole + np.log(WHOLE)).sum() / np.log(10))
            rare = np.flatnonzero(count[:-1] == 0)
            return len(count), score, int((count > 0).sum()), float(np.log10(count + 1).sum()), by_pieces[rare], [words[i] for i in rare]

        def work(values: list) -> tuple:
            *columns, rare = zip(*map(one, values), strict=True)
            return *columns, pa.array(rare, pa.list_(pa.binary())).cast(pa.list_(pa.string()))

        return work

    return with_text_columns(docs, text, "n_tokens long, score double, frequent_tokens long, frequent_logs double, rare_chances array<double>, rare array<string>", start)


def text_likelihoods(docs: DataFrame, learnt: Column, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text by the model and by plain word counts.

    Rows where ``learnt`` is true are learnt from. Returned: the key,
    ``n_tokens`` (words and one end), ``n_known`` (tokens that learnt texts
    have), ``train_tokens``, ``base_score`` (log10 likelihood by word counts,
    each raised by one) and ``score`` (log10 likelihood by the model). A null
    text counts as empty: its only token is the end.
    """
    training = docs.filter(F.coalesce(learnt, F.lit(False))).select(key, F.coalesce(text, F.lit("")).alias(text))
    counts = word_counts(training, text).checkpoint()
    likelihood = learn(training, counts, model_path, key, text)
    # Written once: the row numbers must stay as they are for the join below.
    scored = score_texts(docs.select(key, text), likelihood, text).drop(text).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    rare = scored.select("_row", F.explode(F.arrays_zip("rare", "rare_chances")).alias("r"))
    rare = rare.select("_row", F.col("r.rare").alias("word"), F.col("r.rare_chances").alias("by_pieces")).join(counts, "word")
    # What the chance as a whole adds to the log of the one by pieces: log(1 + e^more), which must not overflow.
    more = F.log(F.col("n") * F.lit(WHOLE / (1 - WHOLE) / max(likelihood.tokens, 1))) - F.col("by_pieces")
    gain = (F.greatest(more, F.lit(0.0)) + F.log1p(F.exp(-F.abs(more)))) / float(np.log(10))
    rare = rare.groupBy("_row").agg(F.count("*").alias("rare_tokens"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.sum(gain).alias("rare_gain"))
    both = scored.drop("rare", "rare_chances").join(rare, "_row", "left").fillna(0, ["rare_tokens", "rare_logs", "rare_gain"])
    scale = float(np.log10(likelihood.tokens + likelihood.words + 1))
    return both.select(
        key,
        "n_tokens",
        (F.col("frequent_tokens") + F.col("rare_tokens")).alias("n_known"),
        F.lit(likelihood.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_logs") + F.col("rare_logs") - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.col("rare_gain")).alias("score"),
    )
