"""Toxicity of documents, learnt from document labels alone.

A document is a bag of sentences and is toxic if any of them is: sentence
probabilities are combined by noisy-or, and only that combination is held
against the labels, so training itself finds which sentences offend. A
sentence's score is a sum of weights for its words and for how they begin, as
insults are inflected and compounded. Scoring streams over whole texts.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import with_text_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 2_000
"""Labelled documents of each label to learn from."""
SAMPLE_CHARS = 20_000
"""Longer documents are not learnt from; they are scored like all others."""
MIN_DOCUMENTS = 5
"""A word or beginning needs this many learnt documents to get a weight."""
BEGINNINGS = range(4, 8)
"""Lengths, in bytes, of the beginnings that count."""
FAINT = 0.05
"""Sentences less likely toxic than this do not add up."""
CACHE_SIZE = 300_000
"""Word scores a worker keeps before it starts its cache anew."""

#: Maps UTF-8 bytes one to one: letters to lower case, sentence ends to line feeds, other ASCII but digits to blanks.
SENTENCE_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 10 if b in b".!?\n" else 32 for b in range(256))


def sentences(text: bytes | None) -> list[bytes]:
    """The text's sentences, cleaned; each takes as many bytes as in the text, plus one for its end."""
    return (text or b"").translate(SENTENCE_BYTES).split(b"\n")


def features(word: bytes) -> list[bytes]:
    """The word itself, marked by a blank, and its beginnings."""
    return [word + b" ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def balanced_sample(docs: DataFrame, labels: DataFrame, text: str, key: str, label: str, rows: int = SAMPLE_ROWS) -> list[tuple[bytes, int]]:
    """Up to ``rows`` documents of each label, chosen by a hash of the key.

    A key with both labels counts as 1; null labels, keys and texts are left out.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).alias("_label"))
    usable = docs.filter(F.char_length(text).between(1, SAMPLE_CHARS)).select(key)
    known = known.join(usable, key, "left_semi")
    chosen = [known.filter(F.col("_label") == y).orderBy(F.xxhash64(key), key).limit(rows) for y in (0, 1)]
    # At most 2 * rows pairs of numbers.
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    short = docs.filter(F.char_length(text).between(1, SAMPLE_CHARS))
    rows_ = short.join(chosen, key).select(key, text, "_label").dropDuplicates([key]).orderBy(key).collect()
    return [(r[1].encode(), r[2]) for r in rows_]


def train(sample: list[tuple[bytes, int]], steps: int = 500, batch: int = 128, rate: float = 0.1, decay: float = 1e-4) -> tuple[dict[bytes, float], float]:
    """Feature weights and the bias of a sentence's log odds.

    With p(s) the sigmoid of a sentence's score, a document is toxic with
    1 - product(1 - p(s)). Adam minimises the log loss of that; ``decay`` pulls
    weights to zero. A sample with one label or none gives no weights.
    """
    vocabulary: dict[bytes, int] = {}
    seen: list[int] = []
    docs = []
    for text, _ in sample:
        bags = [[vocabulary.setdefault(f, len(vocabulary)) for w in set(s.split()) for f in features(w)] for s in sentences(text)]
        docs.append([b for b in bags if b])
        seen.extend({i for b in bags for i in b})
    labels = np.array([y for _, y in sample], float)
    share = float(labels.mean()) if len(labels) else 0.0
    if share in (0.0, 1.0):
        return {}, float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    counts = np.bincount(seen, minlength=len(vocabulary))
    common = np.flatnonzero(counts >= MIN_DOCUMENTS)
    renumber = np.full(len(vocabulary), -1)
    renumber[common] = np.arange(len(common))
    theta = np.zeros(len(common) + 1)  # the last is the bias
    theta[-1] = -6.0
    mean, square, step = np.zeros_like(theta), np.zeros_like(theta), 0
    flat = []
    for bags in docs:
        ids = [renumber[b] for b in bags]
        flat.append([i[i >= 0] for i in ids] or [np.empty(0, int)])
    rng = np.random.default_rng(0)
    parts = max(1, len(flat) // batch)
    for _ in range(-(-steps // parts)):
        for chosen in np.array_split(rng.permutation(len(flat)), parts):
            bags = [b for d in chosen for b in flat[d]]
            owner = np.repeat(np.arange(len(chosen)), [len(flat[d]) for d in chosen])
            sentence = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
            words = np.concatenate(bags)
            score = theta[-1] + np.bincount(sentence, theta[words], len(bags))
            none = np.bincount(owner, np.logaddexp(0, score), len(chosen))  # -log of the chance that no sentence is toxic
            y = labels[chosen]
            pull = np.where(y == 1, -1 / np.expm1(np.maximum(none, 1e-9)), 1.0)
            by_sentence = pull[owner] / (1 + np.exp(-score)) / len(chosen)
            gradient = np.append(np.bincount(words, by_sentence[sentence], len(common)), by_sentence.sum())
            gradient[:-1] += decay * np.sign(theta[:-1])
            step += 1
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    names = list(vocabulary)
    return {names[w]: float(v) for w, v in zip(common, theta, strict=False) if abs(v) > 0.05}, float(theta[-1])


def score_toxicity(docs: DataFrame, model: tuple[dict[bytes, float], float], text: str = "text", flag: float = 0.5) -> DataFrame:
    """Add ``score``, the chance that some sentence is toxic, and ``offending``.

    ``offending`` lists the sentences with a chance of ``flag`` or more by their
    UTF-8 ``start`` and ``end`` in the text. Only the text is looked at. A null
    or empty text is one empty sentence. Sentences with a chance under ``FAINT``
    count together as one average sentence, so a long clean text stays clean.
    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        weights, bias = shared.value
        least = math.log(flag / (1 - flag))
        known: dict[bytes, float] = {}

        def score(word: bytes) -> float:
            found = known.get(word)
            if found is None:
                if len(known) >= CACHE_SIZE:
                    known.clear()
                found = known[word] = sum(weights.get(f, 0.0) for f in features(word))
            return found

        def one(text: bytes | None) -> tuple[float, list]:
            none, at, found, faint, faint_ones = 0.0, 0, [], 0.0, 0
            for s in sentences(text):
                words = set(s.split())
                if words:
                    odds = bias + sum(map(score, words))
                    clean = max(odds, 0.0) + math.log1p(math.exp(-abs(odds)))
                    if clean < FAINT:
                        faint, faint_ones = faint + clean, faint_ones + 1
                    else:
                        none += clean
                    if odds >= least:
                        found.append({"start": at, "end": at + len(s)})
                at += len(s) + 1
            none += faint / max(faint_ones, 1)
            return -math.expm1(-(none or math.log1p(math.exp(bias)))), found

        def work(texts: list) -> tuple:
            done = [one(t) for t in texts]
            return [d[0] for d in done], [d[1] for d in done]

        return work

    return with_text_columns(docs, text, "score double, offending array<struct<start: int, end: int>>", start)
