"""Find documents whose rule statistics set them apart from the rest.

Quality rules measure a text: how long its words are, how many symbols and
capitals it has, how much of it repeats. An isolation forest looks at all of
them together: random splits soon part an odd text from the others, so short
paths through the trees mean an anomaly. Labelled documents teach the forest
what is usual, and fix the path length at which a text counts as anomalous.
Whole texts are measured and judged in one pass over the table.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import with_text_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
#: UTF-8 bytes that continue a character.
CONTINUED = bytes(range(0x80, 0xC0))
WINDOW = 5
"""Words in a run that counts as repeated when a text has it twice."""

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

SAMPLE_ROWS = 4_000
"""Labelled documents of each label that trees draw from. The limit comes from all labelled documents."""
TREES = 200
TREE_ROWS = 256
"""Documents in each tree; few are enough to tell odd ones apart, and keep usual ones from hiding them."""
DEPTH = 10
CAUTION = 5
"""Losing a good share of the good documents is so many times as bad as keeping the same share of the bad ones."""
FEW_WORDS = 20
"""Added to each text's length, so that one symbol in a short text is not odd."""


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside any run of ``window`` words that the text has twice or more, the first time included."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    # Numbers runs of ever more words; each is below the number of words, so products fit.
    runs, kinds = ids, len(numbers)
    for length in range(1, window):
        _, runs = np.unique(runs[:-1] * kinds + ids[length:], return_inverse=True)
    often = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[: len(often)] += often
    edges[window : window + len(often)] -= often
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes | None) -> tuple[int, ...]:
    """The text's ``STATISTICS``, then its capitals."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, BLANKS + CONTINUED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(text) - len(text.translate(None, CAPITALS)),
    )


def shares(measured: np.ndarray) -> np.ndarray:
    """What the forest sees of each text: statistics per word or character, so that length alone is never odd.

    Repeated lines count as repeated words; by themselves they say little about short texts.
    """
    words, chars, symbols, _, repeats, capitals = measured.astype(float).T
    length = np.log(np.maximum(chars, 1) / np.maximum(words, 1))
    return np.column_stack([length, symbols / (words + FEW_WORDS), repeats / (words + FEW_WORDS), capitals / (chars + 5 * FEW_WORDS)])


class Forest(NamedTuple):
    """Trees in arrays ``[tree, node]``; the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    """Path length at a leaf, with the mean path that its documents would still take."""
    limit: float
    """Mean path length under which a document is anomalous."""


def mean_path(rows: np.ndarray | int) -> np.ndarray:
    """Mean path length to a row in a random tree over ``rows`` rows."""
    n = np.maximum(np.asarray(rows, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


def grow(rows: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
    """One tree: each node splits its rows at a random place of a random statistic."""
    nodes = 2 ** (DEPTH + 1) - 1
    feature, split, depth = np.full(nodes, -1), np.zeros(nodes), np.zeros(nodes)
    todo = [(0, 0, rows)]
    while todo:
        node, level, own = todo.pop()
        low, high = own.min(axis=0), own.max(axis=0)
        usable = np.flatnonzero(high > low)
        if level == DEPTH or not len(usable):
            depth[node] = level + mean_path(len(own))
            continue
        feature[node] = draw.choice(usable)
        split[node] = draw.uniform(low[feature[node]], high[feature[node]])
        left = own[:, feature[node]] <= split[node]
        todo += [(2 * node + 1, level + 1, own[left]), (2 * node + 2, level + 1, own[~left])]
    return feature, split, depth


def path_lengths(forest: Forest, seen: np.ndarray) -> np.ndarray:
    """Mean path length of each row over all trees."""
    tree = np.arange(len(forest.feature))
    node = np.zeros((len(seen), len(tree)), int)
    row = np.arange(len(seen))[:, None]
    for _ in range(DEPTH):
        feature = forest.feature[tree, node]
        step = 2 * node + 1 + (seen[row, feature] > forest.split[tree, node])
        node = np.where(feature < 0, node, step)
    return forest.depth[tree, node].mean(axis=1)


def best_limit(paths: np.ndarray, good: np.ndarray, times: np.ndarray | None = None) -> float:
    """The path length that parts bad documents, below it, from good ones best.

    ``times`` says how many documents each entry stands for (one, if not given).
    """
    times = np.ones(len(paths)) if times is None else times
    if good.all() or not good.any():
        return 0.0  # nothing to tell apart: every document is usual
    kinds, at = np.unique(paths, return_inverse=True)
    kept, lost = (np.bincount(at, times * own) / times[own].sum() for own in (~good, good))
    gain = np.cumsum(kept - CAUTION * lost)
    best = int(gain.argmax())
    following = kinds[best + 1] if best + 1 < len(kinds) else kinds[best] + 1
    return float(kinds[best] + following) / 2 if gain[best] > 0 else 0.0


def train(measured: np.ndarray, good: np.ndarray, seed: int = 0) -> Forest:
    """A forest over labelled documents, bad ones included, with its limit set by the labels.

    Without documents of both kinds no document is anomalous.
    """
    seen, draw = shares(np.asarray(measured).reshape(-1, 6)), np.random.default_rng(seed)
    good = np.asarray(good, bool)
    trees = [grow(seen[draw.permutation(len(seen))[:TREE_ROWS]], draw) for _ in range(TREES if len(seen) else 0)]
    if not trees:
        trees = [(np.full(1, -1), np.zeros(1), np.zeros(1))]
    forest = Forest(*map(np.stack, zip(*trees, strict=True)), 0.0)
    return forest._replace(limit=best_limit(path_lengths(forest, seen), good))


def _measures(texts: list) -> np.ndarray:
    return np.array([measure(t) for t in texts], np.int64).reshape(-1, 6)


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text", rows: int = SAMPLE_ROWS) -> Forest:
    """A forest whose trees draw from up to ``rows`` documents of each label (1 good, 0 bad), chosen by a hash of the key.

    Its limit is set by all labelled documents, their path lengths taken to a
    thousandth. A key with both labels counts as bad; null labels and keys are left out. The
    driver receives a few numbers for each chosen document, never its text.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key).agg(F.min(label).alias("_good"))
    known = known.join(docs.select(key), key, "left_semi")
    chosen = [known.filter(F.col("_good") == y).orderBy(F.xxhash64(key), key).limit(rows) for y in (0, 1)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * rows pairs of numbers
    texts = docs.select(key, F.col(text).alias("_text")).join(chosen, key)

    def start():
        return lambda texts: (list(_measures(texts)),)

    found = with_text_columns(texts, "_text", "_measured array<long>", start).select(key, "_good", "_measured")
    found = sorted(tuple(r) for r in found.dropDuplicates([key]).collect())
    forest = train(np.array([r[2] for r in found], np.int64), np.array([r[1] for r in found]) == 1)
    # Only keys and numbers are joined, and the driver receives counts.
    paths = judge_quality(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), forest, "_text").select("_key", F.round("path_length", 3).alias("_path"))
    judged = paths.join(known, F.col("_key") == F.col(key)).groupBy("_path", "_good").count().collect()
    path, good, times = (np.array([r[i] for r in judged], float) for i in range(3))
    return forest._replace(limit=best_limit(path, good == 1, times))


def judge_quality(docs: DataFrame, forest: Forest, text: str = "text") -> DataFrame:
    """Add the text's ``STATISTICS``, ``path_length``, and ``anomalous``.

    Words are split at ASCII blanks. Null and empty texts have no words, and all
    statistics are 0; they are judged like any other text, as are repeated rows.
    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)

    def start():
        own = shared.value

        def work(texts: list) -> tuple:
            measured = _measures(texts)
            paths = path_lengths(own, shares(measured))
            return *measured.T[:5], paths, paths < own.limit

        return work

    return with_text_columns(docs, text, f"{STATISTICS}, path_length double, anomalous boolean", start)
