"""Documents whose word shingles are nearly the same, by an exact similarity join.

The join is PartEnum. Sets fall in bands of similar size; within a band, similar
sets differ in at most k shingles. The shingles' domain is cut into enough
parts that two such sets differ by one shingle or less in some part, and each
part into cells; leaving out each cell in turn gives signatures, one of which
both sets share. Only sets that share a signature are compared, by their exact
Jaccard similarity, so no link is missed and none is wrong.

Equal sets are one node. Buckets with the same smallest set form a family, whose
sets are compared in blocks of bounded size: first by small sketches that bound the
number of differences from below, then, where those leave a chance, in full. A task
reports links that connect what it found similar, at most one for each set, never
all pairs.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import SLICE_ROWS, with_text_columns
from tidemark.llm.components import connected_components
from tidemark.llm.hashing import ODD, mix, word_hashes
from tidemark.llm.number_filter import filter_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 5
PERCENT = 80

CELLS = 2
"""Cells in a part; each signature leaves one out."""
FEWEST = 1
"""Signatures of fewer shingles say nothing and are left out where others suffice."""
BLOCK = 1_000
"""About as many sets of a family in a block; a task compares two blocks at once."""
COLUMNS = 4_096
"""Shingles taken at once when sets are compared."""
SIGNATURE_BITS = 48
SEEN = 1_000_000
"""Sets a task remembers, to send the signatures of equal sets once."""

def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run."""
    own = (text or b"").lower().split()
    if not own:
        return np.empty(0, np.uint64)
    hashes = word_hashes(own)
    length = min(words, len(own))
    count = len(own) - length + 1
    runs = np.full(count, length, np.uint64)
    for i in range(length):
        runs = mix(runs * ODD + hashes[i : i + count])
    return np.unique(runs)


def node_of(runs: np.ndarray) -> int | None:
    """A number for the whole set; null for an empty one."""
    return int(mix(mix(runs).sum(keepdims=True)).view(np.int64)[0]) if len(runs) else None


def sketch_of(runs: np.ndarray) -> bytes:
    """For each of two to four bits a shingle, whether an odd number of shingles falls there.

    A shingle that only one of two sets has changes one bit, so the bits that
    differ are never more than the shingles that do. XOR of its halves gives the
    sketch of half the length.
    """
    bits = max(64, 2 << len(runs).bit_length())
    place = (runs >> np.uint64(32)) & np.uint64(bits - 1)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=bits) & 1 == 1).tobytes()


class Bands:
    """Size bands: sets that can be similar are in one band or in two neighbouring ones."""

    def __init__(self, percent: int):
        self.percent, self.ends = percent, [0]

    def _add(self) -> None:
        self.ends.append((self.ends[-1] + 1) * 100 // self.percent)

    def of(self, size: int) -> int:
        while self.ends[-1] < size:
            self._add()
        return bisect_left(self.ends, size)

    def most_apart(self, band: int) -> int:
        """The largest symmetric difference of two similar sets of sizes up to the band's end."""
        while len(self.ends) <= band:
            self._add()
        return 2 * self.ends[band] * (100 - self.percent) // (100 + self.percent)


def signatures(runs: np.ndarray, bands: Bands) -> np.ndarray:
    """The set's signatures, for its own band and for the next one.

    With at most k differences and more than k / 2 parts, some part has one
    difference at most. There are some parts to spare: if a set has few parts
    with a signature under ``FEWEST`` shingles, one of its other parts must
    match, and as equal signatures have equal sizes, both sets have it.
    """
    own, out = bands.of(len(runs)), [np.empty(0, np.uint64)]
    spread = mix(runs + ODD)
    for band in (own, own + 1):
        apart = bands.most_apart(band)
        if not apart:
            continue  # only equal sets are similar
        parts = apart // 2 + 1
        parts += parts // 4 + 1
        cell = (runs % np.uint64(parts * CELLS)).astype(np.int64)
        # Sums of 32-bit halves are exact in floating point.
        low, high = (np.bincount(cell, half.astype(float), parts * CELLS).astype(np.uint64) for half in (spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32)))
        sums = (low + (high << np.uint64(32))).reshape(parts, CELLS)
        counts = np.bincount(cell, minlength=parts * CELLS).reshape(parts, CELLS)
        rest = sums.sum(axis=1, keepdims=True) - sums
        weak = counts.sum(axis=1, keepdims=True) - counts < FEWEST
        place = np.arange(parts * CELLS, dtype=np.uint64).reshape(parts, CELLS) + (np.uint64(band) << np.uint64(40))
        found = mix(mix(place * ODD) + rest)
        enough = parts - int(weak.any(axis=1).sum()) > apart // 2
        out.append(found[~weak] if enough else found.ravel())
    # Shorter numbers take less room in a shuffle; a chance match costs one comparison.
    return np.concatenate(out) >> np.uint64(64 - SIGNATURE_BITS)


def text_digests(texts: list[bytes | None]) -> np.ndarray:
    """A number for each whole text; null counts as empty."""
    return word_hashes([t or b"" for t in texts])


def with_sets(docs: DataFrame, text: str, words: int) -> DataFrame:
    """Add ``n_shingles``, ``_node``, which equal sets share, ``_sketch``, and ``_digest``, which equal texts share."""

    def start():
        def work(texts: list) -> tuple:
            sets = [shingles(t, words) for t in texts]
            return [len(s) for s in sets], [node_of(s) for s in sets], [sketch_of(s) for s in sets], text_digests(texts).view(np.int64)

        return work

    return with_text_columns(docs, text, "n_shingles long, _node long, _sketch binary, _digest long", start)


def set_signatures(docs: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """``signature, node`` for every set; a task sends equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, seen = Bands(percent), set()
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                found, nodes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for value in batch.column(0).slice(low, SLICE_ROWS).cast(pa.binary()).to_pylist():
                    runs = shingles(value, words)
                    node = node_of(runs)
                    if node is None or node in seen:
                        continue
                    if len(seen) >= SEEN:
                        seen.clear()
                    seen.add(node)
                    found.append(signatures(runs, bands))
                    nodes.append(np.full(len(found[-1]), node))
                columns = np.concatenate(found).view(np.int64), np.concatenate(nodes)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "node"])

    return docs.select(text).mapInArrow(run, "signature long, node long")


def _node_sets(docs: DataFrame, nodes: DataFrame, text: str, words: int) -> DataFrame:
    """``node, runs``: the shingles of the given nodes.

    Every task sends a node's set once. Texts are never shuffled, and the sets of
    other nodes hardly ever.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(filter_of(nodes, "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                found = {}
                for value in batch.column(0).slice(low, SLICE_ROWS).cast(pa.binary()).to_pylist():
                    runs = shingles(value, words)
                    node = node_of(runs)
                    if node is not None and node not in sent:
                        found[node] = runs.view(np.int64)
                listed = np.fromiter(found, np.int64, len(found))
                passed = listed[wanted.value(listed.view(np.uint64))].tolist()
                if len(sent) + len(passed) > SEEN:
                    sent.clear()
                sent.update(passed)
                yield pa.RecordBatch.from_arrays([pa.array(passed, pa.int64()), pa.array([found[n] for n in passed], pa.list_(pa.int64()))], ["node", "runs"])

    return docs.select(text).mapInArrow(run, "node long, runs array<long>").dropDuplicates(["node"])


def _first_reached(linked: np.ndarray) -> np.ndarray:
    """For each set the first one that links reach."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        reached = np.array([i]) if first[i] < 0 else np.empty(0, int)
        while len(reached):
            first[reached] = i
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def connect_possible(sizes: np.ndarray, sketches: list[bytes], percent: int) -> np.ndarray:
    """As ``connect_similar``, for sets whose sketches allow that they are similar."""
    width = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), axis=0) for s in sketches])
    apart = np.zeros((len(sizes), len(sizes)), np.int32)
    for word in bits.T:
        apart += np.bitwise_count(word[:, None] ^ word[None, :])
    return _first_reached(apart * (100 + percent) <= (sizes[:, None] + sizes[None, :]) * (100 - percent))


def connect_similar(sizes: np.ndarray, runs: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that links reach; ``runs`` has the sets' shingles in turn."""
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    _, column, holders = np.unique(runs, return_inverse=True, return_counts=True)
    common = holders[column] > 1  # a shingle of one set adds to no intersection
    owner, column = owner[common], (np.cumsum(holders > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((count, count), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, (low, low + COLUMNS)))
        has = np.zeros((count, min(COLUMNS, int(column[-1]) + 1 - low)), np.float32)
        has[owner[part], column[part] - low] = 1
        shared += has @ has.T
    return _first_reached(shared * 100 >= (sizes[:, None] + sizes[None, :] - shared) * percent)


def _in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (``node, family``) in groups ``family, one, two`` of bounded size.

    Every two blocks of a family meet in one group; a family of one block is one group.
    """
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "family").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select("node", "family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))


def set_links(docs: DataFrame, owners: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` between nodes that join every two similar sets, directly or through others."""
    bucket = Window.partitionBy("signature")
    ends = {"family": F.min("node").over(bucket), "last": F.max("node").over(bucket)}
    # Most signatures have one set; what is left is small and read again.
    members = set_signatures(docs, text, words, percent).withColumns(ends).filter("family != last").select("node", "family").distinct().checkpoint()

    def sift(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        order = np.argsort(nodes)
        sketches = group.column("_sketch").to_pylist()
        first = connect_possible(group.column("n_shingles").to_numpy()[order], [sketches[i] for i in order], percent)
        many = np.bincount(first, minlength=len(first))[first] > 1
        return pa.table({"node": nodes[order][many], "family": nodes[order][first[many]]})

    sketches = owners.select("node", "n_shingles", "_sketch").dropDuplicates(["node"])
    sifted = _in_blocks(members).join(sketches, "node").groupBy("family", "one", "two").applyInArrow(sift, "node long, family long")
    members = sifted.distinct().checkpoint()
    sets = _node_sets(docs, members.select("node").distinct(), text, words)

    def compare(group: pa.Table) -> pa.Table:
        nodes, runs = group.column("node").to_numpy(), group.column("runs").combine_chunks()
        first = connect_similar(runs.value_lengths().to_numpy(), runs.flatten().to_numpy(), percent)
        apart = first != np.arange(len(nodes))
        return pa.table({"a": nodes[apart], "b": nodes[first[apart]]})

    return _in_blocks(members).join(sets, "node").groupBy("family", "one", "two").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``_digest`` for each row.

    Two documents are linked when their sets of word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest key
    that links reach. Words are split at ASCII blanks, A-Z in lower case; a
    text of fewer words is one shingle. Texts without words and null texts have
    no shingles and are linked with nothing.
    """
    owners = with_sets(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", words).drop("text").checkpoint()
    full = owners.filter("_node IS NOT NULL").withColumnRenamed("_node", "node")
    groups = connected_components(set_links(docs, full, text, words, percent))
    full = full.drop("_sketch").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    # Written first, so that a join with a very large group can be split.
    least = full.groupBy("component").agg(F.min("key").alias("component_id")).checkpoint()
    full = full.join(least, "component").select("key", "n_shingles", "component_id", "_digest")
    empty = owners.filter("_node IS NULL").select("key", "n_shingles", F.col("key").alias("component_id"), "_digest")
    return full.unionByName(empty).withColumnRenamed("key", key)


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest key.

    Texts without words all stay. Of rows that share a key, those with equal
    texts stay or go together.
    """
    groups = near_duplicate_groups(docs, key, text, words, percent)
    gone = groups.filter(~F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key).alias("_key"), F.col("_digest").alias("_gone")).distinct().checkpoint()
    listed = docs.sparkSession.sparkContext.broadcast(filter_of(gone, "_gone"))

    def start():
        def work(texts: list) -> tuple:
            digests = text_digests(texts)
            return digests.view(np.int64), listed.value(digests)

        return work

    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("_row"), F.col(text).alias("_text"))
    marked = with_text_columns(rows, "_text", "_digest long, _listed boolean", start)
    # Only rows that may have to go are shuffled.
    doubtful = marked.filter("_listed").join(gone, F.col(f"_row.{key}").eqNullSafe(F.col("_key")) & (F.col("_digest") == F.col("_gone")), "left_anti")
    return marked.filter("NOT _listed").unionByName(doubtful).select("_row.*")
