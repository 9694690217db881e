"""Find and remove benchmark passages in training texts.

Test items become one generalised suffix automaton over their words. A task
streams each text through it, which gives, at every word, the longest run of
item words that ends there; runs as long as a window are hits. Items are taken
in blocks of bounded size, one pass over the texts for each, so neither the
driver nor a broadcast holds more than one block however large the benchmark is.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrow_text import with_text_columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
BLOCK_WORDS = 50_000
"""Item words in one automaton: some 30 MB in each worker."""
MAX_COVERAGE = 0.5
"""A text with more than this share of its words in benchmark passages goes as a whole."""

#: Maps UTF-8 bytes to words: A-Z in lower case, and blanks for every other ASCII byte but 0-9 and a-z.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Passages:
    """A suffix automaton over items' words that knows which windows end in each state."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = [(key, [self.words.setdefault(w, len(self.words)) for w in words]) for key, words in items]
        for _, ids in numbered:
            last = 0
            for w in ids:
                last = self._extend(last, w)
        self.full: dict[int, set] = defaultdict(set)  # state of a whole window -> items
        self.short: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))  # state -> length of a short item -> items
        for key, ids in numbered:
            for end, state, length in self.run(ids):
                if length >= window:
                    self.full[self._cut(state, window)].add(key)
                elif end == len(ids) - 1 and len(ids) < window:
                    self.short[self._cut(state, len(ids))][len(ids)].add(key)
        # The nearest state on the way to the root that ends a short item.
        self.near = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.near[state] = state if state in self.short else self.near[self.link[state]]
        self.full, self.short = dict(self.full), {s: dict(v) for s, v in self.short.items()}

    def _extend(self, last: int, w: int) -> int:
        """Add one word after ``last``; the state of the longest string that ends with it."""
        nexts, link, length = self.next, self.link, self.length
        to = nexts[last].get(w)
        if to is not None and length[to] == length[last] + 1:
            return to
        if to is None:
            new = len(nexts)
            nexts.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and w not in nexts[at]:
                nexts[at][w] = new
                at = link[at]
            if at >= 0:
                link[new] = self._exact(at, w)
            return new
        return self._exact(last, w)

    def _exact(self, at: int, w: int) -> int:
        """The state for ``at``'s longest string and then ``w``, split off where it shares one with longer strings."""
        nexts, link, length = self.next, self.link, self.length
        to = nexts[at][w]
        if length[to] == length[at] + 1:
            return to
        copy = len(nexts)
        nexts.append(dict(nexts[to]))
        link.append(link[to])
        length.append(length[at] + 1)
        link[to] = copy
        while at >= 0 and nexts[at].get(w) == to:
            nexts[at][w] = copy
            at = link[at]
        return copy

    def _cut(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of ``state``'s strings."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def run(self, ids: list):
        """For each position inside a match: the position, the state and the longest match that ends there."""
        nexts, link, lengths = self.next, self.link, self.length
        state = length = 0
        for i, w in enumerate(ids):
            if w is None:
                state = length = 0
                continue
            while (to := nexts[state].get(w)) is None and state:
                state = link[state]
                length = lengths[state]
            if to is not None:
                state = to
                length += 1
                yield i, state, length

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Runs of hit words as ``(first, end)``, in order of their ends, and the items whose windows occur."""
        spans, items = [], set()
        for i, state, length in self.run(list(map(self.words.get, words))):
            if length >= self.window:
                items |= self.full[self._cut(state, self.window)]
                spans.append((i + 1 - length, i + 1))
            at = self.near[state]
            while at > 0:
                for size, keys in self.short[at].items():
                    if size <= length:
                        items |= keys
                        spans.append((i + 1 - size, i + 1))
                at = self.near[self.link[at]] if self.link[at] > 0 else -1
        return spans, items


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def item_blocks(items: DataFrame, key: str, text: str):
    """The items' words in blocks of at most ``BLOCK_WORDS`` words or one item."""
    block, size = [], 0
    for row in items.select(key, text).toLocalIterator():
        words = words_of((row[1] or "").encode())
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        if words:
            block.append((row[0], words))
            size += len(words)
    if block:
        yield block


_WORD = re.compile(rb"[^ ]+")


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text.translate(WORD_BYTES))]
    out, at = [], 0
    for first, end in spans:
        out.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*out, text[at:]]).decode()


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add what each text shares with the items, as runs of ``window`` words.

    An item with fewer words is one window; one without words never occurs.
    Added: ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (the
    distinct keys of items that occur, as sorted text; a null key is left out)
    and ``clean_text`` (the text without the hit words; null where there are
    none). Null texts have no words. Columns of these names are replaced.
    """
    context = docs.sparkSession.sparkContext
    found = docs.withColumn("_hits", F.expr("array()").cast("array<int>")).withColumn("items", F.expr("array()").cast("array<string>"))
    blocks = item_blocks(items, item_key, item_text)
    block = next(blocks, [])
    while block is not None:
        found = _search(found, text, context.broadcast(block), window)
        block = next(blocks, None)
        if block is not None:
            found = found.checkpoint()
    return found.drop("_hits")


def _search(docs: DataFrame, text: str, block, window: int) -> DataFrame:
    """Add one block's hits to those already found."""

    def start():
        passages = Passages(block.value, window)

        def one(value: bytes | None, hits: list[int], items: list[str]) -> tuple:
            words = words_of(value)
            spans, keys = passages.find(words)
            if not spans and not hits:
                return len(words), 0, items, None, hits
            spans = joined([*spans, *zip(hits[::2], hits[1::2], strict=True)])
            keys = sorted({*items, *(str(k) for k in keys if k is not None)})
            return len(words), sum(end - first for first, end in spans), keys, _without(value, spans), [i for s in spans for i in s]

        def work(*columns: list) -> tuple:
            return tuple(zip(*map(one, *columns), strict=True))

        return work

    return with_text_columns(docs, text, "n_words long, n_hit long, items array<string>, clean_text string, _hits array<int>", start, also=["_hits", "items"])


def remove_passages(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with benchmark passages cut out of the text.

    A row goes as a whole if more than ``max_coverage`` of its words are hit.
    Rows without a hit stay as they are, and so do the columns.
    """
    own = docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("_row"), F.col(text).alias("_text"))
    found = find_passages(own, items, "_text", window).filter(F.col("n_hit") <= max_coverage * F.col("n_words"))
    kept = found.withColumn("_row", F.col("_row").withField(text, F.coalesce("clean_text", F.col(f"_row.{text}"))))
    return kept.select("_row.*")
