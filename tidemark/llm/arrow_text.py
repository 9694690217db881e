"""Run a text function over a DataFrame in small Arrow slices.

Tasks stream their rows: each holds one slice of texts at a time, however long
the table is, and keeps its own caches between slices. Losing an executor only
repeats its tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Functions of this module run inside Python tasks; ship them by value so
# workers need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_ROWS = 256
CACHE_SIZE = 300_000
"""Words a worker keeps before it starts its cache anew."""
CACHED_LENGTH = 64
"""Longer words are computed each time, so the cache stays small."""


def remembered(compute: Callable[[list], Iterable]) -> Callable[[list], list]:
    """``compute`` for lists of words, called only for those that the worker does not remember."""
    cache: dict = {}

    def look_up(words: list) -> list:
        new = {w for w in words if w not in cache}
        if new:
            if len(cache) + len(new) > CACHE_SIZE:
                cache.clear()
                new = set(words)
            listed = list(new)
            cache.update(zip(listed, compute(listed), strict=True))
        found = [cache[w] for w in words]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del cache[word]
        return found

    return look_up


def with_text_columns(docs: DataFrame, text: str, added: str, start: Callable[[], Callable[..., tuple]], also: Sequence[str] = ()) -> DataFrame:
    """Add columns computed from the text column.

    ``start`` runs once per task and returns a function from a list of UTF-8
    texts (``bytes`` or None), and a list of values for each column in
    ``also``, to one sequence of values per column of the ``added`` DDL. A
    column of ``docs`` named like an added one is replaced.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(docs.schema) if f.name.lower() not in names]
    text_at, *also_at = (next(i for i, f in enumerate(docs.schema) if f.name.lower() == c.lower()) for c in (text, *also))
    schema = StructType([docs.schema[i] for i in kept] + new.fields)
    types = list(to_arrow_schema(new).types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(low, SLICE_ROWS)
                values = work(part.column(text_at).cast(pa.binary()).to_pylist(), *(part.column(i).to_pylist() for i in also_at))
                arrays = [part.column(i) for i in kept]
                arrays += [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return docs.mapInArrow(run, schema)
