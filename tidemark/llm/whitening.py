"""Whiten embeddings: project them on the directions in which they vary most, each at unit variance.

Entries are counted in steps of 1/64, so sums over any number of vectors are
exact and do not depend on how the table is partitioned. The covariance is summed
up in each task and then over tasks; only that matrix, whose size is the width of
the vectors squared, reaches the driver, where its spectrum is sliced.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm import spectrum
from tidemark.llm.arrow_text import SLICE_ROWS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS = 64
"""Steps in a unit."""
ORIGIN = 1_000_000
"""Where zero lies, in steps."""
LARGEST = 2.0**52
"""Entries this large or larger cannot be counted in steps, and make a vector unusable."""
COMPONENTS = 32


class Whitening(NamedTuple):
    rows: int
    sums: np.ndarray
    """Of each entry over all vectors, in steps from the origin."""
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    """Each component's share of the total variance."""
    identity_error: float
    """How far the covariance of the whitened vectors is from the identity, at most."""


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is complete and finite.

    Of vectors of different widths, only those of the commonest width can be
    compared, and of equally common ones the widest; others are left out.
    """
    entry = F.col(vector)
    whole = ~F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    rows = vectors.filter(entry.isNotNull() & (F.size(entry) > 0)).filter(whole)
    widths = rows.groupBy(F.size(entry).alias("width")).agg(F.count("*").alias("n"))
    common = widths.orderBy(F.desc("n"), F.desc("width")).first()
    return rows.filter(F.size(entry) == (common.width if common else 0))


def steps(entry: Column) -> Column:
    """An entry in whole steps from the origin."""
    return F.floor(F.lit(float(STEPS)) * entry.cast("double")).cast("long") + ORIGIN


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow list column in steps from the origin."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * entries).astype(np.int64).reshape(-1, width) + ORIGIN


def _centred(counted: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean; the whole part is taken off first, so nothing is rounded away."""
    return (counted - sums // rows) - (sums % rows) / rows


def covariance(vectors: DataFrame, rows: int, sums: np.ndarray, vector: str = "embedding") -> np.ndarray:
    """Covariance of the vectors, in steps, with divisor ``rows``."""
    width = len(sums)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for low in range(0, batch.num_rows, 16 * SLICE_ROWS):
                apart = _centred(_matrix(batch.column(0).slice(low, 16 * SLICE_ROWS), width), rows, sums)
                total += apart.T @ apart
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["line", "products"])

    def merge(group: pa.Table) -> pa.Table:
        products = group.column("products").combine_chunks().flatten().to_numpy().reshape(-1, width)
        return pa.table({"line": group.column("line")[:1], "products": pa.array([products.sum(axis=0)], pa.list_(pa.float64()))})

    schema = "line int, products array<double>"
    lines = vectors.select(vector).mapInArrow(add_up, schema).groupBy("line").applyInArrow(merge, schema).collect()
    total = np.array([r.products for r in sorted(lines)]).reshape(width, width)
    return (total + total.T) / 2 / rows


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn up to ``components`` directions from all of the usable ``vectors``.

    Directions without variance are left out, so one vector, or copies of one,
    give none.
    """
    sums = vectors.select(F.posexplode(vector).alias("place", "entry")).groupBy("place")
    sums = sorted(sums.agg(F.sum(steps(F.col("entry"))), F.count("*")).collect())
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    rows, sums = sums[0][2], np.array([r[1] for r in sums], np.int64)
    matrix = covariance(vectors, rows, sums, vector)
    variances, directions = spectrum.leading(matrix, components)
    scaled = directions / np.sqrt(variances)[:, None]
    error = np.abs(scaled @ matrix @ scaled.T - np.eye(len(scaled))).max(initial=0.0)
    return Whitening(rows, sums, variances, directions, variances / np.trace(matrix) if len(variances) else variances, float(error))


def _deviations(counted: np.ndarray, rows: int, sums: np.ndarray) -> list[int]:
    """Squared distance from the mean times ``rows`` squared, exact."""
    apart = rows * counted - sums
    if int(np.abs(apart).max(initial=0)) ** 2 * len(sums) >= 2**63:
        apart = apart.astype(object)
    return [int(d) for d in (apart * apart).sum(axis=1)]


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, one number for each component, and ``deviation``.

    ``deviation`` is the squared distance from the mean, in steps, times the
    number of fitted vectors squared. ``vectors`` must be usable ones of the
    fitted width. Columns of the added names are replaced.
    """
    added = StructType.fromDDL("deviation decimal(38,0), whitened array<double>")
    kept = [i for i, f in enumerate(vectors.schema) if f.name.lower() not in added.names]
    at = next(i for i, f in enumerate(vectors.schema) if f.name.lower() == vector.lower())
    schema = StructType([vectors.schema[i] for i in kept] + added.fields)
    types = list(to_arrow_schema(added).types)
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        scaled = (own.directions / np.sqrt(own.variances)[:, None]).T
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(low, SLICE_ROWS)
                counted = _matrix(part.column(at), len(own.sums))
                values = _deviations(counted, own.rows, own.sums), list(_centred(counted, own.rows, own.sums) @ scaled)
                arrays = [part.column(i) for i in kept] + [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return vectors.mapInArrow(run, schema)
