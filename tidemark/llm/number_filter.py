"""A Bloom filter over 64-bit numbers, to keep rows that cannot match out of a shuffle.

Its size is bounded, so it can be sent to every task. Past the bound more rows
pass that have no match; what passes is always joined or counted exactly, so
results stay the same.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS = 16
"""Cells for each number; with two tests, some 1 % of other numbers pass."""
MAX_CELLS = 2**30
"""The largest filter: 128 MB."""


class NumberFilter:
    """Tells which numbers may be in the set; those that are always pass."""

    def __init__(self, cells: int, blocks: list[tuple[int, bytes]]):
        self.cells, self.bits = cells, np.zeros(-(-cells // 32768) * 4096, np.uint8)
        for block, bits in blocks:
            self.bits[(block - 1) * 4096 : block * 4096] = np.frombuffer(bits, np.uint8)

    def __call__(self, numbers: np.ndarray) -> np.ndarray:
        passed = np.ones(len(numbers), bool)
        for part in (numbers, numbers >> np.uint64(32)):
            cell = (part & np.uint64(self.cells - 1)).astype(np.int64)
            passed &= (self.bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return passed


def filter_of(rows: DataFrame, number: str) -> NumberFilter:
    """A filter over a column of well-mixed numbers. ``rows`` is read twice."""
    cells = min(MAX_CELLS, 1 << max(15, (BITS * rows.count()).bit_length()))
    hits = F.array(*(F.pmod(part, F.lit(cells)) + 1 for part in (F.col(number), F.shiftrightunsigned(number, 32))))
    hits = rows.select(F.explode(hits).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("block"))
    return NumberFilter(cells, [tuple(r) for r in hits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell"))).collect()])
