"""The most frequent items of a table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 64
"""Steps for each doubling of a count."""


def most_frequent(counts: DataFrame, item: str, size: int) -> dict:
    """Up to ``size`` items and their counts ``n``, the most frequent ones.

    A histogram over the logarithm of the counts gives the least count that
    keeps within ``size``, so the driver receives no more than that many rows.
    Items whose counts share a step are taken or left together.
    """
    step = F.floor(F.log2("n") * STEPS).cast("int")
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("items")).collect()
    total, least = 0, None
    for row in sorted(sizes, reverse=True):
        total += row["items"]
        if total > size:
            break
        least = row["step"]
    return {} if least is None else {r[0]: r[1] for r in counts.filter(step >= least).select(item, "n").collect()}
