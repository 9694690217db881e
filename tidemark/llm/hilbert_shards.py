"""Cut a table into shards along a Hilbert curve over several metadata columns.

Each column is quantised into equally filled bins; neighbouring cells of the
grid are neighbours on the curve, so a run of the curve covers a small range of
every column at once, and a reader that filters on any of them can skip whole
shards by their minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 4
"""Bits for each column: 16 bins."""


def curve_position(point: tuple[int, ...], bits: int) -> int:
    """A grid point's place on the Hilbert curve (Skilling's transposition)."""
    x = list(point)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            if x[i] & bit:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[i]) & below
                x[0] ^= swap
                x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[-1] >> level & 1:
            flip ^= (1 << level) - 1
    x = [v ^ flip for v in x]
    place = 0
    for level in range(bits - 1, -1, -1):
        for v in x:
            place = place << 1 | v >> level & 1
    return place


def as_number(docs: DataFrame, name: str) -> Column:
    """The column as an ordered number; text counts by its first seven bytes, null comes first."""
    if docs.schema[name].dataType.typeName() == "string":
        prefix = F.rpad(F.hex(F.substring(F.encode(F.col(name), "UTF-8"), 1, 7)), 14, "0")
        return F.coalesce(F.conv(prefix, 16, 10).cast("double"), F.lit(-1.0))
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def with_curve(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Add ``_curve``: the row's cell on the curve over the quantised columns."""
    steps = [i / 2**bits for i in range(1, 2**bits)]
    numbers = {name: as_number(docs, name) for name in dimensions}
    cuts = docs.select(*(F.percentile_approx(c, steps).alias(f"c{i}") for i, c in enumerate(numbers.values()))).first()
    cell = F.lit(0)
    for number, bounds in zip(numbers.values(), cuts, strict=True):
        bin_ = sum(((number > F.lit(b)).cast("int") for b in bounds or []), F.lit(0))
        cell = cell * 2**bits + bin_
    places = []
    for c in range(2 ** (bits * len(dimensions))):
        point = tuple(c >> bits * i & 2**bits - 1 for i in reversed(range(len(dimensions))))
        places.append((c, curve_position(point, bits)))
    grid = docs.sparkSession.createDataFrame(places, "_cell int, _curve int")
    return docs.withColumn("_cell", cell).join(F.broadcast(grid), "_cell").drop("_cell")


def assign_shards(docs: DataFrame, shards: int, dimensions: list[str], size: str, ties: list[str], bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Rows are ordered along the curve, then by ``ties``, and cut where the
    running sum of ``size`` (positive, not null) crosses a shard's share, so
    shards differ by no more than a row at each end. All columns are kept; pass only
    those to be written. Columns named ``shard`` or ``slot`` are replaced. An
    empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    names = docs.columns
    # Numbered while working, so that no column clashes with those added here.
    numbered = {name: f"c{i}" for i, name in enumerate(names)}
    docs = docs.toDF(*numbered.values())
    dimensions, ties, size = [numbered[c] for c in dimensions], [numbered[c] for c in ties], numbered[size]
    order = ["_curve", *ties]
    # A checkpoint fixes which rows each range holds, for every later read of it.
    ranged = with_curve(docs, dimensions, bits).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_range").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_range",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows"),
        F.sum("bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.withColumn("_end", F.sum(size).over(inside)).withColumn("_row", F.count("*").over(inside))
    # One row per shuffle partition, so the broadcast is as small as the partition count.
    placed = placed.join(F.broadcast(starts), "_range")
    middle = F.col("_bytes") + F.col("_end") - F.col(size) / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / F.col("_total")), F.lit(shards - 1)).cast("int"))
    placed = placed.withColumn("_row", F.col("_rows") + F.col("_row") - 1)
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    placed = placed.join(F.broadcast(firsts), "shard")
    return placed.select(*docs.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")).toDF(*names, "shard", "slot")
