"""Exact medians per group, however many rows a group holds.

Spark's own exact percentile keeps all distinct values of a group in one task.
Here the middle values are found digit by digit instead: each pass counts rows
per group and next digit, and keeps the digit that holds the wanted place. A
pass gives at most ``2 ** DIGIT`` counts per group, whatever the group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

DIGIT = 16
"""Bits of the value that one pass settles."""


def _same(columns: Sequence[str]) -> Column:
    """Rows of ``l`` and ``r`` that agree in all columns, NULLs included."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    return same


def with_medians(groups: DataFrame, rows: DataFrame, by: Sequence[str], value: str, out: str, times: str | None = None) -> DataFrame:
    """Add to ``groups`` the exact median of ``rows``' column ``value`` as a double.

    ``groups`` has one row per combination of ``by``. Values are longs from 0 up;
    NULLs are left out, and a group without values gets NULL. An even number of
    values gives the mean of the middle two. With ``times`` each row counts as
    often as that column says.
    """
    shared_dir(rows.sparkSession)  # sets the checkpoint folder where none is set
    # Read in every pass, so it is written once: one row per group and distinct value.
    counted = rows.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.sum(times or F.lit(1)).alias("_n")).checkpoint()
    total = counted.groupBy(*by).agg(F.sum("_n").alias("_n"))
    middle = F.array_distinct(F.array(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2)))
    # Per group, the wanted places (from 0) among the values that start with the digits found so far.
    wanted = total.select(*by, F.posexplode(middle).alias("_which", "_place"), F.lit(0).cast("long").alias("_found"))
    for shift in range(64 - DIGIT, -1, -DIGIT):
        # Shifted in two steps, as a shift by all 64 bits would leave the value as it is.
        above = F.shiftright(F.shiftright(F.col(f"l.{value}"), shift), DIGIT)
        # Two rows a group at most; a shuffled join would bring each group's values into one task.
        near = counted.alias("l").join(F.broadcast(wanted).alias("r"), _same(by) & (above == F.col("r._found")))
        digits = near.groupBy(*(F.col(f"r.{c}").alias(c) for c in (*by, "_which", "_place")), F.shiftright(F.col(f"l.{value}"), shift).alias("_found"))
        digits = digits.agg(F.sum("l._n").alias("_n"))
        before = F.sum("_n").over(Window.partitionBy(*by, "_which").orderBy("_found")) - F.col("_n")
        hit = digits.withColumn("_before", before).filter((F.col("_before") <= F.col("_place")) & (F.col("_place") < F.col("_before") + F.col("_n")))
        wanted = hit.select(*by, "_which", (F.col("_place") - F.col("_before")).alias("_place"), "_found").checkpoint()
    medians = wanted.groupBy(*by).agg(F.avg("_found").alias(out))
    joined = groups.alias("l").join(medians.alias("r"), _same(by), "left")
    return joined.select("l.*", f"r.{out}")
