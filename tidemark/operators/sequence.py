"""The next sequence value within a key, without gathering a hot key in one task.

``lead`` over a window partitioned by key sorts every row of a key in one
task. For keys with more rows than one task should hold, the rows are cut
into ranges of the sequence value instead: range boundaries come from an
approximate quantile sketch per hot key, are collected once (a bounded list:
hot keys times splits) and applied as literals, so every use of them agrees.
``lead`` then runs per (key, range), and the last row of each range takes the
first value of the key's next non-empty range from a table with one row per
range. The result is exact; only the balance depends on the sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_SPLITS = 1024


def _numeric(c: Column, dtype: str) -> Column:
    return (F.unix_micros(c) if dtype.startswith("timestamp") else c).cast("double")


def next_in_key(
    df: DataFrame, key: str, seq: str, out: str, hot: Sequence[tuple[object, int]] | None = None
) -> DataFrame:
    """Add ``out``: the next greater ``seq`` of the same ``key`` (NULL sorts first).

    ``df`` must hold at most one row per ``(key, seq)``. ``hot`` lists
    ``(key, splits)`` pairs (see ``joins.hot_keys``); other keys use a plain
    window.
    """
    order = F.col(seq).asc_nulls_first()
    if not hot:
        return df.withColumn(out, F.lead(seq).over(Window.partitionBy(key).orderBy(order)))
    tagged = _chunked(df, key, seq, hot)

    cold = tagged.filter(F.col("_chunk") == -1).drop("_chunk")
    cold = cold.withColumn(out, F.lead(seq).over(Window.partitionBy(key).orderBy(order)))

    ranged = tagged.filter(F.col("_chunk") >= 0)
    within = ranged.withColumn("_lead", F.lead(seq).over(Window.partitionBy(key, "_chunk").orderBy(order)))
    firsts = ranged.groupBy(key, "_chunk").agg(F.min(seq).alias("_first"))
    following = firsts.withColumn(
        "_next_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_chunk"))
    ).select(key, "_chunk", "_next_first")
    hot_rows = within.join(F.broadcast(following), [key, "_chunk"], "left")
    hot_rows = hot_rows.withColumn(out, F.coalesce("_lead", "_next_first")).drop("_lead", "_next_first", "_chunk")
    return cold.unionByName(hot_rows)


def _chunked(df: DataFrame, key: str, seq: str, hot: Sequence[tuple[object, int]]) -> DataFrame:
    """Tag rows of hot keys with ``_chunk`` (their sequence range); other keys get -1."""
    spark = df.sparkSession
    key_type = df.schema[key].dataType.simpleString()
    seq_type = df.schema[seq].dataType.simpleString()
    splits = {k: max(2, min(int(n), MAX_SPLITS)) for k, n in hot}
    hot_df = F.broadcast(spark.createDataFrame(list(splits.items()), f"{key} {key_type}, _splits int"))
    value = _numeric(F.col(seq), seq_type)
    width = max(splits.values())
    fractions = F.array(*[F.lit(i / width) for i in range(1, width)])
    sketches = (
        df.join(hot_df, key, "left_semi")
        .filter(F.col(seq).isNotNull())
        .groupBy(key)
        .agg(F.percentile_approx(value, fractions, 10_000).alias("_bounds"))
        .collect()
    )
    bounds = spark.createDataFrame(
        [(r[key], sorted({float(b) for b in r["_bounds"]})) for r in sketches], f"{key} {key_type}, _bounds array<double>"
    )
    tagged = df.join(F.broadcast(bounds), key, "left")
    chunk = F.coalesce(F.size(F.filter("_bounds", lambda b: b <= value)), F.lit(0))
    return tagged.withColumn("_chunk", F.when(F.col("_bounds").isNull(), F.lit(-1)).otherwise(chunk)).drop("_bounds")


def previous_in_key(
    df: DataFrame, key: str, seq: str, columns: Sequence[str], hot: Sequence[tuple[object, int]] | None = None
) -> DataFrame:
    """Add ``_has_prev`` and ``_prev_{c}``: the previous row of the key by ``seq`` (NULL first).

    Rows are distinct per ``(key, seq)``. Hot keys are cut into sequence ranges
    as in ``next_in_key``; the first row of a range takes the last row of the
    key's previous non-empty range from a table with one row per range.
    """
    order = F.col(seq).asc_nulls_first()

    def within(frame: DataFrame, part: list[str]) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(order)
        out = frame.withColumn("_first", F.row_number().over(w) == 1)
        for c in columns:
            out = out.withColumn(f"_prev_{c}", F.lag(c).over(w))
        return out

    if not hot:
        out = within(df, [key])
        return out.withColumn("_has_prev", ~F.col("_first")).drop("_first")
    tagged = _chunked(df, key, seq, hot)
    cold = within(tagged.filter(F.col("_chunk") == -1), [key]).withColumn("_has_prev", ~F.col("_first"))
    ranged = tagged.filter(F.col("_chunk") >= 0)
    lasts = ranged.groupBy(key, "_chunk").agg(F.max(F.struct(F.col(seq).isNotNull(), seq, *columns)).alias("_last"))
    carried = lasts.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk"))).select(
        key, "_chunk", "_carry"
    )
    hot_rows = within(ranged, [key, "_chunk"]).join(F.broadcast(carried), [key, "_chunk"], "left")
    for c in columns:
        hot_rows = hot_rows.withColumn(
            f"_prev_{c}", F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_prev_{c}"))
        )
    hot_rows = hot_rows.withColumn("_has_prev", ~F.col("_first") | F.col("_carry").isNotNull()).drop("_carry")
    return cold.drop("_first", "_chunk").unionByName(hot_rows.drop("_first", "_chunk"))


def running_sum_in_key(
    df: DataFrame,
    key: str,
    order: str,
    tie: str,
    value: str,
    out: str,
    hot: Sequence[tuple[object, int]] | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` over the key's rows ordered by (``order``, ``tie``).

    ``order`` must be numeric and non-NULL. Hot keys are cut into ranges of
    ``order`` (equal values stay together); a row's sum is its running sum
    within the range plus the totals of the key's earlier ranges, which come
    from a table with one row per range.
    """
    frame = (Window.unboundedPreceding, Window.currentRow)
    if not hot:
        w = Window.partitionBy(key).orderBy(order, tie).rowsBetween(*frame)
        return df.withColumn(out, F.sum(value).over(w))
    tagged = _chunked(df, key, order, hot)
    cold = tagged.filter(F.col("_chunk") == -1)
    cold = cold.withColumn(out, F.sum(value).over(Window.partitionBy(key).orderBy(order, tie).rowsBetween(*frame)))
    ranged = tagged.filter(F.col("_chunk") >= 0)
    totals = ranged.groupBy(key, "_chunk").agg(F.sum(value).alias("_total"))
    before = totals.withColumn(
        "_before",
        F.coalesce(
            F.sum("_total").over(Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(key, "_chunk", "_before")
    inner = Window.partitionBy(key, "_chunk").orderBy(order, tie).rowsBetween(*frame)
    hot_rows = ranged.withColumn("_inner", F.sum(value).over(inner)).join(F.broadcast(before), [key, "_chunk"], "left")
    hot_rows = hot_rows.withColumn(out, F.col("_inner") + F.col("_before")).drop("_inner", "_before")
    return cold.drop("_chunk").unionByName(hot_rows.drop("_chunk"))
