"""Joins that stay balanced when one key holds a large share of the rows.

Order items are heavily skewed by customer and product (one account can
hold a large fraction of all rows). A plain shuffle join sends every row of
such a key to one task. ``lookup_join`` splits hot keys instead:

1. ``hot_keys`` counts rows per key (one column scanned, partial aggregation)
   and keeps the keys above ``rows_per_task`` rows, each with the number of
   splits it needs. There can be no more of them than the table has times that
   many rows, so the list is small and the only thing broadcast.
2. Rows of a hot key on the big side get a salt in ``[0, splits)`` from a hash
   of the row; the matching rows of the other side are replicated once per
   salt. The join runs on ``(key, salt)``, so a hot key's rows spread over
   ``splits`` tasks and no row is dropped or duplicated.

Rows of the big side without a key match nothing, yet a left join keeps them;
they are always spread by the hash of the row.

Without hot keys the plan is an ordinary equi-join, which adaptive execution
turns into a broadcast join when the looked-up side is measured small, and a
sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_TASK_CONF = "tidemark.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def hot_keys(df: DataFrame, key: str, per_task: int | None = None) -> list[tuple[object, int]]:
    """Keys with more than ``per_task`` rows, as ``(key, splits)``, largest first.

    NULL keys never match in an equi-join and are skipped.
    """
    per_task = per_task or rows_per_task(df.sparkSession)
    counts = (
        df.select(key)
        .filter(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .filter(F.col("count") > per_task)
        .orderBy(F.desc("count"))
        .collect()
    )
    return [(row[key], -(-row["count"] // per_task)) for row in counts]


def hot_keys_by_column(df: DataFrame, columns: Sequence[str], per_task: int | None = None) -> dict[str, list[tuple[object, int]]]:
    """``hot_keys`` for several string columns in one pass over ``df``."""
    per_task = per_task or rows_per_task(df.sparkSession)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("string").alias("_key")) for c in columns]))
    counts = (
        df.select(pairs.alias("_p"))
        .select("_p._col", "_p._key")
        .filter(F.col("_key").isNotNull())
        .groupBy("_col", "_key")
        .count()
        .filter(F.col("count") > per_task)
        .orderBy(F.desc("count"))
        .collect()
    )
    found: dict[str, list[tuple[object, int]]] = {c: [] for c in columns}
    for row in counts:
        found[row["_col"]].append((row["_key"], -(-row["count"] // per_task)))
    return found


def _with_splits(df: DataFrame, on: str, hot: Sequence[tuple[object, int]] | None) -> DataFrame:
    """Add ``_splits``: into how many parts the row's key is split."""
    if not hot:
        return df.withColumn("_splits", F.lit(1).cast("long"))
    splits = df.sparkSession.createDataFrame([(k, int(n)) for k, n in hot], f"_hk {df.schema[on].dataType.simpleString()}, _n bigint")
    joined = df.join(F.broadcast(splits), df[on] == splits["_hk"], "left")
    return joined.withColumn("_splits", F.coalesce("_n", F.lit(1))).drop("_hk", "_n")


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    on: str,
    at: str,
    start: str,
    end: str,
    hot: Sequence[tuple[object, int]] | None = None,
    salt_from: Sequence[str] | None = None,
) -> DataFrame:
    """Add to each row the columns of the version of its key in force at its time ``at``.

    Rows and versions are merged in time order, and each row takes the last
    version before it, so the work grows with their sum however often a key
    changes. A key's versions do not overlap; a NULL ``start`` is the earliest
    time, a NULL ``end`` leaves a version open. Every row stays; one without a
    key or time, or at a time without a version, gets NULLs.

    Rows do not depend on each other, so a hot key's rows are spread over
    several tasks (``hot`` as in ``lookup_join``), each with all of its versions.
    """
    added = [c for c in versions.columns if c not in (on, start, end)]
    row_hash = F.xxhash64(*(salt_from or rows.columns))
    unmatched = F.col(on).isNull() | F.col(at).isNull()
    left = _with_splits(rows, on, hot).select(
        F.when(unmatched, row_hash).otherwise(F.pmod(row_hash, F.col("_splits"))).alias("_salt"),
        F.when(~unmatched, F.col(on)).alias("_key"),
        F.col(at).alias("_time"),
        F.lit(1).alias("_kind"),  # after versions that start at the same instant
        F.struct(*rows.columns).alias("_row"),
        F.lit(None).cast(versions.select(F.struct(start, end, *added).alias("v")).schema["v"].dataType).alias("_version"),
    )
    right = _with_splits(versions.filter(F.col(on).isNotNull()), on, hot).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_splits") - 1)).alias("_salt"),
        F.col(on).alias("_key"),
        F.col(start).alias("_time"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(left.schema["_row"].dataType).alias("_row"),
        F.struct(start, end, *added).alias("_version"),
    )
    order = Window.partitionBy("_key", "_salt").orderBy(F.col("_time").asc_nulls_first(), "_kind")
    last = F.last("_version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = left.unionByName(right).withColumn("_last", last).filter("_kind = 1")
    valid = F.col("_key").isNotNull() & (F.col(f"_last.{end}").isNull() | (F.col("_time") < F.col(f"_last.{end}")))
    return merged.select("_row.*", *(F.when(valid, F.col(f"_last.{c}")).alias(c) for c in added))


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "left",
    hot: Sequence[tuple[object, int]] | None = None,
    salt_from: Sequence[str] | None = None,
) -> DataFrame:
    """Equi-join ``left`` (big, possibly skewed) to ``right`` on column ``on``.

    ``hot`` lists ``(key, splits)`` pairs, normally from ``hot_keys``; without
    it no key is split. ``salt_from`` names the left columns hashed into the
    salt (all left columns by default); one column of many values is cheapest.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports left and inner joins")
    row_hash = F.xxhash64(*(salt_from or left.columns))
    if hot:
        salt = F.when(F.col(on).isNull(), row_hash).otherwise(F.pmod(row_hash, F.col("_splits")))
        left_side = _with_splits(left, on, hot).withColumn("_salt", salt)
        right_side = _with_splits(right, on, hot).withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_splits") - 1)))
    else:
        left_side = left.withColumn("_salt", F.when(F.col(on).isNull(), row_hash).otherwise(0))
        # Always 0, but not a literal: the optimizer would take that out of the join's keys.
        right_side = right.withColumn("_salt", F.pmod(F.xxhash64(on), F.lit(1)))
    l, r = left_side.alias("l"), right_side.alias("r")
    joined = l.join(r, (F.col(f"l.{on}") == F.col(f"r.{on}")) & (F.col("l._salt") == F.col("r._salt")), how)
    return joined.select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in right.columns if c != on])
