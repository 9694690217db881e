"""Change application: current state (SCD1) and full history (SCD2).

Both operators are pure ``DataFrame -> DataFrame`` functions over a change
log, so a batch rebuild, a keyed merge and a streaming micro-batch all run
the same code on different inputs.

Ordering follows the sequence column, never arrival order, so late events
take their place in time. Ties on the sequence are broken by comparing a
struct of tie-break columns; Spark orders structs field by field with NULL
lowest and strings by code point, which is exactly the tie rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.sequence import next_in_key, running_sum_in_key

START, END = "__START_AT", "__END_AT"


def scd1(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tie_break: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the whole row with the greatest ``(sequence_by, *tie_break)``.

    A NULL sequence ranks below every value. Written as ``max(struct(...))``
    grouped by key rather than a ``row_number`` window: the aggregate is
    partially computed before the shuffle, so a hot key collapses map-side
    instead of landing in one task, and the result does not depend on the
    order in which rows arrive.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    order = [sequence_by] + [c for c in tie_break if c != sequence_by]
    order += [c for c in rest if c not in order]
    winners = df.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_w"))
    return winners.select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*columns)


def scd2(
    df: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    tie_break: Sequence[str],
    delete_when: str | Column | None = None,
    exclude: Sequence[str] = (),
    keep_deletes: bool = False,
    hot: Sequence[tuple[object, int]] | None = None,
) -> DataFrame:
    """Version history: one row per surviving upsert with ``[__START_AT, __END_AT)``.

    * Of events sharing key and sequence value (NULLs equal) one survives: a
      delete first, then the greatest ``tie_break`` struct; exact repeats are one.
    * ``__START_AT`` is the event's sequence (NULL: since always) and
      ``__END_AT`` the sequence of the key's next surviving event of any kind,
      so a delete closes the open version and a later upsert reopens the key.
    * Delete rows are dropped from the result (``keep_deletes`` keeps them,
      flagged by ``_is_delete``, for stores that must remember them).

    The input is hash-partitioned by key once; the tie-removal aggregate and
    the ``lead`` window both reuse that partitioning, so it is one shuffle.
    Keys listed in ``hot`` (see ``joins.hot_keys``) would make that one task
    too large: then ties are removed by a shuffle on (key, sequence) and the
    next sequence is found range by range (``sequence.next_in_key``).
    """
    keys = list(keys)
    is_delete = F.lit(False)
    if delete_when is not None:
        cond = F.expr(delete_when) if isinstance(delete_when, str) else delete_when
        is_delete = F.coalesce(cond, F.lit(False))
    payload = [c for c in tie_break if c not in keys and c != sequence_by]
    split = bool(hot) and len(keys) == 1
    source = df if split else df.repartition(*keys)
    survivors = (
        source.groupBy(*keys, sequence_by)
        .agg(F.max(F.struct(is_delete.alias("_is_delete"), *payload)).alias("_w"))
        .select(*keys, sequence_by, "_w.*")
    )
    if split:
        history = next_in_key(survivors, keys[0], sequence_by, END, hot).withColumn(START, F.col(sequence_by))
    else:
        w = Window.partitionBy(*keys).orderBy(F.col(sequence_by).asc_nulls_first())
        history = survivors.withColumn(START, F.col(sequence_by)).withColumn(END, F.lead(sequence_by).over(w))
    if not keep_deletes:
        history = history.filter(~F.col("_is_delete")).drop("_is_delete")
    return history.drop(*[c for c in exclude if c in history.columns])


def current(history: DataFrame) -> DataFrame:
    """Open versions only; keys whose last event is a delete vanish."""
    return history.filter(F.col(END).isNull())


def in_force(start: Column, end: Column, at: Column) -> Column:
    """``start <= at < end`` with NULL bounds open on their side."""
    return (start.isNull() | (start <= at)) & (end.isNull() | (at < end))


def as_of(history: DataFrame, at) -> DataFrame:
    """The versions in force at one instant: the dimension as it stood then."""
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return history.filter(in_force(F.col(START), F.col(END), at_col))


def history_of(history: DataFrame, key: str, value: str, hot: Sequence[tuple[object, int]] | None = None) -> DataFrame:
    """All versions of one key in time order, numbered from 1 (a NULL start first).

    The numbering is a running count over the start time; a key listed in
    ``hot`` is numbered range by range, so its versions are not sorted in one task.
    """
    versions = history.filter(F.col(key) == F.lit(value)).withColumns(
        {"_start": F.coalesce(F.unix_micros(START), F.lit(-(2**62))), "_one": F.lit(1)}
    )
    numbered = running_sum_in_key(versions, key, "_start", "_start", "_one", "version_no", hot)
    return numbered.drop("_start", "_one")
