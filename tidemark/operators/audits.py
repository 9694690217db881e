"""Generic audits over change logs and version histories.

None of these emits pairs of rows: overlaps are counted with a sweep over
interval boundaries, lateness with a running maximum over landing instants,
and duplicates with two grouped counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import END, START
from tidemark.operators.sequence import running_sum_in_key


def overlapping_pairs(history: DataFrame, key: str, hot=None) -> DataFrame:
    """Per key, the number of version pairs whose ``[start, end)`` intervals overlap.

    Sweep: each interval contributes +1 at its start and -1 at its end (NULL
    bounds are -inf/+inf; ends sort before starts at the same instant since
    intervals are half-open). A starting interval overlaps every interval
    active when it starts, so the pairs are the sum, over starts, of the
    running count minus one. Empty intervals overlap nothing and are skipped.
    """
    lo, hi = F.lit(-(2**62)), F.lit(2**62)
    v = history.select(
        key,
        F.coalesce(F.unix_micros(START), lo).alias("_s"),
        F.coalesce(F.unix_micros(END), hi).alias("_e"),
    ).filter(F.col("_s") < F.col("_e"))
    edges = v.select(key, F.col("_s").alias("_t"), F.lit(1).alias("_d")).unionByName(
        v.select(key, F.col("_e").alias("_t"), F.lit(-1).alias("_d"))
    )
    active = running_sum_in_key(edges, key, "_t", "_d", "_d", "_active", hot)
    starts = active.filter(F.col("_d") == 1)
    return starts.groupBy(key).agg(F.sum(F.col("_active") - 1).alias("overlapping_pairs"))


def late_events(events: DataFrame, key: str, sequence: str, landed: str = "landed_at") -> DataFrame:
    """Flag events (``_late``) whose key already had a greater sequence landed strictly earlier.

    Per key and landing instant the greatest sequence is taken first; the
    running maximum over earlier instants is then a window over distinct
    landing instants, which are on a fixed landing grid, so a key's window
    grows with the time span and not with its number of events.
    """
    per_instant = events.groupBy(key, landed).agg(F.max(sequence).alias("_max_seq"))
    w = Window.partitionBy(key).orderBy(landed).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_instant.withColumn("_prior_max", F.max("_max_seq").over(w)).select(key, landed, "_prior_max")
    flagged = events.join(prior, [key, landed], "left")
    late = F.col(sequence).isNotNull() & F.coalesce(F.col("_prior_max") > F.col(sequence), F.lit(False))
    return flagged.withColumn("_late", late).drop("_prior_max")


def duplicate_counts(rows: DataFrame, payload: Sequence[str], file_col: str = "source_file") -> DataFrame:
    """One row: rows, distinct payloads, repeated and re-landed payloads, same-file copies.

    NULLs compare equal (grouping semantics); text is compared exactly.
    """
    per_file = rows.groupBy(*payload, file_col).agg(F.count(F.lit(1)).alias("_n"))
    per_payload = per_file.groupBy(*payload).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_files"))
    return per_payload.agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.count_if(F.col("_rows") > 1).alias("repeated_payloads"),
        F.count_if(F.col("_files") > 1).alias("relanded_payloads"),
        F.sum("_files").cast("long").alias("_pairs"),
    ).select(
        F.coalesce("rows", F.lit(0)).alias("rows"),
        "distinct_payloads",
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_payloads")).alias("surplus_rows"),
        "repeated_payloads",
        "relanded_payloads",
        (F.coalesce("rows", F.lit(0)) - F.coalesce("_pairs", F.lit(0))).alias("same_file_copies"),
    )


def lag_band(lag_micros: Column) -> Column:
    """Landing-lag band of a lag in microseconds (lower bounds inclusive)."""
    hour = 3_600_000_000
    return (
        F.when(lag_micros.isNull(), F.lit("no time"))
        .when(lag_micros < 0, F.lit("negative"))
        .when(lag_micros < hour, F.lit("under 1h"))
        .when(lag_micros < 24 * hour, F.lit("1h to 1d"))
        .when(lag_micros < 7 * 24 * hour, F.lit("1d to 7d"))
        .otherwise(F.lit("7d or more"))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count (a documented key broken)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def orphans(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose ``on`` value the parent lacks (NULLs included), as a left anti join."""
    return child.join(parent.select(on).distinct(), on, "left_anti")
