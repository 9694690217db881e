"""Order items through time: their status history and what follows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import END, START, as_of, scd2
from tidemark.operators.medians import with_medians
from tidemark.plans import orders
from tidemark.session import shared_dir

MICROS_PER_HOUR = 3_600_000_000


def item_status_history(valid_events: DataFrame) -> DataFrame:
    """One version per item and event time, each in force until the item's next one.

    Events at the same time are settled as for current items, so the open
    versions are the current items. A repeated status still makes a version.
    """
    events = valid_events.select(*orders.ITEM_COLUMNS).distinct()
    history = scd2(events, ["order_item_id"], "event_time", orders.ITEM_TIE_BREAK)
    return history.select(*orders.ITEM_COLUMNS, START, END)


def orders_as_of(history: DataFrame, at) -> DataFrame:
    """The order rollup over the item versions in force at one instant.

    Events count by their own time, whenever they landed. Orders whose items
    all start later are absent.
    """
    return orders.silver_orders(as_of(history, at).drop(START, END))


def _stays(history: DataFrame) -> DataFrame:
    """As ``item_stays``, with the start of the item's last version as ``last``."""
    item = Window.partitionBy("order_item_id")
    in_time = item.orderBy(START)
    versions = history.filter(F.col(START).isNotNull()).select("order_item_id", "item_status", START)
    before = F.lag("item_status").over(in_time)
    versions = versions.select("*", before.alias("_before"), F.max(START).over(item).alias("last"))
    starts = versions.filter(~F.col("item_status").eqNullSafe(F.col("_before")))
    return starts.select(
        "order_item_id",
        "item_status",
        F.lead("item_status").over(in_time).alias("next_status"),
        F.col(START).alias("since"),
        F.lead(START).over(in_time).alias("until"),
        "last",
    )


def item_stays(history: DataFrame) -> DataFrame:
    """Unbroken stays in one status: ``order_item_id, item_status, next_status, since, until``.

    Consecutive versions with the same status are one stay. The last stay of
    an item is open: its ``next_status`` and ``until`` are NULL. Versions
    without a start time are left out.
    """
    return _stays(history).drop("last")


def item_status_dwell_times(history: DataFrame) -> DataFrame:
    """How long items stay in each status before the next one, and how long open stays have lasted.

    Open stays (``next_status`` NULL) are measured up to the latest start of
    any version. Medians are exact.
    """
    shared_dir(history.sparkSession)  # sets the checkpoint folder where none is set
    by = ["item_status", "next_status"]
    since, until = F.unix_micros("since"), F.unix_micros("until")
    # The history is costly to fold and all figures need it, so its stays are counted once and written.
    counted = _stays(history).groupBy(*by, (until - since).alias("closed"), F.when(until.isNull(), since).alias("since"))
    counted = counted.agg(F.count(F.lit(1)).alias("n"), F.max(F.unix_micros("last")).alias("last")).checkpoint()
    latest = counted.agg(F.max("last")).scalar()
    lengths = counted.select(*by, F.coalesce("closed", latest - F.col("since")).alias("length"), "n")
    groups = lengths.groupBy(*by).agg(F.sum("n").alias("stays"), F.max("length").alias("longest"))
    return with_medians(groups, lengths, by, "length", "median", times="n").select(
        *by,
        "stays",
        (F.col("median") / MICROS_PER_HOUR).alias("median_hours"),
        (F.col("longest") / MICROS_PER_HOUR).alias("max_hours"),
    )
