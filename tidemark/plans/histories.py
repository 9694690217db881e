"""Reports over the version histories: region moves, price changes, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators.changes import END, START, as_of, history_of
from tidemark.operators.joins import hot_keys
from tidemark.operators.sequence import previous_in_key


def _previous(history: DataFrame, key: str, col: str, split_hot_keys: bool = True) -> DataFrame:
    """Each version with its key's previous version's ``col`` (``_prev``) and ``_has_prev``."""
    hot = hot_keys(history, key) if split_hot_keys else None
    v = previous_in_key(history, key, START, [col], hot)
    return v.withColumnRenamed(f"_prev_{col}", "_prev")


def customer_region_moves(history: DataFrame) -> DataFrame:
    """Customers moving region per month of the moving version's start (UTC)."""
    v = _previous(history, "customer_id", "region")
    moves = v.filter(F.col("_has_prev") & ~F.col("region").eqNullSafe(F.col("_prev")) & F.col(START).isNotNull())
    day = utc_date(START)
    return moves.groupBy(
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.col("_prev").alias("from_region"),
        F.col("region").alias("to_region"),
    ).agg(F.count(F.lit(1)).alias("moves"))


def price_change_log(history: DataFrame) -> DataFrame:
    """Each product version whose price differs from the version before it."""
    v = _previous(history, "product_id", "list_price")
    changes = v.filter(F.col("_has_prev") & ~F.col("list_price").eqNullSafe(F.col("_prev")))
    pct = F.lit(100.0) * (F.col("list_price") - F.col("_prev")).cast("double") / F.col("_prev").cast("double")
    return changes.select(
        "product_id",
        F.col(START).alias("changed_at"),
        F.col("_prev").alias("old_price"),
        F.col("list_price").alias("new_price"),
        pct.alias("change_pct"),
    )


def customers_as_of(history: DataFrame, at) -> DataFrame:
    return as_of(history, at).select("customer_id", "name", "email", "region", START, END)


def products_as_of(history: DataFrame, at) -> DataFrame:
    return as_of(history, at).select("product_id", "product_name", "category", "list_price", START, END)


def customer_version_history(history: DataFrame, customer_id: str, split_hot_keys: bool = True) -> DataFrame:
    one = history.filter(F.col("customer_id") == F.lit(customer_id))
    hot = hot_keys(one, "customer_id") if split_hot_keys else None
    versions = history_of(history, "customer_id", customer_id, hot)
    return versions.select(
        F.col("version_no").cast("int"), "customer_id", "name", "email", "region", START, END
    )


def snapshot_to_changes(snapshot: DataFrame, at) -> DataFrame:
    """A current-state snapshot as its first change feed: one APPEND per row at ``at``."""
    at_col = F.lit(at).cast("timestamp")
    return snapshot.select(
        "customer_id",
        "name",
        "email",
        "region",
        F.lit("APPEND").alias("operation"),
        at_col.alias("change_time"),
    )
