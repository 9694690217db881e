"""Dimension history (SCD2), the published dimensions and the date spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import date_key, month_name, surrogate_key
from tidemark.operators.changes import END, START, current, scd2

CUSTOMER_HISTORY_COLUMNS = ("customer_id", "name", "email", "region", "change_time", START, END)
PRODUCT_HISTORY_COLUMNS = ("product_id", "product_name", "category", "list_price", "change_time", START, END)
# Tie order for equal change times (a delete wins before these are compared).
CUSTOMER_TIE_BREAK = ("operation", "name", "email", "region")
PRODUCT_TIE_BREAK = ("operation", "product_name", "category", "list_price")
CUSTOMER_DELETE = "operation = 'DELETE'"

DATE_SPINE_START = "2020-01-01"
DATE_SPINE_DAYS = 3653


def customer_history(valid_changes: DataFrame, keep_deletes: bool = False, hot=None) -> DataFrame:
    """Customer versions; a DELETE closes the open version and adds none.

    ``keep_deletes`` keeps the delete rows and the ``operation`` column, flagged
    by ``_is_delete``: the form stored for incremental merges, from which
    ``visible_history`` gives the published history.
    """
    hist = scd2(
        valid_changes,
        ["customer_id"],
        "change_time",
        CUSTOMER_TIE_BREAK,
        delete_when=CUSTOMER_DELETE,
        exclude=[] if keep_deletes else ["operation"],
        keep_deletes=keep_deletes,
        hot=hot,
    )
    extra = ["operation", "_is_delete"] if keep_deletes else []
    return hist.select(*CUSTOMER_HISTORY_COLUMNS, *extra)


def product_history(valid_changes: DataFrame, keep_operation: bool = False, hot=None) -> DataFrame:
    """Product versions; APPEND and UPDATE alike open a version."""
    hist = scd2(
        valid_changes,
        ["product_id"],
        "change_time",
        PRODUCT_TIE_BREAK,
        exclude=[] if keep_operation else ["operation"],
        hot=hot,
    )
    return hist.select(*PRODUCT_HISTORY_COLUMNS, *(["operation"] if keep_operation else []))


def visible_history(stored: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The published history from its stored form (delete rows hidden, feed metadata dropped)."""
    if "_is_delete" in stored.columns:
        stored = stored.filter(~F.col("_is_delete"))
    return stored.select(*columns)


def dim_customer(history: DataFrame) -> DataFrame:
    """Current customers with a surrogate key stable across runs and versions."""
    return current(history).select(
        surrogate_key("customer_id").alias("customer_key"), "customer_id", "name", "email", "region"
    )


def dim_product(history: DataFrame) -> DataFrame:
    """Current products with their surrogate key and current list price."""
    return current(history).select(
        surrogate_key("product_id").alias("product_key"), "product_id", "product_name", "category", "list_price"
    )


def dim_date(spark: SparkSession, start: str = DATE_SPINE_START, days: int = DATE_SPINE_DAYS) -> DataFrame:
    """Calendar spine of ``days`` days from ``start`` (the default ends 2029-12-31)."""
    d = F.date_add(F.lit(dt.date.fromisoformat(start)), F.col("id").cast("int"))
    return (
        spark.range(days)
        .select(d.alias("calendar_date"))
        .select(
            "calendar_date",
            date_key("calendar_date").alias("date_key"),
            F.year("calendar_date").alias("year"),
            F.quarter("calendar_date").alias("quarter"),
            F.month("calendar_date").alias("month"),
            month_name("calendar_date").alias("month_name"),
            F.date_format("calendar_date", "EEEE").alias("day_of_week"),
            F.dayofweek("calendar_date").isin(1, 7).alias("is_weekend"),
        )
    )
