"""Fulfilment views over current items and orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators.joins import lookup_join


def item_status_funnel(items: DataFrame) -> DataFrame:
    """Current items, units and orders per item status."""
    return items.groupBy("item_status").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )


def order_status_summary(orders: DataFrame) -> DataFrame:
    """Orders (rollup rows), items and delivered items per derived order status."""
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("item_count").cast("long").alias("items"),
        F.sum("delivered_item_count").cast("long").alias("delivered_items"),
    )


def daily_order_intake(items: DataFrame) -> DataFrame:
    """Orders, items, units and customers per UTC day the orders were placed."""
    rows = items.filter(F.col("order_date").isNotNull()).withColumn("order_day", utc_date("order_date"))
    return rows.groupBy("order_day").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("customer_id").alias("customers"),
    )


def monthly_returns_by_product(items: DataFrame) -> DataFrame:
    """Delivered and returned units and the return rate per product and order month."""
    rows = items.filter(F.col("item_status").isin("Delivered", "Returned") & F.col("order_date").isNotNull())
    day = utc_date("order_date")
    per = rows.groupBy(F.year(day).alias("year"), F.month(day).alias("month"), "product_id").agg(
        F.sum(F.when(F.col("item_status") == "Delivered", F.col("quantity")).otherwise(0))
        .cast("long")
        .alias("delivered_units"),
        F.sum(F.when(F.col("item_status") == "Returned", F.col("quantity")).otherwise(0))
        .cast("long")
        .alias("returned_units"),
    )
    total = F.col("delivered_units") + F.col("returned_units")
    return per.withColumn("return_rate", (F.col("returned_units") / total).cast("double"))


AGE_BANDS = (("0-2", 0, 2), ("3-7", 3, 7), ("8-30", 8, 30), ("31+", 31, None))


def open_order_aging(orders: DataFrame, as_of: dt.datetime) -> DataFrame:
    """In-progress orders placed by ``as_of``, by age band in whole days."""
    at = F.lit(as_of).cast("timestamp")
    open_orders = orders.filter((F.col("order_status") == "In Progress") & (F.col("order_date") <= at))
    age = F.floor((F.unix_micros(at) - F.unix_micros("order_date")) / F.lit(86_400_000_000))
    band = None
    for name, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else (age >= lo) & (age <= hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return (
        open_orders.withColumn("age_band", band)
        .groupBy("age_band")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("item_count").cast("long").alias("items"),
            F.min("order_date").alias("oldest_order_date"),
        )
    )


def orphaned_open_orders(orders: DataFrame, customers: DataFrame, hot=None) -> DataFrame:
    """In-progress orders whose customer is NULL or not a current customer."""
    open_orders = orders.filter(F.col("order_status") == "In Progress")
    looked_up = lookup_join(open_orders, customers.select("customer_id", "customer_key"), "customer_id", "left", hot)
    return looked_up.filter(F.col("customer_key").isNull()).select(
        "order_id", "customer_id", "order_date", "item_count", "delivered_item_count"
    )


def orders_with_many_customers(items: DataFrame) -> DataFrame:
    """Orders whose current items name more than one distinct non-NULL customer."""
    per_order = items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
        F.count(F.lit(1)).alias("items"),
    )
    return per_order.filter(F.col("customers") > 1)


def fulfillment_latency(valid_events: DataFrame, items: DataFrame) -> DataFrame:
    """Hours from an item's first Placed event to its first Delivered event."""
    timed = valid_events.filter(F.col("event_time").isNotNull())
    per_item = timed.groupBy("order_item_id").agg(
        F.min(F.when(F.col("item_status") == "Placed", F.col("event_time"))).alias("placed_at"),
        F.min(F.when(F.col("item_status") == "Delivered", F.col("event_time"))).alias("delivered_at"),
    )
    both = per_item.filter(F.col("placed_at").isNotNull() & F.col("delivered_at").isNotNull())
    hours = (F.unix_micros("delivered_at") - F.unix_micros("placed_at")) / F.lit(3_600_000_000.0)
    joined = both.join(items.select("order_item_id", "product_id"), "order_item_id", "left")
    return joined.select("order_item_id", "product_id", "placed_at", "delivered_at", hours.alias("hours"))
