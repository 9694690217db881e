"""Silver order state: current items (SCD1) and the order rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.changes import scd1

ITEM_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "order_date",
    "item_status",
    "event_time",
)
# Tie order for equal event times: status first, then the other payload fields.
ITEM_TIE_BREAK = ("item_status", "quantity", "customer_id", "product_id", "order_id", "order_date")
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "item_count",
    "delivered_item_count",
    "updated_at",
    "order_status",
)


def silver_order_items(valid_events: DataFrame) -> DataFrame:
    """One row per order item: its latest event by ``event_time`` (NULL lowest).

    No transition check: a later time wins whatever its status, and a late
    event with an earlier time never replaces a later one.
    """
    return scd1(valid_events, ["order_item_id"], "event_time", ITEM_TIE_BREAK, ITEM_COLUMNS)


def order_status(delivered: F.Column, returned: F.Column, items: F.Column) -> F.Column:
    """All delivered: Completed; else any returned: Partially Returned; else In Progress."""
    return (
        F.when(delivered == items, F.lit("Completed"))
        .when(returned > 0, F.lit("Partially Returned"))
        .otherwise(F.lit("In Progress"))
    )


def silver_orders(items: DataFrame) -> DataFrame:
    """One row per ``(order_id, customer_id)``, NULL a value of its own.

    An order whose items name two customers gives two rows, as the rollup key
    includes the customer.
    """
    rolled = items.groupBy("order_id", "customer_id").agg(
        F.min("order_date").alias("order_date"),
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(F.col("item_status") == "Delivered").alias("delivered_item_count"),
        F.max("event_time").alias("updated_at"),
        F.count_if(F.col("item_status") == "Returned").alias("_returned"),
    )
    status = order_status(F.col("delivered_item_count"), F.col("_returned"), F.col("item_count"))
    return rolled.withColumn("order_status", status).select(*ORDER_COLUMNS)


def with_order_status(items: DataFrame) -> DataFrame:
    """Each item once per rollup row of its order, with that row's ``order_status``.

    Equal to joining the items to ``silver_orders`` on ``order_id``: an order
    whose items name two customers has two rollup rows, so its items appear
    twice; an item without ``order_id`` matches nothing and keeps one row with
    a NULL status. Computed with windows over one partitioning by order (an
    order has few items), so the items are folded once and no join back to the
    rollup is needed. Items without ``order_id`` may be many; each is dealt out
    by its own id.
    """
    alone = F.when(F.col("order_id").isNull(), F.col("order_item_id"))
    by_order = items.withColumn("_alone", alone).repartition("order_id", "_alone")
    group = Window.partitionBy("order_id", "_alone", "customer_id")
    status = order_status(
        F.count_if(F.col("item_status") == "Delivered").over(group),
        F.count_if(F.col("item_status") == "Returned").over(group),
        F.count(F.lit(1)).over(group),
    )
    per_order = F.collect_set(F.struct(F.col("customer_id").alias("c"), status.alias("s"))).over(
        Window.partitionBy("order_id", "_alone")
    )
    tagged = by_order.withColumn("_rollups", F.when(F.col("order_id").isNotNull(), per_order))
    return tagged.withColumn("order_status", F.explode_outer("_rollups.s")).drop("_rollups", "_alone")
