"""Validated views of the three feeds and their quality rules.

Rules run before change application, so an invalid newer event leaves the
older valid state standing. Drop rules look at the values as landed (the
product price after its conversion to decimal); the warn rules look at the
parsed sequence timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import parse_iso_timestamp, to_price
from tidemark.operators.quality import DROP, FAIL, WARN, Rule, expect_or_drop, rule_counts

ITEM_STATUSES = ("Placed", "Packed", "Shipped", "Delivered", "Returned")
ORDER_STATUSES = ("Completed", "Partially Returned", "In Progress")

ORDER_EVENT_RULES = (
    Rule("valid_order_item_id", "order_item_id IS NOT NULL", DROP),
    Rule("valid_product_id", "product_id IS NOT NULL", DROP),
    Rule("valid_quantity", "quantity > 0", DROP),
    Rule("valid_item_status", "item_status IN ('Placed', 'Packed', 'Shipped', 'Delivered', 'Returned')", DROP),
    Rule("has_event_time", "event_time IS NOT NULL", WARN),
)
CUSTOMER_CHANGE_RULES = (
    Rule("valid_customer_id", "customer_id IS NOT NULL", DROP),
    Rule("valid_operation", "operation IN ('APPEND', 'UPDATE', 'DELETE')", DROP),
    Rule("has_change_time", "change_time IS NOT NULL", WARN),
)
PRODUCT_CHANGE_RULES = (
    Rule("valid_product_id", "product_id IS NOT NULL", DROP),
    Rule("valid_list_price", "list_price > 0", DROP),
    Rule("valid_operation", "operation IN ('APPEND', 'UPDATE')", DROP),
)
ORDER_RULES = (
    Rule("rollup_consistency", "delivered_item_count <= item_count", FAIL),
    Rule("known_order_status", "order_status IN ('Completed', 'Partially Returned', 'In Progress')", WARN),
)
MONTHLY_SALES_RULES = (Rule("non_negative_units", "total_units_sold >= 0", FAIL),)

FEED_RULES = {
    "order_events": ORDER_EVENT_RULES,
    "customer_changes": CUSTOMER_CHANGE_RULES,
    "product_changes": PRODUCT_CHANGE_RULES,
}


def drop_rules(feed: str) -> tuple[Rule, ...]:
    return tuple(r for r in FEED_RULES[feed] if r.severity == DROP)


def typed_order_events(bronze: DataFrame) -> DataFrame:
    """Bronze order events with both timestamps parsed (quantity still as landed)."""
    return bronze.withColumns(
        {"order_date": parse_iso_timestamp("order_date"), "event_time": parse_iso_timestamp("event_time")}
    )


def typed_customer_changes(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("change_time", parse_iso_timestamp("change_time"))


def typed_product_changes(bronze: DataFrame) -> DataFrame:
    return bronze.withColumns(
        {"change_time": parse_iso_timestamp("change_time"), "list_price": to_price("list_price")}
    )


TYPED = {
    "order_events": typed_order_events,
    "customer_changes": typed_customer_changes,
    "product_changes": typed_product_changes,
}


def valid_order_events(bronze: DataFrame) -> DataFrame:
    """Typed order events passing the four drop rules; quantity becomes int.

    Extra bronze columns (``source_file``, ``landed_at`` or ``_ingested_at``)
    pass through unchanged.
    """
    kept = expect_or_drop(typed_order_events(bronze), drop_rules("order_events"))
    return kept.withColumn("quantity", F.col("quantity").try_cast("int"))


def valid_customer_changes(bronze: DataFrame) -> DataFrame:
    """Typed customer changes passing ``valid_customer_id`` and ``valid_operation``."""
    return expect_or_drop(typed_customer_changes(bronze), drop_rules("customer_changes"))


def valid_product_changes(bronze: DataFrame) -> DataFrame:
    """Typed product changes with decimal prices; deletes are dropped here."""
    return expect_or_drop(typed_product_changes(bronze), drop_rules("product_changes"))


VALID = {
    "order_events": valid_order_events,
    "customer_changes": valid_customer_changes,
    "product_changes": valid_product_changes,
}


TYPED = {
    "order_events": typed_order_events,
    "customer_changes": typed_customer_changes,
    "product_changes": typed_product_changes,
}


def rule_report(bronze: dict[str, DataFrame], silver_orders: DataFrame, monthly_product_sales: DataFrame) -> DataFrame:
    """Passes and failures of every rule, each over its dataset's whole input."""
    report = rule_counts(silver_orders, "orders", ORDER_RULES)
    report = report.unionByName(rule_counts(monthly_product_sales, "monthly_product_sales", MONTHLY_SALES_RULES))
    for feed, events in bronze.items():
        report = report.unionByName(rule_counts(TYPED[feed](events), feed, FEED_RULES[feed]))
    return report
