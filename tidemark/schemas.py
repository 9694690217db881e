"""Declared feed schemas and the names of the model's tables."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(fields: dict) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields.items()])


# Payload fields of each landed feed, as the JSON reader sees them: text
# timestamps, integer quantities, floating-point prices.
ORDER_EVENT_FIELDS = {
    "order_id": StringType(),
    "order_item_id": StringType(),
    "customer_id": StringType(),
    "product_id": StringType(),
    "quantity": LongType(),
    "order_date": StringType(),
    "item_status": StringType(),
    "event_time": StringType(),
}
CUSTOMER_CHANGE_FIELDS = {
    "customer_id": StringType(),
    "name": StringType(),
    "email": StringType(),
    "region": StringType(),
    "operation": StringType(),
    "change_time": StringType(),
}
PRODUCT_CHANGE_FIELDS = {
    "product_id": StringType(),
    "product_name": StringType(),
    "category": StringType(),
    "list_price": DoubleType(),
    "operation": StringType(),
    "change_time": StringType(),
}

FEEDS = {
    "order_events": _schema(ORDER_EVENT_FIELDS),
    "customer_changes": _schema(CUSTOMER_CHANGE_FIELDS),
    "product_changes": _schema(PRODUCT_CHANGE_FIELDS),
}

# Business key and sequence column of each feed.
FEED_KEYS = {
    "order_events": ("order_item_id", "event_time"),
    "customer_changes": ("customer_id", "change_time"),
    "product_changes": ("product_id", "change_time"),
}


def payload_fields(feed: str) -> list[str]:
    return FEEDS[feed].fieldNames()
