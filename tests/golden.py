"""A small hand-made event history in three landing batches, with known results.

All ids, names and times are made up for the test. Dates are in 2024 at
midnight UTC; batch b lands on March b.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tidemark.schemas import FEEDS


def landed_schema(feed: str) -> StructType:
    extra = [StructField("source_file", StringType()), StructField("landed_at", TimestampType())]
    return StructType([*FEEDS[feed].fields, *extra])


def day(mmdd: str | None) -> str | None:
    return None if mmdd is None else f"2024-{mmdd}T00:00:00.000000+00:00"


def landed(batch: int) -> dt.datetime:
    return dt.datetime(2024, 3, batch, tzinfo=dt.timezone.utc)


ORDER_EVENTS = [
    # batch, order_id, order_item_id, customer_id, product_id, quantity, order_date, status, event_time
    (1, "O1", "O1-P1", "C1", "P1", 3, "02-05", "Placed", "02-05"),
    (1, "O1", "O1-P2", "C1", "P2", 1, "02-05", "Delivered", "02-08"),
    (1, "O4", "O4-P2", "C1", "P2", 5, "01-31", "Delivered", "02-03"),
    (1, "O4", "O4-P9", "C1", "P9", 7, "01-31", "Delivered", "02-03"),
    (1, "O4", "O4-P1", "C1", "P1", 1, "01-31", "Packed", None),
    (2, "O1", "O1-P1", "C1", "P1", 3, "02-05", "Delivered", "02-09"),
    (2, "O2", "O2-P1", "C2", "P1", 2, "02-20", "Delivered", "02-22"),
    (2, "O2", "O2-P2", "C2", "P2", 4, "02-20", "Returned", "02-27"),
    (2, "O3", "O3-P2", "C3", "P2", 1, "02-25", "Returned", "02-28"),
    (3, "O1", "O1-P1", "C1", "P1", 3, "02-05", "Shipped", "02-07"),
    (3, "O2", "O2-P1", "C2", "P1", 0, "02-20", "Returned", "03-01"),
    (3, "O5", "O5-P1", "C1", "P1", 1, "02-26", "Lost", "02-27"),
    (3, "O5", None, "C1", None, 1, "02-26", "Placed", "02-26"),
]
CUSTOMER_CHANGES = [
    # batch, customer_id, region, operation, change_time
    (1, "C1", "EMEA", "APPEND", "01-01"),
    (1, "C2", "AMER", "APPEND", "01-01"),
    (1, "C3", "APAC", "APPEND", "01-01"),
    (2, "C1", "APAC", "UPDATE", "03-01"),
    (2, "C2", "AMER", "DELETE", "02-15"),
    (2, "C3", "EMEA", "UPDATE", "02-10"),
    (2, "C3", "APAC", "DELETE", "02-10"),
    (3, "C1", "AMER", "UPDATE", "02-01"),
    (3, "C2", "APAC", "UPDATE", "04-01"),
    (3, None, "EMEA", "UPDATE", "04-01"),
    (3, "C1", "EMEA", "UPSERT", "04-01"),
]
PRODUCT_CHANGES = [
    # batch, product_id, list_price, operation, change_time
    (1, "P1", 10.00, "APPEND", "01-01"),
    (1, "P2", 100.00, "APPEND", "01-01"),
    (2, "P1", 12.00, "UPDATE", "02-15"),
    (2, "P2", 0.00, "UPDATE", "02-15"),
    (3, "P2", 100.00, "DELETE", "03-01"),
]


def _file(feed: str, batch: int) -> str:
    return f"{feed}/2024-03-0{batch}/0000-s00.json"


def order_events(spark: SparkSession, batches=(1, 2, 3)) -> DataFrame:
    rows = [
        (o, i, c, p, q, day(od), s, day(et), _file("order_events", b), landed(b))
        for b, o, i, c, p, q, od, s, et in ORDER_EVENTS
        if b in batches
    ]
    return spark.createDataFrame(rows, landed_schema("order_events"))


def customer_changes(spark: SparkSession, batches=(1, 2, 3)) -> DataFrame:
    rows = [
        (c, f"Name {c}", f"{c}@example.com".lower() if c else None, r, op, day(t), _file("customer_changes", b), landed(b))
        for b, c, r, op, t in CUSTOMER_CHANGES
        if b in batches
    ]
    return spark.createDataFrame(rows, landed_schema("customer_changes"))


def product_changes(spark: SparkSession, batches=(1, 2, 3)) -> DataFrame:
    rows = [
        (p, f"Product {p}", "Gadgets", price, op, day(t), _file("product_changes", b), landed(b))
        for b, p, price, op, t in PRODUCT_CHANGES
        if b in batches
    ]
    return spark.createDataFrame(rows, landed_schema("product_changes"))
