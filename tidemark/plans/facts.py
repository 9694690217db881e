"""The item-grain fact and its point-in-time pricing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import date_key, line_amount, utc_date
from tidemark.operators.changes import END, START
from tidemark.operators.joins import as_of_join, lookup_join
from tidemark.plans.orders import with_order_status

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_key",
    "product_key",
    "order_date_key",
    "quantity",
    "list_price",
    "line_amount",
    "item_status",
    "order_status",
)
PIT_FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_key",
    "order_date_key",
    "quantity",
    "list_price",
    "line_amount",
    "item_status",
)
ROW_ID = ("order_item_id",)
HotKeys = Sequence[tuple[object, int]] | None


def fact_rows(
    items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    hot_customers: HotKeys = None,
    hot_products: HotKeys = None,
) -> DataFrame:
    """Fact rows with the item's own ``customer_id``, ``product_id`` and ``order_date`` kept.

    Each item gets the status of every rollup row of its order from windows
    (``orders.with_order_status``), the same rows a join to ``silver_orders`` on ``order_id`` gives. Keys come from the
    dimensions by join, so a deleted, unknown or NULL id gives a NULL key and
    the row stays. Customer and product lookups split hot keys
    (``lookup_join``) because a few accounts and products carry a large share
    of all items.
    """
    with_status = with_order_status(items)
    with_customer = lookup_join(
        with_status, customers.select("customer_id", "customer_key"), "customer_id", "left", hot=hot_customers, salt_from=ROW_ID
    )
    with_product = lookup_join(
        with_customer,
        products.select("product_id", "product_key", "list_price"),
        "product_id",
        "left",
        hot=hot_products,
        salt_from=ROW_ID,
    )
    return with_product.withColumns(
        {
            "order_date_key": date_key(utc_date("order_date")),
            "line_amount": line_amount("quantity", "list_price"),
        }
    )


def fact_order_items(rows: DataFrame) -> DataFrame:
    """Project ``fact_rows`` to the published fact columns."""
    return rows.select(*FACT_COLUMNS)


def point_in_time_rows(rows: DataFrame, history: DataFrame, hot_products: HotKeys = None) -> DataFrame:
    """Fact rows priced with the product version in force at the order date.

    No version in force (order before the first version, unknown product, NULL
    date) gives a NULL price.
    """
    versions = history.select("product_id", "list_price", START, END)
    priced = as_of_join(rows.drop("list_price", "line_amount"), versions, "product_id", "order_date", START, END, hot_products, ROW_ID)
    return priced.withColumn("line_amount", line_amount("quantity", "list_price"))


def fact_point_in_time_price(pit_rows: DataFrame) -> DataFrame:
    return pit_rows.select(*PIT_FACT_COLUMNS)


def region_in_force(rows: DataFrame, history: DataFrame, hot_customers: HotKeys = None) -> DataFrame:
    """Add the region of the customer version in force at each row's order date."""
    versions = history.select("customer_id", F.col("region").alias("region_then"), START, END)
    return as_of_join(rows, versions, "customer_id", "order_date", START, END, hot_customers)
