"""The whole order model as one lazily built set of DataFrames.

``OrderModel`` wires the operators together from the three bronze feeds:

    order_events     -> valid -> silver items (SCD1) -> silver orders --+
                                    +-----------------------------------+-> fact -> monthly sales
    customer_changes -> valid -> customer history (SCD2) -> dim_customer+      and reports
    product_changes  -> valid -> product history (SCD2)  -> dim_product-+
                                                            dim_date ---+

Every attribute is a lazy plan, built once per model; nothing runs until an
action or a write. The order rollup sums up within each task before its
shuffle, so the many items that may lack an order collapse early.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.joins import hot_keys, hot_keys_by_column, rows_per_task
from tidemark.plans import dimensions, facts, feeds, item_status, orders, sales
from tidemark.sources.tables import read_table


class OrderModel:
    def __init__(
        self,
        order_events: DataFrame | None,
        customer_changes: DataFrame | None,
        product_changes: DataFrame | None,
        date_start: str = dimensions.DATE_SPINE_START,
        date_days: int = dimensions.DATE_SPINE_DAYS,
        split_hot_keys: bool = True,
        spark: SparkSession | None = None,
    ):
        self.spark: SparkSession = spark or order_events.sparkSession
        self.bronze_order_events = order_events
        self.bronze_customer_changes = customer_changes
        self.bronze_product_changes = product_changes
        self.date_start = date_start
        self.date_days = date_days
        self.split_hot_keys = split_hot_keys

    @classmethod
    def from_silver(
        cls, items: DataFrame, customer_history: DataFrame, product_history: DataFrame, **kwargs
    ) -> OrderModel:
        """The gold part of the model over stored silver tables (bronze is not needed)."""
        model = cls(None, None, None, spark=items.sparkSession, **kwargs)
        model.__dict__.update(
            silver_order_items=items, customer_history=customer_history, product_history=product_history
        )
        return model

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kwargs) -> OrderModel:
        """The model over the landed feed tables stored as Parquet under ``tables_dir``."""
        return cls(
            read_table(spark, tables_dir, "order_events"),
            read_table(spark, tables_dir, "customer_changes"),
            read_table(spark, tables_dir, "product_changes"),
            **kwargs,
        )

    # validated feeds
    @cached_property
    def valid_order_events(self) -> DataFrame:
        return feeds.valid_order_events(self.bronze_order_events)

    @cached_property
    def valid_customer_changes(self) -> DataFrame:
        return feeds.valid_customer_changes(self.bronze_customer_changes)

    @cached_property
    def valid_product_changes(self) -> DataFrame:
        return feeds.valid_product_changes(self.bronze_product_changes)

    # silver
    @cached_property
    def silver_order_items(self) -> DataFrame:
        return orders.silver_order_items(self.valid_order_events)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return orders.silver_orders(self.silver_order_items)

    @cached_property
    def item_status_history(self) -> DataFrame:
        return item_status.item_status_history(self.valid_order_events)

    @cached_property
    def customer_history(self) -> DataFrame:
        big = self.may_have_hot_keys(self.bronze_customer_changes)
        hot = hot_keys(self.valid_customer_changes, "customer_id") if big else None
        return dimensions.customer_history(self.valid_customer_changes, hot=hot)

    @cached_property
    def product_history(self) -> DataFrame:
        big = self.may_have_hot_keys(self.bronze_product_changes)
        hot = hot_keys(self.valid_product_changes, "product_id") if big else None
        return dimensions.product_history(self.valid_product_changes, hot=hot)

    # gold
    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.date_start, self.date_days)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.customer_history)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.product_history)

    def may_have_hot_keys(self, raw: DataFrame | None) -> bool:
        """False when the raw input has too few rows for any key to be hot (a proven bound).

        Counting a stored table reads only file footers, so this is cheap; the
        per-key counting pass then runs only on inputs large enough to need it.
        """
        if not self.split_hot_keys:
            return False
        if raw is None:
            return True
        return raw.count() > rows_per_task(self.spark)

    @property
    def _hot_source(self) -> DataFrame:
        # Raw valid events over-count items, so keys found hot there are a superset;
        # counting them needs only a one-column scan instead of the folded items.
        if self.bronze_order_events is None:
            return self.silver_order_items
        return self.valid_order_events

    @cached_property
    def _hot_lookups(self) -> dict:
        raw = self.bronze_order_events if self.bronze_order_events is not None else self.silver_order_items
        if not self.may_have_hot_keys(raw):
            return {"customer_id": [], "product_id": []}
        return hot_keys_by_column(self._hot_source, ["customer_id", "product_id"])

    @cached_property
    def hot_customers(self) -> list:
        """Customers with more rows than one task should join alone (one counting pass for both)."""
        return self._hot_lookups["customer_id"]

    @cached_property
    def hot_products(self) -> list:
        return self._hot_lookups["product_id"]

    @cached_property
    def fact_rows(self) -> DataFrame:
        return facts.fact_rows(
            self.silver_order_items,
            self.dim_customer,
            self.dim_product,
            hot_customers=self.hot_customers,
            hot_products=self.hot_products,
        )

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.fact_rows)

    @cached_property
    def point_in_time_rows(self) -> DataFrame:
        return facts.point_in_time_rows(self.fact_rows, self.product_history, self.hot_products)

    @cached_property
    def fact_point_in_time_price(self) -> DataFrame:
        return facts.fact_point_in_time_price(self.point_in_time_rows)

    @cached_property
    def monthly_product_sales(self) -> DataFrame:
        return sales.monthly_product_sales(self.fact_order_items, self.dim_date, self.dim_product)

    @cached_property
    def monthly_sales_point_in_time(self) -> DataFrame:
        return sales.monthly_sales_point_in_time(self.fact_point_in_time_price, self.dim_date, self.dim_product)
