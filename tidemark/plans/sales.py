"""Monthly sales over the star schema.

Delivered rows are aggregated to ``(product_key, month)`` before the product
dimension is joined: the join then sees one row per product and month
instead of one per item, and partial aggregation collapses hot products
map-side. The date spine has a fixed, small size, so it is the one side that
is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.plans.facts import region_in_force

MONTHLY_COLUMNS = (
    "year",
    "month",
    "month_name",
    "product_id",
    "product_name",
    "category",
    "total_units_sold",
    "total_revenue",
)
PIT_MONTHLY_COLUMNS = ("year", "month", "product_id", "total_units_sold", "total_revenue")


def delivered(fact: DataFrame) -> DataFrame:
    """'Sold' means the item's current status is Delivered."""
    return fact.filter(F.col("item_status") == "Delivered")


def in_spine(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Rows whose ``order_date_key`` is a date of the spine, with its calendar parts."""
    cal = F.broadcast(dates.select("date_key", "year", "month", "month_name"))
    return rows.join(cal, rows["order_date_key"] == cal["date_key"], "inner").drop("date_key")


def _monthly(rows: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    sold = in_spine(delivered(rows).filter(F.col("product_key").isNotNull()), dates)
    per_month = sold.groupBy("product_key", "year", "month", "month_name").agg(
        F.sum("quantity").alias("total_units_sold"), F.sum("line_amount").alias("total_revenue")
    )
    names = products.select("product_key", "product_id", "product_name", "category")
    return per_month.join(names, "product_key", "inner")


def monthly_product_sales(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered units and revenue per product and month of order date, at current prices."""
    return _monthly(fact, dates, products).select(*MONTHLY_COLUMNS)


def monthly_sales_point_in_time(pit_fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """As ``monthly_product_sales`` with revenue at the price in force on each order date."""
    return _monthly(pit_fact, dates, products).select(*PIT_MONTHLY_COLUMNS)


def monthly_region_sales_point_in_time(fact_rows: DataFrame, customer_history: DataFrame, hot_customers=None) -> DataFrame:
    """Delivered units, revenue and orders per order month and the customer's region at order time.

    The region is that of the customer version in force at the order date
    (unknown, deleted or not yet created customers give NULL); rows without an
    order date are left out.
    """
    rows = delivered(fact_rows).filter(F.col("order_date").isNotNull())
    with_region = region_in_force(rows, customer_history, hot_customers)
    day = utc_date("order_date")
    return with_region.groupBy(
        F.year(day).alias("year"), F.month(day).alias("month"), F.col("region_then").alias("region")
    ).agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
        F.sum("line_amount").alias("total_revenue"),
    )
