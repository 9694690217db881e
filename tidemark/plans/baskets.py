"""What customers buy together, and how customers who started together go on buying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.operators.joins import lookup_join

BASKET_PART = 1_000
"""Products of one order that a task pairs with the order's others."""


def products_sold_together(items: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Every pair of products delivered in one order, with how much more often than chance they meet.

    An order's basket is its set of distinct delivered products. ``lift`` is
    the share of baskets with both products over the product of their single
    shares: 1 means chance. The products of a very large order are dealt into
    parts, each paired with the whole order by a task of its own.
    """
    sold = items.filter((F.col("item_status") == "Delivered") & F.col("order_id").isNotNull())
    baskets = sold.select("order_id", "product_id").distinct()
    size = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    parts = baskets.withColumn("_parts", F.ceil(size / basket_part))
    left = parts.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("_parts")).alias("_part"), F.col("product_id").alias("product_a"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    right = parts.select("order_id", every.alias("_part"), F.col("product_id").alias("product_b"))
    pairs = left.join(right, ["order_id", "_part"]).filter("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))

    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    for side in ("a", "b"):
        named = per_product.select(F.col("product_id").alias(f"product_{side}"), F.col("_orders").alias(f"orders_{side}"))
        pairs = pairs.join(named, f"product_{side}")
    total = baskets.agg(F.countDistinct("order_id").cast("double")).scalar()
    lift = F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_monthly_cohorts(items: DataFrame, products: DataFrame, hot_products=None) -> DataFrame:
    """Delivered revenue at current prices per cohort and order month, with how many customers stay active.

    A customer's cohort is the month of the earliest order, whatever became of
    it. Months in which a cohort has no delivered items have no row. Items of
    unknown products count as activity but add no revenue.
    """
    month = F.trunc(utc_date("order_date"), "month")
    known = items.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    delivered = F.col("item_status") == "Delivered"
    bought = known.groupBy("customer_id", month.alias("order_month"), "product_id").agg(
        F.sum(F.when(delivered, F.col("quantity"))).alias("units"), F.count_if(delivered).alias("delivered")
    )
    prices = products.select("product_id", "list_price")
    priced = lookup_join(bought, prices, "product_id", "left", hot_products, salt_from=["customer_id"])
    revenue = F.sum((F.col("units") * F.col("list_price")).cast("decimal(31,2)")).cast("decimal(31,2)")
    monthly = priced.groupBy("customer_id", "order_month").agg(F.sum("delivered").alias("delivered"), revenue.alias("revenue"))
    # A customer has no more rows here than there are months.
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "order_month").agg(
        F.count_if(F.col("order_month") == F.col("cohort_month")).alias("_new"),
        F.count_if(F.col("delivered") > 0).alias("active_customers"),
        F.sum("revenue").cast("decimal(31,2)").alias("total_revenue"),
    )
    # Every customer has a row in the cohort's own month, so that row counts them all.
    sized = cohorts.withColumn("cohort_customers", F.max("_new").over(Window.partitionBy("cohort_month")))
    return sized.filter("active_customers > 0").select("cohort_month", "order_month", "cohort_customers", "active_customers", "total_revenue")
