"""Approximate aggregates that stay cheap at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna sketch (``percentile_approx``); both merge partial
sketches across tasks, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import utc_date
from tidemark.plans.reports import month_of_key
from tidemark.plans.sales import delivered, in_spine

DISTINCT_RSD = 0.01  # relative standard deviation of the distinct-count sketch
QUANTILE_ACCURACY = 10_000  # rank error about 1/accuracy of n


def approx_monthly_buyers(fact: DataFrame) -> DataFrame:
    """Estimated distinct buying customers and exact units per month of order date."""
    rows = delivered(fact).filter(F.col("customer_key").isNotNull() & F.col("order_date_key").isNotNull())
    year, month = month_of_key(F.col("order_date_key"))
    return rows.groupBy(year.alias("year"), month.alias("month")).agg(
        F.approx_count_distinct("customer_key", DISTINCT_RSD).cast("double").alias("buyers_estimate"),
        F.sum("quantity").cast("long").alias("units"),
    )


def approx_latency_quantiles(latency: DataFrame) -> DataFrame:
    """Approximate median, p90 and p99 fulfilment hours per month of delivery (UTC)."""
    day = utc_date("delivered_at")
    q = F.percentile_approx("hours", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), QUANTILE_ACCURACY)
    per = latency.groupBy(F.year(day).alias("year"), F.month(day).alias("month")).agg(
        F.count(F.lit(1)).alias("items"), q.alias("_q")
    )
    return per.select(
        "year",
        "month",
        "items",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )


HEAVY_SHARE = 0.01


def approx_heavy_hitter_products(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Products holding at least 1% of a month's delivered units, with their units.

    The per-(month, product) sums are partially aggregated before the shuffle,
    so this costs what a sketch would and the counts are exact (well inside
    the tolerance a heavy-hitter sketch is allowed). The month totals are one
    row per month, a table bounded by the date spine.
    """
    rows = in_spine(delivered(fact).filter(F.col("product_key").isNotNull()), dates)
    rows = rows.join(products.select("product_key", "product_id"), "product_key", "left_semi")
    per = rows.groupBy("year", "month", "product_key").agg(F.sum("quantity").alias("units"))
    totals = per.groupBy("year", "month").agg(F.sum("units").cast("long").alias("month_units"))
    shares = per.join(F.broadcast(totals), ["year", "month"], "inner")
    hitters = shares.filter(F.col("units") >= F.lit(HEAVY_SHARE) * F.col("month_units"))
    named = hitters.join(products.select("product_key", "product_id"), "product_key", "inner")
    return named.select(
        "year", "month", "product_id", F.col("units").cast("double").alias("est_units"), "month_units"
    )
