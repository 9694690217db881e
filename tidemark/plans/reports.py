"""Reports over the gold tables: best sellers, leaderboards and monthly views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import hot_keys
from tidemark.operators.sequence import running_sum_in_key

from tidemark.plans.sales import delivered


def previous_month(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First day of the calendar month before ``as_of``'s month, and of ``as_of``'s month."""
    this_month = as_of.replace(day=1)
    last = (this_month - dt.timedelta(days=1)).replace(day=1)
    return last, this_month


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def product_sales_last_month(fact: DataFrame, dates: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product sold last month: current name and category, units and revenue.

    The month becomes a constant ``order_date_key`` range, which the optimizer
    pushes to the scan of the stored fact.
    """
    lo, hi = previous_month(as_of)
    month_days = dates.filter((F.col("date_key") >= _key(lo)) & (F.col("date_key") < _key(hi))).select("date_key")
    rows = delivered(fact).filter(
        F.col("product_key").isNotNull()
        & (F.col("order_date_key") >= _key(lo))
        & (F.col("order_date_key") < _key(hi))
    )
    rows = rows.join(F.broadcast(month_days), rows["order_date_key"] == month_days["date_key"], "left_semi")
    per_product = rows.groupBy("product_key").agg(
        F.sum("quantity").alias("total_units_sold"), F.sum("line_amount").alias("total_revenue")
    )
    names = products.select("product_key", "product_id", "product_name", "category")
    return per_product.join(names, "product_key", "inner").drop("product_key")


def ranked(df: DataFrame, metric: str, n: int, rank_col: str | None = None, tie: str = "product_id") -> DataFrame:
    """Top ``n`` rows by ``metric`` descending, ties to the least ``tie`` by code point.

    Plans as a bounded top-k (``TakeOrderedAndProject``); the optional rank
    column is numbered over those ``n`` rows only.
    """
    top = df.orderBy(F.desc(metric), F.asc(tie)).limit(n)
    if rank_col is None:
        return top
    w = Window.orderBy(F.desc(metric), F.asc(tie))
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def monthly_position(monthly: DataFrame, split_hot_keys: bool = True) -> DataFrame:
    """1-based position ordered by year and month descending, then units descending, then product_id.

    Within a month the position is a running count in (units descending,
    product_id) order; a month with more rows than one task should hold is
    cut into units ranges (``sequence.running_sum_in_key``). Months are then
    shifted by the rows of the months after them, from a table with one row
    per month (bounded by the calendar).
    """
    keyed = monthly.withColumns(
        {
            "_m": (F.col("year") * 100 + F.col("month")).cast("int"),
            "_neg_units": -F.col("total_units_sold"),
            "_one": F.lit(1),
        }
    )
    hot = hot_keys(keyed, "_m") if split_hot_keys else None
    if hot:
        numbered = running_sum_in_key(keyed, "_m", "_neg_units", "product_id", "_one", "_in_group", hot)
    else:
        w = Window.partitionBy("_m").orderBy("_neg_units", "product_id")
        numbered = keyed.withColumn("_in_group", F.row_number().over(w))
    sizes = numbered.groupBy("_m").agg(F.max("_in_group").alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy(F.desc("_m")).rowsBetween(Window.unboundedPreceding, -1))
    ).select("_m", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    joined = numbered.join(F.broadcast(offsets), "_m", "inner")
    position = (F.col("_offset") + F.col("_in_group")).cast("long")
    return joined.withColumn("position", position).drop("_m", "_neg_units", "_one", "_in_group", "_offset")


def monthly_leaderboard(monthly: DataFrame, split_hot_keys: bool = True) -> DataFrame:
    """All monthly sales, newest month first, best seller first within each month."""
    board = monthly_position(monthly, split_hot_keys)
    return board.select(
        "position",
        "year",
        "month",
        "month_name",
        "product_id",
        "product_name",
        "category",
        "total_units_sold",
        "total_revenue",
    )


def latest_month_best_seller(monthly: DataFrame) -> DataFrame:
    """Best seller of the latest month with any sales (possibly a partial month)."""
    latest = monthly.agg(F.max(F.struct("year", "month")).alias("_m")).select("_m.year", "_m.month")
    rows = monthly.join(F.broadcast(latest), ["year", "month"], "inner")
    return ranked(rows, "total_units_sold", 1)


def monthly_category_sales(monthly: DataFrame) -> DataFrame:
    """Units, revenue and products sold per category and month; NULL is its own category."""
    return monthly.groupBy("year", "month", "category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_units_sold").alias("total_units_sold"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
    )


def product_month_over_month(monthly: DataFrame) -> DataFrame:
    """Each product-month against the same product in the calendar month before (0 if absent)."""
    cur = monthly.select("year", "month", "product_id", "total_units_sold")
    nxt = F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    prev = monthly.select(
        F.year(nxt).alias("year"),
        F.month(nxt).alias("month"),
        "product_id",
        F.col("total_units_sold").alias("prev_units_sold"),
    )
    joined = cur.join(prev, ["year", "month", "product_id"], "left")
    return joined.select(
        "year",
        "month",
        "product_id",
        "total_units_sold",
        F.coalesce("prev_units_sold", F.lit(0)).cast("long").alias("prev_units_sold"),
        (F.col("total_units_sold") - F.coalesce("prev_units_sold", F.lit(0))).cast("long").alias("units_change"),
    )


def price_restatement_by_month(monthly: DataFrame, pit_monthly: DataFrame) -> DataFrame:
    """Per month, revenue at today's prices against prices in force on the order dates."""
    cur = monthly.groupBy("year", "month").agg(F.sum("total_revenue").cast("decimal(38,2)").alias("current_revenue"))
    pit = pit_monthly.groupBy("year", "month").agg(
        F.sum("total_revenue").cast("decimal(38,2)").alias("point_in_time_revenue")
    )
    joined = cur.join(pit, ["year", "month"], "full")
    return joined.select(
        "year",
        "month",
        "current_revenue",
        "point_in_time_revenue",
        (F.col("current_revenue") - F.col("point_in_time_revenue")).cast("decimal(38,2)").alias("restatement"),
    )


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` current customers with the most delivered revenue at current prices."""
    rows = delivered(fact).filter(F.col("customer_key").isNotNull() & F.col("line_amount").isNotNull())
    per_customer = rows.groupBy("customer_key").agg(
        F.sum("line_amount").alias("total_revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
    )
    named = per_customer.join(customers.select("customer_key", "customer_id", "name", "region"), "customer_key")
    top = ranked(named, "total_revenue", n, rank_col="rank", tie="customer_id")
    return top.select("rank", "customer_id", "name", "region", "orders", "units", "total_revenue")


def month_of_key(key: Column) -> tuple[Column, Column]:
    """Year and month of a ``yyyyMMdd`` integer key."""
    return (key / 10000).cast("int"), ((key / 100).cast("int") % 100).cast("int")

