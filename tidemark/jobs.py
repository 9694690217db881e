"""One job per named query: ``job(spark, tables_dir, **params) -> DataFrame``.

``tables_dir`` holds the landed feed tables as Parquet (``order_events``,
``customer_changes``, ``product_changes``, ``feed_lines``). Each job builds
the part of the order model it needs (lazily, see ``OrderModel``) and returns
a DataFrame without running it; the caller collects or writes it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import approx, audits, baskets, erasure, feeds, fulfilment, histories, item_status, reports, sales
from tidemark.plans.model import OrderModel
from tidemark.session import run_dir
from tidemark.sources import lines
from tidemark.sources.landing import land_events, land_snapshot_changes, read_landed
from tidemark.sources.store import TableStore
from tidemark.sources.tables import read_table


def _model(spark: SparkSession, tables_dir: str) -> OrderModel:
    return OrderModel.from_tables(spark, tables_dir)


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _bronze(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in audits.FEED_NAMES}


# validated feeds and quality rules
def valid_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).valid_order_events


def valid_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).valid_customer_changes


def valid_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).valid_product_changes


def rejected_order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rejected_order_events(read_table(spark, tables_dir, "order_events"))


def rejected_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.rejected_change_events(
        read_table(spark, tables_dir, "customer_changes"), read_table(spark, tables_dir, "product_changes")
    )


def expectation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passes and failures of all fourteen rules, each on its dataset's whole input."""
    m = _model(spark, tables_dir)
    bronze = {
        "order_events": m.bronze_order_events,
        "customer_changes": m.bronze_customer_changes,
        "product_changes": m.bronze_product_changes,
    }
    return feeds.rule_report(bronze, m.silver_orders, m.monthly_product_sales)


# silver
def silver_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).silver_order_items


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).silver_orders


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).customer_history


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).product_history


# gold
def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_date


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_customer


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).dim_product


def fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fact_order_items


def fact_point_in_time_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).fact_point_in_time_price


def monthly_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).monthly_product_sales


def monthly_sales_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).monthly_sales_point_in_time


# best sellers
def product_units_last_month(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    m = _model(spark, tables_dir)
    sold = reports.product_sales_last_month(m.fact_order_items, m.dim_date, m.dim_product, as_of or _today())
    return sold.select("product_id", "product_name", "category", "total_units_sold")


def most_sold_product_last_month(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The flagship question: the best seller by delivered units in the previous calendar month."""
    return reports.ranked(product_units_last_month(spark, tables_dir, as_of), "total_units_sold", 1)


def top5_products_last_month(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    top = reports.ranked(product_units_last_month(spark, tables_dir, as_of), "total_units_sold", 5, rank_col="rank")
    return top.select("rank", "product_id", "product_name", "category", "total_units_sold")


def top_product_by_revenue_last_month(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    m = _model(spark, tables_dir)
    sold = reports.product_sales_last_month(m.fact_order_items, m.dim_date, m.dim_product, as_of or _today())
    return reports.ranked(sold.select("product_id", "product_name", "total_revenue"), "total_revenue", 1)


def monthly_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    # A month has one row per product sold, and there are no more products than
    # product change rows: below one task's worth of those, no month can be hot.
    split = m.may_have_hot_keys(m.bronze_product_changes)
    return reports.monthly_leaderboard(m.monthly_product_sales, split)


def latest_month_best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_month_best_seller(_model(spark, tables_dir).monthly_product_sales)


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_category_sales(_model(spark, tables_dir).monthly_product_sales)


def product_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.product_month_over_month(_model(spark, tables_dir).monthly_product_sales)


def price_restatement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return reports.price_restatement_by_month(m.monthly_product_sales, m.monthly_sales_point_in_time)


def monthly_region_sales_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return sales.monthly_region_sales_point_in_time(m.fact_rows, m.customer_history, m.hot_customers)


def top_customers_by_revenue(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    m = _model(spark, tables_dir)
    return reports.top_customers_by_revenue(m.fact_order_items, m.dim_customer, n)


# fulfilment
def item_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfilment.item_status_funnel(_model(spark, tables_dir).silver_order_items)


def order_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfilment.order_status_summary(_model(spark, tables_dir).silver_orders)


def daily_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfilment.daily_order_intake(_model(spark, tables_dir).silver_order_items)


def monthly_returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfilment.monthly_returns_by_product(_model(spark, tables_dir).silver_order_items)


def open_order_aging(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return fulfilment.open_order_aging(_model(spark, tables_dir).silver_orders, as_of or _now())


def orphaned_open_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return fulfilment.orphaned_open_orders(m.silver_orders, m.dim_customer, m.hot_customers)


def orders_with_many_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fulfilment.orders_with_many_customers(_model(spark, tables_dir).silver_order_items)


def fulfillment_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return fulfilment.fulfillment_latency(m.valid_order_events, m.silver_order_items)


# items through time
def item_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model(spark, tables_dir).item_status_history


def orders_as_of(
    spark: SparkSession, tables_dir: str, at: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    return item_status.orders_as_of(_model(spark, tables_dir).item_status_history, at)


def item_status_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_status.item_status_dwell_times(_model(spark, tables_dir).item_status_history)


# baskets and cohorts
def products_sold_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_sold_together(_model(spark, tables_dir).silver_order_items)


def customer_monthly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return baskets.customer_monthly_cohorts(m.silver_order_items, m.dim_product, m.hot_products)


# erasure
def erase_deleted_customers(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Write the customer changes and history anew without the personal data of deleted customers."""
    store = TableStore(spark, warehouse_dir or run_dir(spark, "erased"))
    return erasure.write_erased(read_table(spark, tables_dir, "customer_changes").drop("landed_at"), store)


# histories
def customer_region_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.customer_region_moves(_model(spark, tables_dir).customer_history)


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histories.price_change_log(_model(spark, tables_dir).product_history)


def customers_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    return histories.customers_as_of(_model(spark, tables_dir).customer_history, at or _now())


def products_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime | None = None) -> DataFrame:
    return histories.products_as_of(_model(spark, tables_dir).product_history, at or _now())


def customer_version_history(spark: SparkSession, tables_dir: str, customer_id: str = "C0000000001") -> DataFrame:
    return histories.customer_version_history(_model(spark, tables_dir).customer_history, customer_id)


def snapshot_to_changes(
    spark: SparkSession, tables_dir: str, at: dt.datetime | None = None, landing_dir: str | None = None
) -> DataFrame:
    """Seed a change feed from the current customers; landed as one file when a folder is given."""
    changes = histories.snapshot_to_changes(_model(spark, tables_dir).dim_customer, at or _now())
    if landing_dir is not None:
        land_snapshot_changes(changes, landing_dir, at or _now())
    return changes


# audits
def history_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return audits.history_audit(m.customer_history, m.product_history, m.valid_customer_changes, m.valid_product_changes)


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return audits.fact_orphan_keys(
        m.silver_order_items, m.customer_history, m.product_history, m.dim_customer, m.dim_product
    )


def late_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    valid = {
        "order_events": m.valid_order_events,
        "customer_changes": m.valid_customer_changes,
        "product_changes": m.valid_product_changes,
    }
    return audits.late_event_audit(valid)


def duplicate_event_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_event_audit(_bronze(spark, tables_dir))


def landing_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.landing_lag_report(_bronze(spark, tables_dir))


def ingested_file_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ingested_file_log(_bronze(spark, tables_dir))


def surrogate_key_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    valid = {
        "order_events": m.valid_order_events,
        "customer_changes": m.valid_customer_changes,
        "product_changes": m.valid_product_changes,
    }
    return audits.surrogate_key_map(valid)


# approximate
def approx_monthly_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_buyers(_model(spark, tables_dir).fact_order_items)


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_latency_quantiles(fulfillment_latency(spark, tables_dir))


def approx_heavy_hitter_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _model(spark, tables_dir)
    return approx.approx_heavy_hitter_products(m.fact_order_items, m.dim_date, m.dim_product)


# raw feed lines
def parse_order_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.parse_lines(read_table(spark, tables_dir, "feed_lines"), "order_events")


def parse_customer_change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.parse_lines(read_table(spark, tables_dir, "feed_lines"), "customer_changes")


def parse_product_change_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.parse_lines(read_table(spark, tables_dir, "feed_lines"), "product_changes")


def infer_feed_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.infer_feed_schema(read_table(spark, tables_dir, "feed_lines"))


def detect_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.detect_schema_drift(read_table(spark, tables_dir, "feed_lines"))


# landing
def _land(spark: SparkSession, tables_dir: str, feed: str, landing_dir: str | None) -> DataFrame:
    landing_dir = landing_dir or run_dir(spark, "landing")
    land_events(read_table(spark, tables_dir, feed), landing_dir, feed)
    return read_landed(spark, landing_dir, feed)


def land_order_event_files(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Write order_events as one JSON-lines file per source_file; return the lines read back."""
    return _land(spark, tables_dir, "order_events", landing_dir)


def land_customer_change_files(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    return _land(spark, tables_dir, "customer_changes", landing_dir)


def land_product_change_files(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    return _land(spark, tables_dir, "product_changes", landing_dir)
