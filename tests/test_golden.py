"""The golden event history through the batch model and through three incremental batches."""

import datetime as dt
from decimal import Decimal

import pytest

from tests import golden
from tidemark.plans import feeds, reports
from tidemark.plans.model import OrderModel
from tidemark.sources.store import TableStore
from tidemark.streaming import maintain


def ts(mmdd):
    return None if mmdd is None else dt.datetime(2024, int(mmdd[:2]), int(mmdd[3:]))


@pytest.fixture(scope="module")
def model(spark):
    return OrderModel(golden.order_events(spark), golden.customer_changes(spark), golden.product_changes(spark))


def history(df, key):
    return sorted((r[key], r["region"] if "region" in r else r["list_price"], r["__START_AT"], r["__END_AT"]) for r in df.collect())


def test_valid_rows(model):
    assert model.valid_order_events.count() == 10
    assert model.valid_customer_changes.count() == 9
    assert model.valid_product_changes.count() == 3


def test_items_and_fact(model):
    items = {r["order_item_id"]: r for r in model.silver_order_items.collect()}
    assert len(items) == 8
    assert items["O1-P1"]["item_status"] == "Delivered"
    assert items["O2-P1"]["item_status"] == "Delivered"
    fact = {r["order_item_id"]: r for r in model.fact_order_items.collect()}
    assert len(fact) == 8 and model.fact_order_items.count() == 8
    assert fact["O3-P2"]["customer_key"] is None
    assert fact["O4-P9"]["product_key"] is None and fact["O4-P9"]["line_amount"] is None
    assert fact["O1-P1"]["order_date_key"] == 20240205


def test_orders(model):
    got = {r["order_id"]: (r["order_status"], r["delivered_item_count"], r["item_count"]) for r in model.silver_orders.collect()}
    assert got == {
        "O1": ("Completed", 2, 2),
        "O2": ("Partially Returned", 1, 2),
        "O3": ("Partially Returned", 0, 1),
        "O4": ("In Progress", 2, 3),
    }


CUSTOMER_HISTORY = [
    ("C1", "AMER", ts("02-01"), ts("03-01")),
    ("C1", "APAC", ts("03-01"), None),
    ("C1", "EMEA", ts("01-01"), ts("02-01")),
    ("C2", "AMER", ts("01-01"), ts("02-15")),
    ("C2", "APAC", ts("04-01"), None),
    ("C3", "APAC", ts("01-01"), ts("02-10")),
]
PRODUCT_HISTORY = [
    ("P1", Decimal("10.00"), ts("01-01"), ts("02-15")),
    ("P1", Decimal("12.00"), ts("02-15"), None),
    ("P2", Decimal("100.00"), ts("01-01"), None),
]


def test_histories(model):
    assert history(model.customer_history, "customer_id") == CUSTOMER_HISTORY
    assert history(model.product_history, "product_id") == PRODUCT_HISTORY


def test_monthly_sales_and_winners(model):
    got = sorted((r["month"], r["product_id"], r["total_units_sold"], r["total_revenue"]) for r in model.monthly_product_sales.collect())
    assert got == [(1, "P2", 5, Decimal("500.00")), (2, "P1", 5, Decimal("60.00")), (2, "P2", 1, Decimal("100.00"))]
    pit = {(r["month"], r["product_id"]): r["total_revenue"] for r in model.monthly_sales_point_in_time.collect()}
    assert pit[(2, "P1")] == Decimal("54.00")
    sold = reports.product_sales_last_month(model.fact_order_items, model.dim_date, model.dim_product, dt.date(2024, 3, 15))
    assert reports.ranked(sold, "total_units_sold", 1).collect()[0]["product_id"] == "P1"
    assert reports.ranked(sold, "total_revenue", 1).collect()[0]["product_id"] == "P2"


def test_three_incremental_batches_equal_batch(spark, tmp_path, model):
    store = TableStore(spark, str(tmp_path / "wh"))
    for b in (1, 2, 3):
        maintain.merge_items(store, feeds.valid_order_events(golden.order_events(spark, (b,))), b)
        maintain.merge_customer_history(store, feeds.valid_customer_changes(golden.customer_changes(spark, (b,))), b)
        maintain.merge_product_history(store, feeds.valid_product_changes(golden.product_changes(spark, (b,))), b)
    assert sorted(maintain.read_items(store).collect()) == sorted(model.silver_order_items.collect())
    assert history(maintain.read_customer_history(store), "customer_id") == CUSTOMER_HISTORY
    assert history(maintain.read_product_history(store), "product_id") == PRODUCT_HISTORY


def test_replaying_a_batch_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    for b in (1, 2, 2, 3, 3):
        maintain.merge_customer_history(store, feeds.valid_customer_changes(golden.customer_changes(spark, (b,))), b)
    assert history(maintain.read_customer_history(store), "customer_id") == CUSTOMER_HISTORY


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_order_status_windows_equal_join_to_rollup(spark, sf):
    from tests.conftest import data_dir
    from tidemark.plans.orders import with_order_status

    m = OrderModel.from_tables(spark, data_dir(sf))
    items = m.silver_order_items
    joined = items.join(m.silver_orders.select("order_id", "order_status"), "order_id", "left")
    windowed = with_order_status(items.repartition("order_id")).select(*joined.columns)
    assert joined.count() == windowed.count()
    assert joined.exceptAll(windowed).count() == 0 and windowed.exceptAll(joined).count() == 0
