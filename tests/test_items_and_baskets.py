"""Status histories, exact medians, baskets and erasure on small made-up rows and by their laws."""

import datetime as dt
import statistics
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random

import pytest

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.operators.medians import with_medians
from tidemark.plans import baskets, erasure
from tidemark.plans.item_status import item_stays, item_status_dwell_times
from tidemark.plans.model import OrderModel
from tidemark.sources.tables import read_table


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_medians_are_exact_with_one_group_holding_most_rows(spark):
    rnd = Random(5)
    rows = [("hot", rnd.choice([0, 7, rnd.randrange(2**20), rnd.randrange(2**58)])) for _ in range(4001)]
    rows += [(None, 3), (None, 10), ("one", 2**40 + 1), ("even", 5), ("even", 5), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r.k: r.m for r in with_medians(df.select("k").distinct(), df, ["k"], "v", "m").collect()}
    values = {k: [v for key, v in rows if key == k and v is not None] for k, _ in rows}
    assert got == {k: float(statistics.median(vs)) if vs else None for k, vs in values.items()}


def test_repeated_statuses_are_one_stay(spark):
    at = [dt.datetime(2026, 1, d) for d in range(1, 6)]
    made = [("i", "Placed", None), ("i", "Placed", at[0]), ("i", "Placed", at[1]), ("i", "Shipped", at[2]), ("i", "Placed", at[3]), ("j", "Packed", at[4])]
    history = spark.createDataFrame(made, "order_item_id string, item_status string, __START_AT timestamp")
    got = {tuple(r) for r in item_stays(history).collect()}
    assert got == {
        ("i", "Placed", "Shipped", at[0], at[2]),
        ("i", "Shipped", "Placed", at[2], at[3]),
        ("i", "Placed", None, at[3], None),
        ("j", "Packed", None, at[4], None),
    }


def test_dwell_times_fold_the_history_once(spark):
    at = [dt.datetime(2026, 1, 1, hour) for hour in (0, 1, 4, 9)]
    made = [("i", "Placed", at[0]), ("i", "Shipped", at[1]), ("j", "Placed", at[0]), ("j", "Placed", at[1]), ("j", "Shipped", at[2]), ("j", "Shipped", at[3])]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    history = spark.createDataFrame(made, "order_item_id string, item_status string, __START_AT timestamp")
    got = {tuple(r) for r in item_status_dwell_times(history.mapInArrow(counted, history.schema)).collect()}
    assert got == {("Placed", "Shipped", 2, 2.5, 4.0), ("Shipped", None, 2, 6.5, 8.0)}
    assert read.value == len(made)


def test_open_versions_are_the_current_items_and_the_last_instant_the_current_orders(spark):
    d = data_dir("odd")
    history = jobs.item_status_history(spark, d)
    assert same_rows(history.filter("__END_AT IS NULL").drop("__START_AT", "__END_AT"), jobs.silver_order_items(spark, d))
    assert same_rows(jobs.orders_as_of(spark, d, dt.datetime(2090, 1, 1)), jobs.silver_orders(spark, d))


def test_a_very_large_order_is_paired_in_parts(spark):
    """One order of 300 products, dealt into parts of 7, beside small ones; repeats, returns and missing orders count nowhere."""
    orders = {"big": [f"p{i:03}" for i in range(300)], "a": ["p001", "p002"], "b": ["p002"], "c": ["p001", "p002", "P1"]}
    rows = [(o, p, "Delivered") for o, ps in orders.items() for p in ps]
    rows += [("a", "p001", "Delivered"), ("b", "p001", "Returned"), (None, "p001", "Delivered"), (None, "p009", "Delivered")]
    items = spark.createDataFrame(rows, "order_id string, product_id string, item_status string")
    together = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    single = Counter(p for ps in orders.values() for p in ps)
    want = {(a, b, n, single[a], single[b], n * len(orders) / (single[a] * single[b])) for (a, b), n in together.items()}
    got = [tuple(r) for r in baskets.products_sold_together(items, basket_part=7).collect()]
    assert len(got) == len(want) and {r[:5] for r in got} == {r[:5] for r in want}
    assert {r[:2]: r[5] for r in got} == pytest.approx({r[:2]: r[5] for r in want})


def test_erased_values_are_in_no_stored_file_and_sales_stay(spark, tmp_store):
    # Made-up people: one deleted, one deleted and back again, one deleted before a bad row, one without an id.
    at = "2026-01-0{}T00:00:00Z".format
    made = [
        ("gone", "Gone Person", "gone@example.org", "EMEA", "APPEND", at(1), "f1"),
        ("gone", "Gone Person", "gone@example.org", "EMEA", "DELETE", at(3), "f1"),
        ("gone", "Late Gone", "late.gone@example.org", "EMEA", "UPDATE", at(2), "f2"),
        ("gone", "Bad Gone", "bad.gone@example.org", "EMEA", "upsert", at(4), "f2"),
        ("back", "Back Person", "back@example.org", "APAC", "DELETE", at(1), "f1"),
        ("back", "Back Person", "back@example.org", "APAC", "UPDATE", at(2), "f2"),
        (None, "No Id", "noid@example.org", None, "DELETE", at(2), "f2"),
    ]
    changes = spark.createDataFrame(made, "customer_id string, name string, email string, region string, operation string, change_time string, source_file string")
    erased = erasure.write_erased(changes, tmp_store)
    want = [(c, None, None, *rest) if c == "gone" else (c, n, e, *rest) for c, n, e, *rest in made]
    assert Counter(tuple(r) for r in erased.collect()) == Counter(want)
    for name in ("bronze_customer_changes", "customer_history"):
        files = [str(f) for f in Path(tmp_store.root, name).rglob("*.parquet")]
        values = {v for r in spark.read.parquet(*files).select("name", "email").collect() for v in r}
        assert files and values <= {None, "Back Person", "back@example.org", "No Id", "noid@example.org"}
    assert same_rows(erasure.erase_deleted(erased, erasure.deleted_customers(erased)), erased)
    with pytest.raises(ValueError):
        erasure.write_erased(changes, tmp_store)


def test_the_model_over_erased_changes_is_unchanged(spark):
    d = data_dir("odd")
    erased = jobs.erase_deleted_customers(spark, d)
    before = OrderModel.from_tables(spark, d)
    after = OrderModel(read_table(spark, d, "order_events"), erased, read_table(spark, d, "product_changes"))
    for name in ("dim_customer", "fact_order_items", "monthly_product_sales"):
        assert same_rows(getattr(before, name), getattr(after, name)), name
