"""Refreshes from files, status counts after a crash, and rows without keys. All rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from tests import golden
from tidemark.operators.joins import lookup_join
from tidemark.plans import feeds
from tidemark.plans.orders import with_order_status
from tidemark.sources.store import TableStore
from tidemark.streaming import evolve, maintain, refresh

COUNTS = "item_status_counts"


def order_line(item: str, **more) -> str:
    event = {"order_id": "O1", "order_item_id": item, "customer_id": "C1", "product_id": "P1", "quantity": 2}
    times = {"order_date": golden.day("02-05"), "event_time": golden.day("02-06")}
    return json.dumps({**event, **times, "item_status": "Delivered", **more}) + "\n"


def test_refresh_takes_files_at_any_depth_and_writes_every_table(spark, tmp_path):
    for name, item in (("a.json", "I1"), ("2024-02-06/b.json", "I2"), ("2024/02/07/c.json", "I3")):
        path = tmp_path / "landing/order_events" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(order_line(item))
    counts = refresh.refresh_order_model(spark, str(tmp_path / "landing"), str(tmp_path / "warehouse"))
    rows = {r.table_name: r.row_count for r in counts.collect()}
    assert set(rows) == set(refresh.TABLES)
    assert (rows["silver_order_items"], rows["silver_orders"], rows["fact_order_items"]) == (3, 1, 3)
    assert (rows["customer_history"], rows["dim_product"]) == (0, 0)


def test_rules_are_logged_for_each_run_and_dropped_rows_kept(spark, tmp_path, monkeypatch):
    feed, warehouse = tmp_path / "landing/order_events", str(tmp_path / "warehouse")
    feed.mkdir(parents=True)
    # Made up for the test: broken rules, and lines that are no complete record.
    (feed / "a.json").write_text(order_line("I1") + order_line("I2", quantity=-1) + order_line("I3", event_time=None) + "{'order_id': 'O9'}\n")
    refresh.refresh_order_model(spark, str(tmp_path / "landing"), warehouse)
    (feed / "b.json").write_text(order_line("I4", quantity=0, product_id=None) + order_line("I5") + order_line("I6").strip() + " {}\n")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(refresh, "refresh_gold", stop)  # after bronze and silver, before the log
        refresh.refresh_order_model(spark, str(tmp_path / "landing"), warehouse)
    refresh.refresh_order_model(spark, str(tmp_path / "landing"), warehouse)
    refresh.refresh_order_model(spark, str(tmp_path / "landing"), warehouse)
    log = {(r.run, r.dataset, r.rule): (r.severity, r.passed, r.failed) for r in refresh.quality_log(spark, warehouse).collect()}
    assert len(log) == 3 * 14 and {run for run, *_ in log} == {1, 2, 3}
    quantities = [log[run, "order_events", "valid_quantity"] for run in (1, 2, 3)]
    assert quantities == [("drop", 2, 2), ("drop", 1, 2), ("drop", 0, 0)]
    assert log[1, "order_events", "has_event_time"] == ("warn", 2, 2)
    assert [log[run, "orders", "rollup_consistency"] for run in (1, 2, 3)] == [("fail", 1, 0)] * 3
    dropped = {(r.order_item_id, r.corrupt_record): r.failed_rules for r in refresh.quarantine(spark, warehouse, "order_events").collect()}
    assert dropped["I2", None] == ["valid_quantity"] and dropped["I4", None] == ["valid_product_id", "valid_quantity"]
    assert len(dropped) == 4 and (None, "{'order_id': 'O9'}") in dropped


def test_every_incremental_run_equals_a_full_rebuild(spark, tmp_path):
    """Late events, restated prices and deletes reach orders and months of earlier runs."""
    landing, warehouse = str(tmp_path / "landing"), str(tmp_path / "warehouse")
    for batch in (1, 2, 3):
        for feed, events in (("order_events", golden.order_events), ("customer_changes", golden.customer_changes), ("product_changes", golden.product_changes)):
            lines = events(spark, (batch,)).drop("source_file", "landed_at").toJSON().collect()
            path = tmp_path / "landing" / feed / f"{batch}.json"
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("".join(f"{line}\n" for line in lines))
        refresh.refresh_order_model(spark, landing, warehouse)
        rebuilt = str(tmp_path / f"rebuilt-{batch}")
        refresh.refresh_order_model(spark, landing, rebuilt)
        one, other = (refresh.read_gold(spark, at) for at in (warehouse, rebuilt))
        assert set(one) == set(other) == set(refresh.TABLES)
        for name in refresh.TABLES:
            a, b = (t[name].drop("_ingested_at") for t in (one, other))
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (batch, name)


def stop(*args, **kwargs):
    raise RuntimeError("stopped")


def test_status_counts_survive_a_stop_between_commits(spark, tmp_path, monkeypatch):
    def merge(batch: int) -> None:
        store = TableStore(spark, str(tmp_path / "wh"))
        maintain.merge_items_with_counts(store, feeds.valid_order_events(golden.order_events(spark, (batch,))), COUNTS, batch)

    for batch in (1, 2, 3):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(TableStore, "write", stop)
            merge(batch)
        merge(batch)
        store = TableStore(spark, str(tmp_path / "wh"))
        wanted = maintain.read_items(store).groupBy("item_status").agg(F.count("*"), F.sum("quantity"))
        assert sorted(map(tuple, store.read(COUNTS).collect())) == sorted(map(tuple, wanted.collect()))


def test_buckets_get_few_files(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(0, 4000, 1, 8).select(F.col("id").cast("string").alias("k"))
    commit = store.write_buckets("t", rows, "k", store.touched_buckets(rows, "k"), "silver", "")
    files = list((tmp_path / "t").glob("v*/*/*.parquet"))
    assert commit["rows"] == store.read("t").count() == 4000
    assert len(files) <= 2 * store.buckets


def largest_share(df) -> float:
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_rows_without_keys_are_spread(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        known = F.col("id") % 10 == 0
        items = spark.range(4000).select(
            F.concat(F.lit("I"), "id").alias("order_item_id"),
            F.when(known, F.concat(F.lit("O"), (F.col("id") % 400).cast("string"))).alias("order_id"),
            F.when(known, F.concat(F.lit("C"), (F.col("id") % 7).cast("string"))).alias("customer_id"),
            F.lit("Delivered").alias("item_status"),
        )
        customers = spark.createDataFrame([(f"C{i}", i) for i in range(5)] + [(None, 9)], "customer_id string, customer_key int")
        for hot in (None, [("C1", 3)]):
            joined = lookup_join(items, customers, "customer_id", "left", hot)
            plain = items.join(customers, "customer_id", "left").select(*joined.columns)
            assert largest_share(joined) < 0.5
            assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
        status = with_order_status(items)
        assert largest_share(status) < 0.5
        assert status.filter("order_id IS NULL AND order_status IS NULL").count() == 3600
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_new_fields_that_change_type_keep_the_line(spark, tmp_path):
    folder = tmp_path / "landing/order_events/2024-02-06"
    folder.mkdir(parents=True)
    for i, value in enumerate((1, "gold", {"level": 2})):
        (folder / f"{i}.json").write_text(order_line(f"I{i}", tier=value))
        evolve.ingest_evolving(spark, str(tmp_path / "landing"), str(tmp_path / "wh"), "order_events")
    rows = evolve.read_evolving(spark, str(tmp_path / "wh"), "order_events").collect()
    assert {(r.order_item_id, r.tier) for r in rows} == {("I0", "1"), ("I1", "gold"), ("I2", '{"level":2}')}
