"""Keyed merges of new change events into stored current state and history.

Spark has no keyed upsert on Parquet and ``row_number`` is not allowed on a
stream, so each micro-batch runs the batch operators on a small input: the
stored rows of the buckets the batch touches plus the batch itself. The
operators are max-based, so folding stored survivors together with new
events gives the same result as folding every event ever seen:

* current items: the stored winner of each key competes with the new events;
* histories: the stored survivors (one per key and sequence value, deletes
  kept as markers) are re-folded with the new events, so a late event splits
  the version it falls into and a delete landing early is still applied.

Only the touched buckets are read and rewritten; every other key keeps its
stored version. Re-running a batch gives the same rows and counts, so a
retried batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import hot_keys, rows_per_task
from tidemark.plans import dimensions, orders
from tidemark.sources.store import TableStore, bucket_of

ITEMS = "silver_order_items"
CUSTOMER_HISTORY = "customer_history"
PRODUCT_HISTORY = "product_history"

COMMENTS = {
    ITEMS: "Current state of each order item: its latest event by event time.",
    CUSTOMER_HISTORY: "Customer versions with validity intervals; deletes close versions.",
    PRODUCT_HISTORY: "Product versions with validity intervals and list prices.",
}
CUSTOMER_EVENT_COLUMNS = ("customer_id", "name", "email", "region", "operation", "change_time")
PRODUCT_EVENT_COLUMNS = ("product_id", "product_name", "category", "list_price", "operation", "change_time")


def merge_items(store: TableStore, valid_events: DataFrame, batch_id: int | None = None) -> dict | None:
    """Fold validated order events into the stored current-state items table."""
    batch = orders.silver_order_items(valid_events)
    touched = store.touched_buckets(batch, "order_item_id")
    if not touched:
        return None
    merged = orders.silver_order_items(store.read_buckets(ITEMS, batch.schema, touched).unionByName(batch))
    return store.write_buckets(ITEMS, merged, "order_item_id", touched, "silver", COMMENTS[ITEMS], batch_id)


def merge_items_with_counts(store: TableStore, valid_events: DataFrame, counts_table: str, batch_id: int) -> None:
    """As ``merge_items``, also keeping the number of items and units per status.

    Counts are kept per bucket and taken anew from the stored rows of the
    touched buckets. So the work follows the batch, and a batch that is run
    again after a stop between the commits gives the same counts.
    """
    if merge_items(store, valid_events, batch_id) is None or batch_id <= store.last_batch(counts_table):
        return
    per_bucket = f"{counts_table}_by_bucket"
    totals = F.sum("items").cast("long").alias("items"), F.sum("units").cast("long").alias("units")
    bucket = bucket_of("order_item_id", store.buckets).alias("bucket")
    rows = store.read(ITEMS)
    if store.exists(per_bucket):
        touched = store.touched_buckets(valid_events, "order_item_id")
        rows = store.read_buckets(ITEMS, rows.schema, touched)
    counts = rows.groupBy(bucket, "item_status").agg(F.count("*").alias("items"), F.sum("quantity").cast("long").alias("units"))
    if store.exists(per_bucket):
        counts = counts.unionByName(store.read(per_bucket).filter(~F.col("bucket").isin(sorted(touched))))
    store.write(per_bucket, counts, "silver", "Current items and units per bucket and item status.")
    store.write(counts_table, store.read(per_bucket).groupBy("item_status").agg(*totals), "gold", "Current items and units per item status.", batch_id=batch_id)


def _hot(store: TableStore, name: str, touched: set[int], rows: DataFrame, key: str):
    """Hot keys of a re-fold, counted only when the stored rows of its buckets could hold one."""
    if store.bucket_rows(name, touched) <= rows_per_task(store.spark):
        return None
    return hot_keys(rows, key)


def merge_customer_history(store: TableStore, valid_changes: DataFrame, batch_id: int | None = None) -> dict | None:
    """Fold validated customer changes into the stored history (delete markers kept)."""
    events = valid_changes.select(*CUSTOMER_EVENT_COLUMNS)
    touched = store.touched_buckets(events, "customer_id")
    if not touched:
        return None
    stored_schema = dimensions.customer_history(events, keep_deletes=True).schema
    old = store.read_buckets(CUSTOMER_HISTORY, stored_schema, touched).select(*CUSTOMER_EVENT_COLUMNS)
    both = old.unionByName(events)
    merged = dimensions.customer_history(both, keep_deletes=True, hot=_hot(store, CUSTOMER_HISTORY, touched, both, "customer_id"))
    return store.write_buckets(
        CUSTOMER_HISTORY, merged, "customer_id", touched, "silver", COMMENTS[CUSTOMER_HISTORY], batch_id
    )


def merge_product_history(store: TableStore, valid_changes: DataFrame, batch_id: int | None = None) -> dict | None:
    """Fold validated product changes into the stored history."""
    events = valid_changes.select(*PRODUCT_EVENT_COLUMNS)
    touched = store.touched_buckets(events, "product_id")
    if not touched:
        return None
    stored_schema = dimensions.product_history(events, keep_operation=True).schema
    old = store.read_buckets(PRODUCT_HISTORY, stored_schema, touched).select(*PRODUCT_EVENT_COLUMNS)
    both = old.unionByName(events)
    merged = dimensions.product_history(both, keep_operation=True, hot=_hot(store, PRODUCT_HISTORY, touched, both, "product_id"))
    return store.write_buckets(
        PRODUCT_HISTORY, merged, "product_id", touched, "silver", COMMENTS[PRODUCT_HISTORY], batch_id
    )


def read_items(store: TableStore) -> DataFrame:
    return store.read(ITEMS)


def read_customer_history(store: TableStore) -> DataFrame:
    return dimensions.visible_history(store.read(CUSTOMER_HISTORY), dimensions.CUSTOMER_HISTORY_COLUMNS)


def read_product_history(store: TableStore) -> DataFrame:
    return dimensions.visible_history(store.read(PRODUCT_HISTORY), dimensions.PRODUCT_HISTORY_COLUMNS)
