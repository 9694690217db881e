"""The end-to-end refresh: landed feed folders to gold tables in one triggered run.

1. One file stream over the landing folder takes the files not yet seen by
   its checkpoint (all three feeds, oldest first) and stops when caught up.
   Each micro-batch appends its lines to the feed's bronze table (once per
   batch id), counting what every quality rule finds, adds dropped rows to the
   feed's quarantine table, and merges the validated events into the stored
   current items and the two histories, touching only the buckets of its keys.
2. Gold is recomputed from the stored silver tables: a price change restates
   past revenue, a return removes units from old months and a customer
   delete clears old keys, so gold cannot be appended to.
3. Tables are written in dependency order; each fail rule is checked on the
   written version before it is committed, so a violation stops the run and
   that table and all after it keep their previous contents.
4. The run's rule counts are added to the quality log.

A full refresh keeps bronze and replays it: silver is folded again from every
bronze row and replaces all buckets, and gold is rebuilt. Surrogate keys are
hashes of business ids, so they come out identical.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import hot_keys, rows_per_task
from tidemark.operators.quality import failures, rejected
from tidemark.plans import dimensions, feeds, orders
from tidemark.plans.model import OrderModel
from tidemark.schemas import FEEDS
from tidemark.sources.ingest import landed_stream, run_batches
from tidemark.sources.lines import CORRUPT, parse_text
from tidemark.sources.store import TableStore
from tidemark.streaming import maintain

FEED_NAMES = ("order_events", "customer_changes", "product_changes")
BRONZE = {feed: f"bronze_{feed}" for feed in FEED_NAMES}
QUARANTINE = {feed: f"rejected_{feed}" for feed in FEED_NAMES}
QUALITY_LOG = "quality_log"
TABLE_RULES = {"silver_orders": feeds.ORDER_RULES, "monthly_product_sales": feeds.MONTHLY_SALES_RULES}
TABLES = (
    "bronze_order_events",
    "bronze_customer_changes",
    "bronze_product_changes",
    "silver_order_items",
    "silver_orders",
    "customer_history",
    "product_history",
    "dim_date",
    "dim_customer",
    "dim_product",
    "fact_order_items",
    "monthly_product_sales",
)
LAYERS = {name: name.split("_")[0] if name.startswith(("bronze", "silver")) else "gold" for name in TABLES}
LAYERS.update(customer_history="silver", product_history="silver")
COMMENTS = {
    "bronze_order_events": "Landed order item events as received, stamped with ingestion time.",
    "bronze_customer_changes": "Landed customer change events as received, stamped with ingestion time.",
    "bronze_product_changes": "Landed product change events as received, stamped with ingestion time.",
    "silver_orders": "One row per order and customer with item counts and derived order status.",
    "dim_date": "Calendar spine with date keys and calendar parts.",
    "dim_customer": "Current customers with stable surrogate keys.",
    "dim_product": "Current products with stable surrogate keys and list prices.",
    "fact_order_items": "Item-grain fact with surrogate keys, order status and line amount at current price.",
    "monthly_product_sales": "Delivered units and revenue per product and month of order date.",
    **maintain.COMMENTS,
}
CUSTOMER_HISTORY_NAME, PRODUCT_HISTORY_NAME = maintain.CUSTOMER_HISTORY, maintain.PRODUCT_HISTORY
# Files may lie in the feed's folder itself or at any depth below it.
FEED_PATH = r"^(?:.*/)?((order_events|customer_changes|product_changes)/.+)$"


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All feeds' landed lines as one stream: ``feed, source_file, landed_at, value``."""
    path = F.col("_metadata.file_path")
    lines = landed_stream(
        spark,
        landing_dir,
        F.regexp_extract(path, FEED_PATH, 2).alias("feed"),
        F.regexp_extract(path, FEED_PATH, 1).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        max_files_per_trigger=max_files_per_trigger,
    )
    return lines.filter(F.col("feed") != "")


def split_feeds(lines: DataFrame) -> dict[str, DataFrame]:
    """A batch of landed lines per feed: the declared fields, and the text of lines that are no complete record."""
    return {feed: parse_text(lines.filter(F.col("feed") == feed).drop("feed"), "value", FEEDS[feed]) for feed in FEED_NAMES}


@contextmanager
def parsed_feeds(lines: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """``split_feeds`` for a batch whose rows are used several times: each line is parsed once."""
    parts = {feed: rows.persist() for feed, rows in split_feeds(lines).items()}
    try:
        yield parts
    finally:
        for rows in parts.values():
            rows.unpersist()


MERGES = {
    "order_events": (feeds.valid_order_events, maintain.merge_items),
    "customer_changes": (feeds.valid_customer_changes, maintain.merge_customer_history),
    "product_changes": (feeds.valid_product_changes, maintain.merge_product_history),
}


def _feed_writes(store: TableStore, feed: str, events: DataFrame, batch_id: int) -> list[Callable[[], object]]:
    """One feed's part of a batch: bronze with its rule counts, the rows it drops, and the silver table.

    Counts are observed while bronze is written and committed with it, so a
    batch that is run again after a stop counts once.
    """
    bronze = events.drop("landed_at").withColumn("_ingested_at", F.current_timestamp())
    typed = feeds.TYPED[feed](bronze.withColumn("_landed", F.struct("*")))
    dropped = rejected(typed.drop("_landed"), feeds.drop_rules(feed))
    valid, merge = MERGES[feed]
    return [
        partial(merge, store, valid(events.drop(CORRUPT)), batch_id),
        partial(store.append, BRONZE[feed], typed, "bronze", COMMENTS[BRONZE[feed]], batch_id, failures(feeds.FEED_RULES[feed]), "_landed.*"),
        partial(store.append, QUARANTINE[feed], dropped, "quarantine", f"Rows of {feed} that drop rules kept out, with the rules they broke.", batch_id),
    ]


def _ingest_batch(store: TableStore):
    # Silver follows bronze in every run, so a full refresh that stops before its replay loses nothing.
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        with parsed_feeds(batch) as parts:
            # No write needs another's result, and each is safe to repeat.
            writes = [w for feed in FEED_NAMES for w in _feed_writes(store, feed, parts[feed], batch_id)]
            with ThreadPoolExecutor(len(writes)) as pool:
                for done in [pool.submit(w) for w in writes]:
                    done.result()
        batch.unpersist()

    return handle


def _replay_hot(store: TableStore, feed: str, events: DataFrame, key: str):
    """Hot keys of a replayed feed, counted only if its bronze table could hold one."""
    if store.rows(BRONZE[feed]) <= rows_per_task(store.spark):
        return None
    return hot_keys(events, key)


def _replay_silver(store: TableStore) -> None:
    """Fold every bronze row again and replace all buckets of the silver tables."""
    every = set(range(store.buckets))
    bronze = {feed: store.read(BRONZE[feed]) for feed in FEED_NAMES if store.exists(BRONZE[feed])}
    if "order_events" in bronze:
        items = orders.silver_order_items(feeds.valid_order_events(bronze["order_events"]))
        store.write_buckets(maintain.ITEMS, items, "order_item_id", every, "silver", COMMENTS[maintain.ITEMS])
    if "customer_changes" in bronze:
        events = feeds.valid_customer_changes(bronze["customer_changes"]).select(*maintain.CUSTOMER_EVENT_COLUMNS)
        hot = _replay_hot(store, "customer_changes", events, "customer_id")
        hist = dimensions.customer_history(events, keep_deletes=True, hot=hot)
        store.write_buckets(maintain.CUSTOMER_HISTORY, hist, "customer_id", every, "silver", COMMENTS["customer_history"])
    if "product_changes" in bronze:
        events = feeds.valid_product_changes(bronze["product_changes"]).select(*maintain.PRODUCT_EVENT_COLUMNS)
        hot = _replay_hot(store, "product_changes", events, "product_id")
        hist = dimensions.product_history(events, keep_operation=True, hot=hot)
        store.write_buckets(maintain.PRODUCT_HISTORY, hist, "product_id", every, "silver", COMMENTS["product_history"])


def _add_missing_tables(store: TableStore) -> None:
    """Empty bronze and silver tables for feeds that have had no valid rows, so that the model is always complete."""
    if all(store.exists(name) for name in (*BRONZE.values(), maintain.ITEMS, maintain.CUSTOMER_HISTORY, maintain.PRODUCT_HISTORY)):
        return
    none = {feed: store.spark.createDataFrame([], FEEDS[feed]) for feed in FEED_NAMES}
    for feed, name in BRONZE.items():
        if not store.exists(name):
            landed = none[feed].select("*", F.lit("").alias(CORRUPT), F.lit("").alias("source_file"), F.current_timestamp().alias("_ingested_at"))
            store.append(name, landed, "bronze", COMMENTS[name])
    customers = feeds.valid_customer_changes(none["customer_changes"]).select(*maintain.CUSTOMER_EVENT_COLUMNS)
    products = feeds.valid_product_changes(none["product_changes"]).select(*maintain.PRODUCT_EVENT_COLUMNS)
    tables = (
        (maintain.ITEMS, "order_item_id", orders.silver_order_items(feeds.valid_order_events(none["order_events"]))),
        (maintain.CUSTOMER_HISTORY, "customer_id", dimensions.customer_history(customers, keep_deletes=True)),
        (maintain.PRODUCT_HISTORY, "product_id", dimensions.product_history(products, keep_operation=True)),
    )
    for name, key, rows in tables:
        if not store.exists(name):
            store.write_buckets(name, rows, key, set(), "silver", COMMENTS[name])


def refresh_gold(store: TableStore, date_start: str = dimensions.DATE_SPINE_START, days: int = dimensions.DATE_SPINE_DAYS):
    """Recompute the rollup, dimensions, fact and monthly sales from stored silver tables."""
    items = maintain.read_items(store)
    base = OrderModel.from_silver(
        items, maintain.read_customer_history(store), maintain.read_product_history(store),
        date_start=date_start, date_days=days,
    )
    first = ["silver_orders", "dim_date", "dim_customer", "dim_product"]
    if store.exists("dim_date") and store.rows("dim_date") == days:
        first.remove("dim_date")
    store.write_together([(name, getattr(base, name), LAYERS[name], COMMENTS[name], TABLE_RULES.get(name, ())) for name in first])
    stored = OrderModel.from_silver(
        items, base.customer_history, base.product_history, date_start=date_start, date_days=days
    )
    stored.__dict__.update({name: store.read(name) for name in ("silver_orders", "dim_date", "dim_customer", "dim_product")})
    # Clustered by date key: a month's query then skips row groups by their min/max statistics.
    fact = stored.fact_order_items.sortWithinPartitions("order_date_key")
    store.write("fact_order_items", fact, "gold", COMMENTS["fact_order_items"])
    stored.__dict__["fact_order_items"] = store.read("fact_order_items")
    name = "monthly_product_sales"
    store.write(name, stored.monthly_product_sales, "gold", COMMENTS[name], TABLE_RULES[name])


def log_rules(store: TableStore) -> None:
    """Add this run's rule counts to the quality log.

    A feed's counts are those of all its bronze rows less what earlier runs
    logged, so a run that stopped before its log is made up for by the next one.
    The other tables count as this run wrote them.
    """
    tables = {**{feed: (BRONZE[feed], feeds.FEED_RULES[feed]) for feed in FEED_NAMES}, "orders": ("silver_orders", feeds.ORDER_RULES)}
    tables["monthly_product_sales"] = ("monthly_product_sales", feeds.MONTHLY_SALES_RULES)
    checks = [(dataset, table, rule) for dataset, (table, rules) in tables.items() for rule in rules]
    run = 1 + (store.rows(QUALITY_LOG) // len(checks) if store.exists(QUALITY_LOG) else 0)
    logged, rows, totals = store.rule_failures(QUALITY_LOG), [], []
    for dataset, table, rule in checks:
        failed = store.rule_failures(table).get(f"broken_{rule.name}", 0)
        counts = {"passed": store.rows(table) - failed, "failed": failed}
        if dataset in FEED_NAMES:
            this = (F.col("dataset") == dataset) & (F.col("rule") == rule.name)
            totals += [F.sum(F.when(this, F.col(c)).otherwise(0)).alias(f"{dataset}.{rule.name}.{c}") for c in counts]
            counts = {c: n - logged.get(f"{dataset}.{rule.name}.{c}", 0) for c, n in counts.items()}
        rows.append((run, dataset, rule.name, rule.severity, *counts.values()))
    log = store.spark.createDataFrame(rows, "run int, dataset string, rule string, severity string, passed bigint, failed bigint")
    store.append(QUALITY_LOG, log.coalesce(1), "quality", "Rows that passed and failed each quality rule, per refresh run.", found=totals)


def table_counts(store: TableStore) -> DataFrame:
    """Row count of every model table as it stands (histories without delete markers)."""
    counts = []
    for name in TABLES:
        if not store.exists(name):
            continue
        if name == "customer_history":
            n = maintain.read_customer_history(store).count()
        elif name == "product_history":
            n = maintain.read_product_history(store).count()
        else:
            n = store.rows(name)
        counts.append((name, int(n)))
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def layer_tags(store: TableStore) -> DataFrame:
    """Each written table's layer and description, as stored with it."""
    rows = [(name, *store.tags(name)) for name in TABLES if store.exists(name)]
    return store.spark.createDataFrame(rows, "table_name string, layer string, comment string")


def refresh_order_model(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    full: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the model from the landed feed folders to the gold tables; return table row counts."""
    store = TableStore(spark, warehouse_dir)
    checkpoint = f"{store.root}/_checkpoints/landed"
    files, landing = store.located(landing_dir)
    if files.exists(landing):  # before the first file lands there may be no folder
        stream = landed_lines(spark, landing_dir, max_files_per_trigger)
        run_batches(stream, _ingest_batch(store), checkpoint).awaitTermination()
    if full:
        _replay_silver(store)
    _add_missing_tables(store)
    refresh_gold(store)
    log_rules(store)
    return table_counts(store)


def read_gold(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The stored gold tables (and silver ones) by name, for reports over the warehouse.

    For example ``reports.product_sales_last_month(g["fact_order_items"], g["dim_date"],
    g["dim_product"], as_of)`` answers the best-seller question without refolding events.
    """
    store = TableStore(spark, warehouse_dir)
    tables = {name: store.read(name) for name in TABLES if store.exists(name)}
    if CUSTOMER_HISTORY_NAME in tables:
        tables[CUSTOMER_HISTORY_NAME] = maintain.read_customer_history(store)
    if PRODUCT_HISTORY_NAME in tables:
        tables[PRODUCT_HISTORY_NAME] = maintain.read_product_history(store)
    return tables


def quality_log(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Passes and failures of every rule, warnings included, in each refresh run: ``run, dataset, rule, severity, passed, failed``."""
    return TableStore(spark, warehouse_dir).read(QUALITY_LOG)


def quarantine(spark: SparkSession, warehouse_dir: str, feed: str) -> DataFrame:
    """Events of a feed that its drop rules kept out of silver, with the rules they broke."""
    return TableStore(spark, warehouse_dir).read(QUARANTINE[feed])
