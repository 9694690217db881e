"""Audits of the feeds, the histories and the star schema's keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import surrogate_key, to_price, utc_date
from tidemark.operators.audits import duplicate_counts, lag_band, late_events, overlapping_pairs
from tidemark.operators.changes import END, scd1
from tidemark.operators.joins import hot_keys
from tidemark.operators.quality import failed_rules, rejected
from tidemark.plans import feeds
from tidemark.plans.dimensions import CUSTOMER_DELETE, CUSTOMER_TIE_BREAK, PRODUCT_TIE_BREAK
from tidemark.schemas import FEED_KEYS, payload_fields

FEED_NAMES = ("order_events", "customer_changes", "product_changes")


def landing_lag_report(bronze: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and band of ``landed_at`` minus the parsed event or change time."""
    parts = []
    for feed in FEED_NAMES:
        seq = FEED_KEYS[feed][1]
        typed = feeds.TYPED[feed](bronze[feed])
        lag = F.unix_micros("landed_at") - F.unix_micros(seq)
        parts.append(typed.select(F.lit(feed).alias("feed"), lag_band(lag).alias("band")))
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("feed", "band").agg(F.count(F.lit(1)).alias("rows"))


def ingested_file_log(bronze: dict[str, DataFrame]) -> DataFrame:
    """Per feed and landed file: its landing time, rows and rows passing the drop rules."""
    parts = []
    for feed in FEED_NAMES:
        typed = feeds.TYPED[feed](bronze[feed])
        ok = F.lit(True)
        for rule in feeds.drop_rules(feed):
            ok = ok & rule.holds()
        parts.append(
            typed.groupBy("source_file").agg(
                F.min("landed_at").alias("landed_at"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(ok).alias("valid_rows"),
            ).select(F.lit(feed).alias("feed"), "source_file", "landed_at", "rows", "valid_rows")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def duplicate_event_audit(bronze: dict[str, DataFrame]) -> DataFrame:
    """Repeated deliveries per feed: copies within a file and payloads landed again."""
    parts = [
        duplicate_counts(bronze[feed], payload_fields(feed)).select(F.lit(feed).alias("feed"), "*")
        for feed in FEED_NAMES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def late_event_audit(valid: dict[str, DataFrame]) -> DataFrame:
    """Per feed and landing day: valid events, and those landed after a later event of their key."""
    parts = []
    for feed in FEED_NAMES:
        key, seq = FEED_KEYS[feed]
        flagged = late_events(valid[feed].select(key, seq, "landed_at"), key, seq)
        parts.append(
            flagged.groupBy(utc_date("landed_at").alias("landing_date")).agg(
                F.count(F.lit(1)).alias("events"), F.count_if("_late").alias("late_events")
            ).select(F.lit(feed).alias("feed"), "landing_date", "events", "late_events")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def surrogate_key_map(valid: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL customer and product id the validated feeds mention, with its key."""
    customers = (
        valid["order_events"].select("customer_id").unionByName(valid["customer_changes"].select("customer_id"))
    )
    products = valid["order_events"].select("product_id").unionByName(valid["product_changes"].select("product_id"))
    ids = customers.select(F.lit("customer").alias("entity"), F.col("customer_id").alias("business_id")).unionByName(
        products.select(F.lit("product").alias("entity"), F.col("product_id").alias("business_id"))
    )
    ids = ids.filter(F.col("business_id").isNotNull()).distinct()
    return ids.withColumn("surrogate_key", surrogate_key("business_id"))


def fact_orphan_keys(
    items: DataFrame,
    customer_hist: DataFrame,
    product_hist: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Ids that current items reference but the current dimensions lack, with the reason."""

    def orphans(entity: str, id_col: str, hist: DataFrame, dim: DataFrame) -> DataFrame:
        refs = items.groupBy(id_col).agg(F.count(F.lit(1)).alias("items"))
        missing = refs.join(dim.select(id_col), id_col, "left_anti")
        known = hist.select(id_col).distinct().withColumn("_known", F.lit(True))
        tagged = missing.join(known, id_col, "left")
        reason = (
            F.when(F.col(id_col).isNull(), F.lit("null"))
            .when(F.col("_known"), F.lit("deleted"))
            .otherwise(F.lit("unknown"))
        )
        return tagged.select(
            F.lit(entity).alias("entity"), F.col(id_col).alias("business_id"), reason.alias("reason"), "items"
        )

    return orphans("customer", "customer_id", customer_hist, customers).unionByName(
        orphans("product", "product_id", product_hist, products)
    )


def _latest_events(valid: DataFrame, key: str, tie_break: tuple[str, ...], delete_when: str | None) -> DataFrame:
    """Each key's latest surviving change, by the same order and ties as the history."""
    is_delete = F.coalesce(F.expr(delete_when), F.lit(False)) if delete_when else F.lit(False)
    rows = valid.withColumn("_is_delete", is_delete)
    cols = [key, "change_time", "_is_delete", *tie_break]
    return scd1(rows.select(*cols), [key], "change_time", ["_is_delete", *tie_break], cols)


def history_audit_one(
    entity: str, history: DataFrame, valid: DataFrame, key: str, values: tuple[str, ...], tie_break, delete_when
) -> DataFrame:
    """One entity's audit, built from per-key facts joined on the key and summed once."""
    per_key = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("_versions"), F.count_if(F.col(END).isNull()).alias("_open")
    )
    pairs = overlapping_pairs(history, key, hot_keys(history, key))
    latest = _latest_events(valid, key, tie_break, delete_when)
    opened = history.filter(F.col(END).isNull()).select(key, *[F.col(c).alias(f"_o_{c}") for c in values])
    opened = opened.withColumn("_has_open", F.lit(True))
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    has_open = F.coalesce(F.col("_has_open"), F.lit(False))
    deleted = F.coalesce(F.col("_is_delete"), F.lit(False))
    bad = (deleted & has_open) | (~deleted & (~has_open | ~same))
    mismatch = latest.join(opened, key, "full").groupBy(key).agg(F.max(bad).alias("_bad"))
    facts = per_key.join(pairs, key, "left").join(mismatch, key, "full")
    return facts.agg(
        F.count_if(F.col("_versions").isNotNull()).alias("keys"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("versions"),
        F.count_if(F.col("_open") > 0).alias("open_keys"),
        F.coalesce(F.sum("overlapping_pairs"), F.lit(0)).cast("long").alias("overlapping_pairs"),
        F.count_if(F.col("_open") > 1).alias("multi_open_keys"),
        F.count_if(F.coalesce(F.col("_bad"), F.lit(False))).alias("current_mismatches"),
    ).select(
        F.lit(entity).alias("entity"),
        "keys",
        "versions",
        "open_keys",
        "overlapping_pairs",
        "multi_open_keys",
        "current_mismatches",
    )


def history_audit(
    customer_hist: DataFrame, product_hist: DataFrame, valid_customers: DataFrame, valid_products: DataFrame
) -> DataFrame:
    """Laws of both histories: no overlaps, at most one open version, current state right."""
    customers = history_audit_one(
        "customer",
        customer_hist,
        valid_customers,
        "customer_id",
        ("name", "email", "region"),
        CUSTOMER_TIE_BREAK,
        CUSTOMER_DELETE,
    )
    products = history_audit_one(
        "product",
        product_hist,
        valid_products,
        "product_id",
        ("product_name", "category", "list_price"),
        PRODUCT_TIE_BREAK,
        None,
    )
    return customers.unionByName(products)


def rejected_order_events(bronze: DataFrame) -> DataFrame:
    """Order events the drop rules remove, with the rules each broke (text as landed)."""
    cols = [*payload_fields("order_events"), "source_file", "landed_at"]
    return rejected(bronze.select(*cols), feeds.drop_rules("order_events"))


def rejected_change_events(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product change events the drop rules remove, with the rules each broke."""
    def part(feed: str, bronze: DataFrame, key: str) -> DataFrame:
        rules = feeds.drop_rules(feed)
        checked = bronze
        if feed == "product_changes":
            checked = bronze.withColumn("list_price", to_price("list_price"))
        out = checked.withColumn("failed_rules", failed_rules(rules)).filter(F.size("failed_rules") > 0)
        return out.select(
            F.lit(feed).alias("feed"),
            F.col(key).alias("entity_id"),
            "operation",
            "change_time",
            "source_file",
            "landed_at",
            "failed_rules",
        )

    return part("customer_changes", customers, "customer_id").unionByName(
        part("product_changes", products, "product_id")
    )

