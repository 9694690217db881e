"""Ingestion that widens the bronze schema when landed lines bring new fields.

The feed folder is read as a text stream, so no schema is fixed when the
stream starts. Each micro-batch first looks for top-level fields its lines
hold that the stored schema lacks (``detect_schema_drift``), adds them as
nullable text columns, as later lines may hold values of another type, then parses the batch with the widened
schema and appends it. Parts written earlier simply read NULL for the new
columns, and a field is never dropped from a file taken after it appears. A
restart continues from the checkpoint with the schema stored so far.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.schemas import FEEDS
from tidemark.sources.ingest import landed_stream, run_batches
from tidemark.sources.landing import relative_source
from tidemark.sources.lines import detect_schema_drift, evolve_schema, parse_lines
from tidemark.sources.store import TableStore


def stored_schema(store: TableStore, name: str, feed: str) -> StructType:
    """The bronze payload schema as last widened (the declared one at first)."""
    latest = store.latest(name)
    if latest is None:
        return FEEDS[feed]
    full = StructType.fromJson(json.loads(latest["schema"]))
    return StructType([f for f in full.fields if f.name not in ("source_file", "line_no", "_ingested_at", "corrupt_record")])


def ingest_evolving(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    feed: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Ingest a feed folder into an append-only bronze table whose schema grows with the data."""
    store = TableStore(spark, target_dir)
    name = f"bronze_{feed}"
    files = f"{landing_dir.rstrip('/')}/{feed}"
    lines = landed_stream(spark, files, relative_source(feed).alias("source_file"), max_files_per_trigger=max_files_per_trigger)
    lines = lines.select(F.lit(feed).alias("feed"), "source_file", F.lit(0).alias("line_no"), F.col("value").alias("line"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch(name):
            return
        batch = batch.persist()
        schema = stored_schema(store, name, feed)
        drift = detect_schema_drift(batch, {feed: schema}).collect()
        if drift:
            known = set(schema.fieldNames())
            schema = StructType([f if f.name in known else StructField(f.name, StringType()) for f in evolve_schema(schema, drift)])
        parsed = parse_lines(batch, feed, schema).drop("line_no").withColumn("_ingested_at", F.current_timestamp())
        store.append(name, parsed, "bronze", f"Landed {feed} lines, schema widened as new fields appear.", batch_id)
        batch.unpersist()

    query = run_batches(lines, handle, f"{store.root}/_checkpoints/{name}", available_now)
    if available_now:
        query.awaitTermination()
    return query


def read_evolving(spark: SparkSession, target_dir: str, feed: str) -> DataFrame:
    return TableStore(spark, target_dir).read(f"bronze_{feed}")
