"""Incremental ingestion of landed JSON files into append-only bronze tables.

Spark's file stream source lists the feed folder, takes only files its
checkpoint has not seen (oldest modification time first), and the Parquet
sink commits each micro-batch through its metadata log, so a batch cut off
by a crash is neither lost nor doubled. ``trigger(availableNow=True)`` makes
each run take everything landed so far and stop: a rerun with no new files
adds nothing, and files landed later are taken by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tidemark.schemas import FEEDS
from tidemark.sources.landing import landed_text, parsed, relative_source

# Files are taken by modification time, which landing sets to landed_at; a
# long age limit keeps older landed files eligible on the first run.
MAX_FILE_AGE = "36500d"
MAX_FILES = 200_000
"""Files that a batch takes at most unless told otherwise; the driver holds a record of each."""
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
JSON_FILTERS_CONF = "spark.sql.json.filterPushdown.enabled"
IGNORE_HOSTS_CONF = "spark.sql.sources.ignoreDataLocality"
LISTING_CACHE_CONF = "spark.sql.hive.filesourcePartitionFileCacheSize"


def suit_small_files(spark: SparkSession) -> None:
    """Settings for feeds of very many small files, where the session has none of its own.

    * Feeds land in a folder per day. By default every trigger lists each of them
      in a task of its own, which takes longer than the batch once years of days
      have landed.
    * By default a task reads 32 small files at most, so a large batch has
      thousands of tasks, whose records fill the driver's memory.
    * Filters that reach the JSON reader are compiled anew for each file, which
      takes many times as long as reading it.
    * Listings carry the hosts of each file's blocks, which take more room than
      the rest. Small files gain nothing from them.
    * Spark keeps listings for later reads, but a stream takes each file once.

    Streams read the settings in every trigger, so they stay set.
    """
    settings = {
        LISTING_TASKS_CONF: str(2 * spark.sparkContext.defaultParallelism),
        OPEN_COST_CONF: str(256 * 1024),
        JSON_FILTERS_CONF: "false",
        IGNORE_HOSTS_CONF: "true",
        LISTING_CACHE_CONF: "0",
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def landed_stream(spark: SparkSession, path: str, *columns: F.Column, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of files as they land under ``path``, as ``value`` after ``columns`` of the files."""
    suit_small_files(spark)
    files = str(max_files_per_trigger or MAX_FILES)
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", files)
    return landed_text(spark, reader, path, *columns)


def feed_stream(
    spark: SparkSession,
    landing_dir: str,
    feed: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    with_landed_at: bool = False,
) -> DataFrame:
    """A streaming DataFrame of a feed's landed lines with the declared schema.

    Adds ``source_file`` (path relative to the landing folder) and, when
    asked, ``landed_at`` (the file's modification time).
    """
    columns = [relative_source(feed).alias("source_file")]
    if with_landed_at:
        columns.append(F.col("_metadata.file_modification_time").alias("landed_at"))
    lines = landed_stream(spark, f"{landing_dir.rstrip('/')}/{feed}", *columns, max_files_per_trigger=max_files_per_trigger)
    return parsed(lines, schema or FEEDS[feed])


def start_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    feed: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the feed's ingestion into ``bronze_dir``: payload, ``source_file``, ``_ingested_at``."""
    stream = feed_stream(spark, landing_dir, feed, schema, max_files_per_trigger)
    stamped = stream.withColumn("_ingested_at", F.current_timestamp())
    writer = stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start(bronze_dir)


def ingest_feed(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    checkpoint_dir: str,
    feed: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """One triggered run: take every file not yet ingested, append it to bronze, stop."""
    start_bronze(spark, landing_dir, bronze_dir, checkpoint_dir, feed, schema, max_files_per_trigger).awaitTermination()


def read_bronze(spark: SparkSession, bronze_dir: str, feed: str, schema: StructType | None = None) -> DataFrame:
    """The bronze table as a batch DataFrame (only committed files, via the sink's log)."""
    fields = (schema or FEEDS[feed]).fieldNames()
    df = spark.read.option("mergeSchema", "true").parquet(bronze_dir)
    return df.select(*fields, "source_file", "_ingested_at")


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start ``stream`` with ``handler(batch, batch_id)`` run on every micro-batch."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def bronze_stream(spark: SparkSession, bronze_dir: str, feed: str, schema: StructType | None = None) -> DataFrame:
    """A bronze table's new rows as a stream (the Parquet sink's log lists committed files)."""
    fields = list((schema or FEEDS[feed]).fields)
    full = StructType(fields + [StructField("source_file", StringType()), StructField("_ingested_at", TimestampType())])
    return spark.readStream.schema(full).parquet(bronze_dir)
