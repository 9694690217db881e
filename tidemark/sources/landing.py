"""Landing a table of events as a feed folder of JSON-lines files.

Each distinct ``source_file`` becomes one newline-delimited JSON file at that
relative path, holding its rows in their table order. Rows are serialized on
the JVM (``to_json``; NULL fields are left out, text and numbers round-trip
exactly); executor tasks then write whole files, each task taking a share of
the files, created exclusively so an existing file is never overwritten. A
file's modification time is set to its ``landed_at``, so readers that order
files by time (Spark's file stream source does) take them in landing order
however the writes were scheduled. Empty inputs write nothing.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import sys
import uuid
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tidemark.functions.json_types import BOM
from tidemark.schemas import FEEDS, payload_fields

# Functions of this module run inside Python tasks; ship them by value so
# workers need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED = "source_file string, written boolean"
LANDED_COUNTS = "written boolean, files bigint"
FILES_PER_TASK = 2000
ROWS_PER_TASK = 200_000
WHOLE_FILES_CONF = "tidemark.ingest.wholeFiles"
WHOLE_FILES = "path string, modificationTime timestamp, length long, content binary"


def _local(path: str) -> str:
    """A path that tasks can open; other file systems are refused, not taken for a folder name."""
    if re.match("[A-Za-z][A-Za-z0-9+.-]+:", path) and not path.startswith("file:"):
        raise ValueError(f"landing needs a folder that every executor mounts, not {path}")
    return re.sub("^file:(//(?=/))?", "", path)


class _LandedFile:
    """A file written under a hidden name and published whole, unless the target exists."""

    def __init__(self, root: str, source_file: str, landed: float | None):
        self.source_file, self.landed = source_file, landed
        self.target = os.path.join(root, source_file)
        folder, name = os.path.split(self.target)
        os.makedirs(folder, exist_ok=True)
        self.hidden = os.path.join(folder, f".{name}.{uuid.uuid4().hex}")
        self.file = None if os.path.exists(self.target) else open(self.hidden, "xb")

    def write(self, lines: memoryview) -> None:
        if self.file:
            self.file.write(lines)

    def publish(self) -> tuple[str, bool]:
        if not self.file:
            return self.source_file, False
        self.file.close()
        if self.landed is not None:
            os.utime(self.hidden, (self.landed, self.landed))
        try:
            os.link(self.hidden, self.target)
        except FileExistsError:
            return self.source_file, False
        finally:
            os.unlink(self.hidden)
        return self.source_file, True


def _runs(names: pa.Array) -> Iterator[tuple[str, int, int]]:
    """Each run of equal names with its first row and the row after its last; rows without a name belong to no file."""
    encoded = names.dictionary_encode()
    codes = encoded.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    bounds = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]
    for start, end in pairwise(bounds):
        if start < end and codes[start] >= 0:
            yield encoded.dictionary[int(codes[start])].as_py(), start, end


def _write_files(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by file, so one file is open at a time, across batches.

        Lines end with their line feed and lie one after another in the batch, so a file's share is written at once.
        """
        current = None
        for batch in batches:
            done = []
            lines = batch.column("_line").cast(pa.large_binary())
            if lines.null_count:
                raise ValueError("a landed line has no text")
            _, offsets, data = lines.buffers()
            ends = np.frombuffer(offsets, dtype=np.int64)[lines.offset : lines.offset + len(lines) + 1]
            text = memoryview(data or b"")
            for source_file, start, end in _runs(batch.column("source_file")):
                if current is None or current.source_file != source_file:
                    if current:
                        done.append(current.publish())
                    current = _LandedFile(root, source_file, batch.column("_landed")[start].as_py())
                current.write(text[ends[start] : ends[end]])
            yield _published(done)
        if current:
            yield _published([current.publish()])

    return write


def _published(files: list[tuple[str, bool]]) -> pa.RecordBatch:
    names, written = [name for name, _ in files], [new for _, new in files]
    return pa.record_batch([pa.array(names, pa.string()), pa.array(written, pa.bool_())], names=["source_file", "written"])


def land_lines(lines: DataFrame, landing_dir: str, files_per_task: int = FILES_PER_TASK) -> DataFrame:
    """Write raw lines (``source_file``, ``line_no``, ``line``) as files, each in line order.

    Files get the current time; lines are written exactly as given.
    """
    rows = lines.select(
        F.col("line_no").cast("long").alias("_ord"),
        "source_file",
        F.lit(None).cast("long").alias("_landed"),
        F.col("line").alias("_line"),
    )
    return _write(rows, landing_dir, files_per_task)


def writing_tasks(files: int, rows: int, files_per_task: int = FILES_PER_TASK) -> int:
    """Tasks that write the files: neither many files nor many rows meet in one, however large the files grow."""
    return max(1, -(-files // files_per_task), min(files, -(-rows // ROWS_PER_TASK)))


def _write(rows: DataFrame, landing_dir: str, files_per_task: int) -> DataFrame:
    per_file = rows.groupBy("source_file").count()
    n_files, n_rows = per_file.agg(F.count(F.lit(1)), F.sum("count")).first()
    if n_files == 0:
        return rows.sparkSession.createDataFrame([], LANDED_COUNTS)
    parts = writing_tasks(n_files, n_rows, files_per_task)
    in_order = rows.repartition(parts, "source_file").sortWithinPartitions("source_file", "_ord")
    ended = in_order.select("source_file", "_landed", F.concat("_line", F.lit("\n")).alias("_line"))
    written = ended.mapInArrow(_write_files(_local(landing_dir)), LANDED)
    counts = written.groupBy("written").agg(F.count(F.lit(1)).alias("files")).collect()
    return rows.sparkSession.createDataFrame([(r["written"], r["files"]) for r in counts], LANDED_COUNTS)


def land_events(df: DataFrame, landing_dir: str, feed: str, files_per_task: int = FILES_PER_TASK) -> DataFrame:
    """Write ``df`` (payload fields, ``source_file``, ``landed_at``) under ``landing_dir``.

    Runs eagerly and returns the number of files written and of files left
    alone because they already existed.
    """
    fields = payload_fields(feed)
    rows = df.select(
        F.monotonically_increasing_id().alias("_ord"),
        "source_file",
        F.unix_seconds("landed_at").alias("_landed"),
        F.to_json(F.struct(*fields)).alias("_line"),
    )
    return _write(rows, landing_dir, files_per_task)


def relative_source(feed: str) -> F.Column:
    """The landed file's path relative to the landing folder (``{feed}/...``)."""
    return F.concat(F.lit(f"{feed}/"), F.substring_index(F.col("_metadata.file_path"), f"/{feed}/", -1))


def landed_text(spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str, *columns: F.Column) -> DataFrame:
    """The lines of every file under ``path`` as ``value``, without empty ones, after ``columns`` of the files.

    Files are read whole and then cut into lines. Spark's line readers copy all
    of Hadoop's settings for each file they open, which takes several times as
    long as reading a small one. A whole file has to fit into a task's memory
    and must not be compressed; for other feeds, ``tidemark.ingest.wholeFiles``
    set to false reads line by line.
    """
    reader = reader.option("recursiveFileLookup", "true")
    if spark.conf.get(WHOLE_FILES_CONF, "true") == "true":
        text = F.replace(F.ltrim(F.col("content").cast("string"), F.lit(BOM)), F.lit("\r"), F.lit("\n"))
        # Columns of the file are computed before its lines, once for all of them.
        texts = reader.format("binaryFile").schema(WHOLE_FILES).load(path).select(*columns, text.alias("value"))
        lines = texts.withColumn("value", F.explode(F.split("value", "\n")))
    else:
        lines = reader.format("text").load(path).select(*columns, "value")
    return lines.filter(F.col("value") != "")


def parsed(lines: DataFrame, schema: StructType) -> DataFrame:
    """``lines`` with the fields of ``schema`` in place of ``value``; a line that is no record has none of them, a blank one is left out."""
    others = [c for c in lines.columns if c != "value"]
    return lines.filter(F.trim("value", F.lit(" \t")) != "").select(*others, F.from_json("value", schema).alias("_record")).select("_record.*", *others)


def read_landed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """The landed lines read back with the declared schema: ``source_file`` plus payload."""
    lines = landed_text(spark, spark.read, f"{landing_dir.rstrip('/')}/{feed}", relative_source(feed).alias("source_file"))
    return parsed(lines, FEEDS[feed]).select("source_file", *payload_fields(feed))


def land_snapshot_changes(changes: DataFrame, landing_dir: str, at, feed: str = "customer_changes") -> DataFrame:
    """Land an initial change feed (e.g. from ``snapshot_to_changes``) as one file stamped ``at``.

    Nothing is written for an empty snapshot.
    """
    when = at if isinstance(at, dt.datetime) else dt.datetime.fromisoformat(str(at))
    when = when.replace(tzinfo=dt.timezone.utc) if when.tzinfo is None else when.astimezone(dt.timezone.utc)
    name = f"{feed}/{when:%Y-%m-%d}/{when:%H%M}-snapshot.json"
    text = changes.withColumns(
        {
            "change_time": F.lit(when.isoformat()),
            "source_file": F.lit(name),
            "landed_at": F.lit(when).cast("timestamp"),
        }
    )
    return land_events(text, landing_dir, feed)
