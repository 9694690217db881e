"""A folder of versioned Parquet tables that writers never delete or overwrite.

Layout under ``root``::

    {table}/_commits/{seq}/record.json     one commit record per version
    {table}/v{seq}-{id}/...                the data the commit points to

A write puts its data in a new version folder, runs the table's fail rules
on what it wrote, and only then adds the commit record. Readers follow the
latest commit, so they never see a half-written or rejected version, and a
rule violation leaves the previous contents in place. A commit record also
carries the table's layer and description, which readers get back unchanged,
and what the table's quality rules found.

Keyed tables maintained incrementally are stored bucketed by
``pmod(xxhash64(key), buckets)``: a merge rewrites only the buckets its
batch touches, and the commit maps every bucket to the version folder that
last wrote it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators.quality import Rule, failures, stop_if_broken

COMMIT_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("version", StringType()),
        StructField("layer", StringType()),
        StructField("comment", StringType()),
        StructField("kind", StringType()),
        StructField("key", StringType()),
        StructField("buckets", StringType()),
        StructField("schema", StringType()),
        StructField("rows", LongType()),
        StructField("batch_id", LongType()),
        StructField("batch_rows", LongType()),
        StructField("rules", StringType()),
    ]
)
RECORD = "record.json"
BUCKET = "_bucket"
DEFAULT_BUCKETS = 64
BUCKETS_CONF = "tidemark.store.buckets"


def _widest(old: StructType | None, new: StructType) -> StructType:
    """``old`` plus any columns only ``new`` has (appended parts may add columns)."""
    if old is None:
        return new
    names = set(old.fieldNames())
    return StructType(old.fields + [f for f in new.fields if f.name not in names])


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS)))
        self._known: dict[str, list[dict]] = {}
        self._loaded = False
        self._loading = Lock()

    # commit log
    def _commits(self, name: str) -> list[dict]:
        """The table's commit records, read once per store object and kept up to date by its writes.

        Two writers cannot both add the same commit (its folder is created
        only if absent), so a stale view makes a writer fail, never overwrite.
        """
        with self._loading:
            if not self._loaded:
                self._load()
        return self._known.setdefault(name, [])

    def located(self, path: str):
        """A path and the file system that holds it."""
        at = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return at.getFileSystem(self.spark._jsc.hadoopConfiguration()), at

    def _names(self, path: str) -> list[str]:
        files, at = self.located(path)
        return [f.getPath().getName() for f in files.listStatus(at)] if files.exists(at) else []

    def _load(self) -> None:
        """Read the latest commit record of every table under the root.

        Older commits are listed but not read, so loading stays quick however
        many a long-running stream has made.
        """
        for name in self._names(self.root):
            complete = (seq for seq in sorted(self._names(f"{self.root}/{name}/_commits"), reverse=True) if RECORD in self._names(f"{self.root}/{name}/_commits/{seq}"))
            newest = next(complete, None)
            if newest:
                files, at = self.located(f"{self.root}/{name}/_commits/{newest}/{RECORD}")
                stream = files.open(at)
                text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
                stream.close()
                self._known[name] = [json.loads(text)]
        self._loaded = True

    def latest(self, name: str) -> dict | None:
        commits = self._commits(name)
        return commits[-1] if commits else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def last_batch(self, name: str) -> int:
        """The greatest stream batch id committed to ``name`` (-1 if none)."""
        ids = [c["batch_id"] for c in self._commits(name) if c["batch_id"] is not None]
        return max(ids) if ids else -1

    def _commit(self, name: str, record: dict) -> dict:
        row = {f.name: record.get(f.name) for f in COMMIT_SCHEMA.fields}
        known = self._commits(name)
        folder = f"{self.root}/{name}/_commits/{row['seq']:010d}"
        files, at = self.located(f"{folder}/{RECORD}")
        # Written beside and renamed, so that readers never see half a record.
        _, draft = self.located(f"{folder}/_{uuid.uuid4().hex}")
        stream = files.create(draft, False)
        stream.write(bytearray(json.dumps(row).encode()))
        stream.close()
        if files.exists(at) or not files.rename(draft, at):
            raise FileExistsError(f"another writer has committed {folder}")
        known.append(row)
        return row

    def _next(self, name: str) -> tuple[int, str]:
        prev = self.latest(name)
        seq = (prev["seq"] + 1) if prev else 1
        return seq, f"{self.root}/{name}/v{seq:010d}-{uuid.uuid4().hex[:8]}"

    # whole-table versions
    def stage(self, name: str, df: DataFrame, layer: str, comment: str, rules: Sequence[Rule] = (), batch_id: int | None = None) -> dict:
        """Write a new version of ``name`` that readers do not see yet, and count what its rules find.

        Raises ``ExpectationFailed`` if a rule of severity ``fail`` is broken.
        """
        seq, version = self._next(name)
        seen = Observation(f"{name}-{seq}")
        df.observe(seen, F.count(F.lit(1)).alias("rows"), *failures(rules)).write.mode("errorifexists").parquet(version)
        found = seen.get
        report = {k: int(n) for k, n in found.items() if k != "rows"}
        stop_if_broken(name, rules, report)
        return dict(
            seq=seq,
            version=version,
            layer=layer,
            comment=comment,
            kind="snapshot",
            schema=df.schema.json(),
            rows=int(found["rows"]),
            batch_id=batch_id,
            rules=json.dumps(report),
        )

    def write(self, name: str, df: DataFrame, layer: str, comment: str, rules: Sequence[Rule] = (), batch_id: int | None = None) -> dict:
        """Write a new version of ``name``; commit it only if every fail rule holds on it."""
        return self._commit(name, self.stage(name, df, layer, comment, rules, batch_id))

    def write_together(self, tables: Sequence[tuple[str, DataFrame, str, str, Sequence[Rule]]]) -> None:
        """Write tables that do not depend on each other at the same time, and commit them in the given order.

        If one breaks a fail rule, none from it on is committed.
        """
        with ThreadPoolExecutor(max(1, len(tables))) as pool:
            staged = [(table[0], pool.submit(self.stage, *table)) for table in tables]
            for name, record in staged:
                self._commit(name, record.result())

    def rule_failures(self, name: str) -> dict[str, int]:
        """Rows that break each rule: of the table as last written, or of all rows ever appended."""
        return json.loads((self.latest(name) or {}).get("rules") or "{}")

    def read(self, name: str) -> DataFrame:
        c = self.latest(name)
        if c is None:
            raise FileNotFoundError(f"no table {name} under {self.root}")
        schema = StructType.fromJson(json.loads(c["schema"]))
        if c["kind"] == "snapshot":
            return self.spark.read.schema(schema).parquet(c["version"]) if c["rows"] else self._empty(schema)
        if c["kind"] == "parts":
            return self.spark.read.schema(schema).parquet(*self._parts(name)) if c["rows"] else self._empty(schema)
        return self._read_buckets(c, schema, None)

    # append-only tables
    def _parts(self, name: str) -> list[str]:
        """Every version folder of an append-only table that holds rows."""
        records = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/{name}/_commits/*/{RECORD}")
        return [r.version for r in records.filter("batch_rows > 0").select("version").collect()]

    def append(self, name: str, df: DataFrame, layer: str, comment: str, batch_id: int | None = None, found: Sequence[Column] = (), stored: str = "*") -> dict:
        """Add ``df``'s rows as a new part of an append-only table.

        With a ``batch_id`` at or below the last one committed the call does
        nothing, so a replayed stream batch is appended once. ``found`` are
        counts to observe while writing, each named by its alias; their totals
        over all parts are committed with the rows. ``stored`` selects what is
        kept of ``df`` after that.
        """
        prev = self.latest(name)
        if batch_id is not None and prev is not None and batch_id <= self.last_batch(name):
            return prev
        seq, version = self._next(name)
        seen = Observation(f"{name}-{seq}")
        df = df.observe(seen, F.count(F.lit(1)).alias("rows"), *found).select(stored)
        df.write.mode("errorifexists").parquet(version)
        counts = dict(seen.get)
        added, before = int(counts.pop("rows")), self.rule_failures(name)
        record = dict(
            seq=seq,
            version=version,
            layer=layer,
            comment=comment,
            kind="parts",
            schema=_widest(StructType.fromJson(json.loads(prev["schema"])) if prev else None, df.schema).json(),
            rows=(prev["rows"] if prev else 0) + added,
            batch_rows=added,
            batch_id=batch_id,
            rules=json.dumps({k: int(n) + before.get(k, 0) for k, n in counts.items()}),
        )
        return self._commit(name, record)

    def rows(self, name: str) -> int:
        return int(self.latest(name)["rows"])

    def tags(self, name: str) -> tuple[str, str]:
        c = self.latest(name)
        return c["layer"], c["comment"]

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # bucketed keyed tables
    @staticmethod
    def _mapping(c: dict | None) -> dict[int, tuple[str, int]]:
        """Bucket -> (version folder holding it, its rows)."""
        return {int(b): (v, n) for b, (v, n) in json.loads(c["buckets"]).items()} if c else {}

    def _read_buckets(self, c: dict, schema: StructType, only: set[int] | None) -> DataFrame:
        mapping = self._mapping(c)
        paths = [f"{v}/{BUCKET}={b}" for b, (v, _) in sorted(mapping.items()) if only is None or b in only]
        if not paths:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_buckets(self, name: str, schema: StructType, only: set[int]) -> DataFrame:
        """The rows of the given buckets (an empty frame of ``schema`` when the table is new)."""
        c = self.latest(name)
        if c is None:
            return self._empty(schema)
        return self._read_buckets(c, StructType.fromJson(json.loads(c["schema"])), only)

    def write_buckets(
        self,
        name: str,
        df: DataFrame,
        key: str,
        touched: set[int],
        layer: str,
        comment: str,
        batch_id: int | None = None,
    ) -> dict:
        """Replace the contents of the ``touched`` buckets of ``name`` with ``df``'s rows.

        ``df`` must hold exactly the rows of those buckets; other buckets keep
        the version they had.
        """
        prev = self.latest(name)
        mapping = self._mapping(prev)
        seq, version = self._next(name)
        # A bucket's rows are brought together first, so it gets few files; adaptive execution splits large ones.
        tagged = df.withColumn(BUCKET, bucket_of(key, self.buckets)).hint("rebalance", F.col(BUCKET))
        tagged.write.mode("errorifexists").partitionBy(BUCKET).parquet(version)
        written = self.spark.read.schema(tagged.schema).parquet(version)
        present = {r[BUCKET]: r["count"] for r in written.groupBy(BUCKET).count().collect()}
        for b in touched:
            mapping.pop(b, None)
        for b, n in present.items():
            mapping[b] = (version, int(n))
        record = dict(
            seq=seq,
            version=version,
            layer=layer,
            comment=comment,
            kind="buckets",
            key=key,
            buckets=json.dumps({str(b): list(vn) for b, vn in sorted(mapping.items())}),
            schema=df.schema.json(),
            rows=sum(n for _, n in mapping.values()),
            batch_id=batch_id,
        )
        return self._commit(name, record)

    def bucket_rows(self, name: str, buckets: set[int]) -> int:
        """Rows stored in the given buckets, from the commit record (no scan)."""
        mapping = self._mapping(self.latest(name))
        return sum(n for b, (_, n) in mapping.items() if b in buckets)

    def touched_buckets(self, df: DataFrame, key: str) -> set[int]:
        """Buckets holding the keys of ``df`` (at most ``buckets`` values)."""
        rows = df.select(bucket_of(key, self.buckets).alias("b")).distinct().collect()
        return {r["b"] for r in rows}
