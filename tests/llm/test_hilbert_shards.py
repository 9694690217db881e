"""The curve, the cut and how well shards can be skipped."""

from itertools import product

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm.hilbert_shards import assign_shards, curve_position
from tidemark.llm.queries import document_shards


def test_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2), (3, 3)):
        cells = sorted(product(range(2**bits), repeat=dims), key=lambda p: curve_position(p, bits))
        assert sorted(curve_position(p, bits) for p in cells) == list(range(2 ** (dims * bits)))
        assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in zip(cells, cells[1:], strict=False))


def test_shards_are_even_and_gapless(spark):
    for folder in ("sf0.01", "odd"):
        rows = document_shards(spark, data_dir(folder)).collect()
        largest = max(r["size"] for r in rows)
        by = {s: [r for r in rows if r.shard == s] for s in range(8)}
        sizes = [sum(r["size"] for r in g) for g in by.values()]
        assert sum(map(len, by.values())) == len(rows) == spark.read.parquet(data_dir(folder) + "/documents.parquet").count()
        assert max(sizes) - min(sizes) <= 2 * largest
        assert all(sorted(r.slot for r in g) == list(range(len(g))) for g in by.values())


def test_ranges_allow_skipping(spark):
    docs = spark.range(4096).select((F.col("id") % 64).alias("x"), F.floor(F.col("id") / 64).alias("y"), F.lit(1).alias("size"), "id")
    placed = assign_shards(docs, 8, ["x", "y"], "size", ["id"]).groupBy("shard").agg(*(f(c).alias(f.__name__ + c) for c in "xy" for f in (F.min, F.max)))
    areas = [(r.maxx - r.minx + 1) * (r.maxy - r.miny + 1) for r in placed.collect()]
    assert len(areas) == 8 and sum(areas) <= 1.5 * 4096


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumn("shard", F.lit("own")).withColumn("size", F.lit(1))
    assert assign_shards(docs, 3, ["text", "score", "doc_id"], "size", ["doc_id"]).groupBy("shard").count().orderBy("count").collect()[0][1] >= docs.count() // 3
    assert assign_shards(docs.limit(0), 3, ["text"], "size", ["doc_id"]).count() == 0


def test_columns_may_have_any_names(spark):
    docs = spark.range(100).selectExpr("id AS _curve", "id % 7 AS _range", "id + 1 AS _end", "'x' AS _cell", "id AS c0")
    placed = assign_shards(docs, 4, ["_curve", "_range"], "_end", ["c0"])
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert placed.drop("shard", "slot").exceptAll(docs).count() == 0 and placed.count() == 100
