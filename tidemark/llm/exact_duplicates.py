"""Exact duplicates, blanks aside, with a Bloom filter in front of the shuffle.

The first pass counts how many texts fall on each cell of a Bloom filter and
keeps the cells hit more than once; only cell numbers are shuffled. The second
pass tests every text against them: a text with a cell of its own cannot have a
copy and passes straight through, and only the others are grouped by digest.
The filter is broadcast, so its size is bounded; past that bound more texts
without a copy are grouped too, and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS_PER_TEXT = 16
MAX_CELLS = 2**30
"""The largest filter: 128 MB to broadcast."""
HASHES = 2
BLANKS = (" ", "\t", "\n", "\x0b", "\f", "\r")


def without_blanks(text: str | Column) -> Column:
    """The text without ASCII blanks; null counts as empty."""
    out = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    for blank in BLANKS:
        out = F.replace(out, F.lit(blank), F.lit(""))
    return out


def cell_of(number: int, cells: int) -> Column:
    return F.pmod(F.xxhash64("_hash", F.lit(number)), F.lit(cells)) + 1


def repeated_cells(hashed: DataFrame, cells: int) -> DataFrame:
    """The filter's cells that several texts hit, as bitmaps: ``_block, _bits``."""
    hits = hashed.select(F.explode(F.array(*(cell_of(i, cells) for i in range(HASHES)))).alias("cell"))
    return bitmaps_of(hits.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1"))


def bitmaps_of(hits: DataFrame) -> DataFrame:
    """The column ``cell`` as bitmaps: ``_block, _bits``."""
    return hits.groupBy(F.bitmap_bucket_number("cell").alias("_block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("_bits"))


def _has_bit(bits: Column, cell: Column) -> Column:
    place = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))


def split_by_filter(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: texts that surely have no copy, and all others."""
    rows = docs.select(F.count("*")).first()[0]
    cells = min(MAX_CELLS, 1 << max(15, (CELLS_PER_TEXT * rows - 1).bit_length()))
    hashed = docs.withColumn("_hash", F.xxhash64(without_blanks(text)))
    bitmaps = F.broadcast(repeated_cells(hashed.select("_hash"), cells))
    single, shared = split_by_bitmaps(hashed, bitmaps, cells)
    return single.select(*docs.columns), shared.select(*docs.columns)


def split_by_bitmaps(hashed: DataFrame, bitmaps: DataFrame, cells: int) -> tuple[DataFrame, DataFrame]:
    """Rows with a cell of their ``_hash`` outside the bitmaps, and all others."""
    tested, every = hashed, F.lit(True)
    for i in range(HASHES):
        named = bitmaps.select(F.col("_block").alias(f"_block{i}"), F.col("_bits").alias(f"_bits{i}"))
        tested = tested.join(named, F.bitmap_bucket_number(cell_of(i, cells)) == F.col(f"_block{i}"), "left")
        every = every & _has_bit(F.col(f"_bits{i}"), cell_of(i, cells))
    return tested.filter(~every).select(*hashed.columns), tested.filter(every).select(*hashed.columns)


def _rank(text: str, key: str) -> list[Column]:
    """Longest original text first, then smallest key; a null key comes last."""
    return [F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("chars"), F.col(key).isNotNull().alias("named"), F.bitwise_not(F.col(key)).alias("order")]


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each text, blanks aside: the longest original, then the smallest key.

    All columns are kept. Null and empty texts are equal to each other. Of rows
    that repeat in full, one stays. Columns may have any names.
    """
    names = docs.columns
    # Numbered while working, so that no column clashes with those added here.
    docs = docs.toDF(*(f"c{i}" for i in range(len(names))))
    text, key = (f"c{names.index(c)}" for c in (text, key))
    single, shared = split_by_filter(docs, text)
    row = F.struct(*(F.col(c) for c in docs.columns))
    best = shared.groupBy(F.sha2(without_blanks(text), 256).alias("_digest"))
    best = best.agg(F.max_by(row, F.struct(*_rank(text, key), F.col(text))).alias("_row"))
    return single.unionByName(best.select("_row.*")).toDF(*names)


def copy_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For each row: which row of its text stays (``keep_id``), the number of
    rows with that text, whether this one is kept, and the text's digest.

    Exactly one row of each text is kept, also when whole rows repeat.
    """
    digest = F.sha2(without_blanks(text), 256).alias("text_sha256")
    single, shared = split_by_filter(docs.select(key, text), text)
    single = single.select(key, F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest)
    rows = shared.select(key, digest, F.struct(*_rank(text, key)).alias("rank")).groupBy(key, "text_sha256", "rank").agg(F.count("*").alias("repeats"))
    groups = rows.groupBy("text_sha256").agg(F.max(F.struct("rank", key)).alias("best"), F.sum("repeats").alias("group_size"))
    rows = rows.join(groups, "text_sha256").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))))
    kept = (F.col("rank") == F.col("best.rank")) & (F.col("copy") == 1)
    return single.unionByName(rows.select(key, F.col(f"best.{key}").alias("keep_id"), "group_size", F.coalesce(kept, F.lit(False)).alias("kept"), "text_sha256"))
