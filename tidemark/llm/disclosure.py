"""Remove personal data, and the words that give it away.

Patterns find e-mail and IP addresses, card and phone numbers. Words that stand
near one of them may reveal it even after it is gone: the corpus tells how
strongly, as the mutual information of word and entity over the entity's own
information. It nears 1 when the word never occurs without the entity, the more
texts show it the closer, and falls as the word turns up elsewhere. Words above
one threshold are generalised, words above a higher one removed, wherever they
stand in any text.

Everything here is built-in column functions. A pattern's positions come from
the lengths of its matches and of the text between them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.exact_duplicates import CELLS_PER_TEXT, HASHES, MAX_CELLS, bitmaps_of, cell_of, split_by_bitmaps, split_by_filter
from tidemark.session import run_dir

# Each pattern starts where no shorter start could match, and never backs off
# (++), so long runs of its characters take linear time.
_MAIL = "A-Za-z0-9._%+-"
#: kind -> pattern, in the order in which spans with the same start are listed.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

REACH = 40
"""Characters on either side of an entity, up to the next one of its kind, in which a word counts as near."""
DOUBT = 0.5
"""Texts by which each word is taken to be commoner than seen, with the entity there by chance only.
It tempers what one or two texts show, and hardly matters for many."""
BLOCK = 256
"""Matches whose places are added up together."""
GENERALISE = 0.8
REMOVE = 0.95
"""Shares of an entity's information that a word may reveal."""

_SPAN = "array<struct<start: int, rank: int, kind: string, end: int, value: string, near: array<string>>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.rlike(value, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    if kind == "card":
        return F.char_length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.char_length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _locate(text: Column, pattern: Column, describe: Callable[[Column, Column, Column], Column]) -> Column:
    """``describe(start, end, match)`` of all matches, with places in code points, end exclusive.

    A match has its ``value`` and the characters within reach ``before`` and
    ``after`` it, up to the next match and one more. Places are added up in
    blocks and then over blocks, so time grows with the number of matches.
    """
    found = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("parts"))
    none = F.expr("array()").cast(_SPAN)

    def match(m: Column, value: Column, i: Column) -> Column:
        gap, following = F.get(m["parts"], i), F.get(m["parts"], i + 1)
        return F.struct(value.alias("value"), F.char_length(gap).alias("gap"), F.right(gap, F.lit(REACH + 1)).alias("before"), F.left(following, F.lit(REACH + 1)).alias("after"))

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.char_length(m["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(describe(start, end, m))).alias("spans"))

    def blocks(matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(matches), F.lit(BLOCK))
        return F.transform(firsts, lambda f: F.aggregate(F.slice(matches, f, F.lit(BLOCK)), F.struct(F.lit(0).alias("at"), none.alias("spans")), add))

    def joined(blocks: Column) -> Column:
        begin = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<int>").alias("starts"))
        starts = F.aggregate(blocks, begin, lambda s, b: F.struct((s["at"] + b["at"]).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts")), lambda s: s["starts"])
        return F.flatten(F.zip_with(blocks, starts, lambda b, at: F.transform(b["spans"], lambda s: s.withField("start", s["start"] + at).withField("end", s["end"] + at))))

    def place(matches: Column) -> Column:
        return F.when(F.size(matches) > 0, _bound(blocks(matches), joined)).otherwise(none)

    return _bound(_bound(found, lambda m: F.transform(m["values"], lambda v, i: match(m, v, i))), place)


def _span(start: Column, rank: int, kind: Column, end: Column, value: Column, near: Column) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), kind.alias("kind"), end.alias("end"), value.alias("value"), near.alias("near"))


def _near_words(match: Column) -> Column:
    """Whole words within reach of a match and on this side of the next one, in lower case."""

    def whole(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(r"(?<=[^\p{L}])\p{L}++(?=[^\p{L}])"), F.lit(0))

    # Blanks stand in for the text's ends and the neighbouring match, so that words there are whole too.
    before, after = match["before"], match["after"]
    before = F.concat(F.when(F.char_length(before) > REACH, "").otherwise(" "), before, F.left(match["value"], F.lit(1)))
    after = F.concat(F.right(match["value"], F.lit(1)), after, F.when(F.char_length(after) > REACH, "").otherwise(" "))
    return F.transform(F.concat(whole(before), whole(after)), lambda w: F.lower(w))


def matches(text: Column, kind: str) -> Column:
    """All of a kind's valid matches."""
    rank = list(PATTERNS).index(kind)
    spans = _locate(text, F.lit(PATTERNS[kind]), lambda start, end, m: _span(start, rank, F.lit(kind), end, m["value"], _near_words(m)))
    return F.filter(spans, lambda s: _valid(kind, s.value))


def find_entities(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``entities``: every pattern's spans by start, then kind. Null texts have none."""
    whole = F.coalesce(F.col(text), F.lit(""))
    hints = {"email": "@", "ip": ".", "phone": "+"}
    none = F.expr("array()").cast(_SPAN)
    spans = [F.when(F.contains(whole, F.lit(hints[k])), matches(whole, k)).otherwise(none) if k in hints else matches(whole, k) for k in PATTERNS]
    return docs.withColumn("entities", F.array_sort(F.concat(*spans)))


def _forms(text: Column) -> Column:
    """A text's different words, as they are written there."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}++"), F.lit(0)))


def revealing_words(docs: DataFrame, text: str = "text", least: float = GENERALISE) -> DataFrame:
    """Words, in lower case, that reveal an entity they stand near: ``word, revealed``.

    ``docs`` has ``entities``. Texts that are equal count once, so copies prove
    nothing.
    """
    single, shared = split_by_filter(docs.select(F.col(text).alias("_text")), "_text")
    # Only texts that may have copies are shuffled; each task keeps one of its equal texts, so large groups never meet in one place.
    texts = single.unionByName(shared.select(text_key("_text"), "_text").dropDuplicates(["_key"]).select("_text"))
    near = docs.filter(F.size("entities") > 0).select(text_key(text), F.explode("entities").alias("e"))
    near = near.select("_key", F.concat_ws(":", "e.kind", F.lower("e.value")).alias("entity"), F.explode("e.near").alias("word"))
    # Equal texts give equal rows; written once, since two counts come from it.
    near = near.distinct().checkpoint()
    joint = near.groupBy("entity", "word").agg(F.count("*").alias("both"))
    words = F.array_distinct(F.transform(_forms(F.col("_text")), lambda w: F.lower(w)))
    words = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    holders = near.select("entity", "_key").distinct().groupBy("entity").agg(F.count("*").alias("holders"))
    corpus = F.lit(float(docs.select(text_key(text)).distinct().count()))
    # An entity of every text holds no information that a word could reveal.
    holders = holders.withColumn("chance", F.col("holders") / corpus).filter(F.col("chance") < 1)
    given = (F.col("both") + DOUBT * F.col("chance")) / (F.greatest("texts", "both") + DOUBT)
    strong = joint.join(words, "word").join(holders, "entity").withColumn("revealed", 1 - F.log(given) / F.log("chance")).filter(F.col("revealed") >= least)
    return strong.groupBy("word").agg(F.max("revealed").alias("revealed"))


def text_key(text: str) -> Column:
    """96 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b")).alias("_key")


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, written once. Spark then knows their size, and does not shuffle all texts to join a few rows."""
    folder = run_dir(rows.sparkSession, "clues")
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``_hash`` is surely not among the ``keys``, and all others.

    The keys' Bloom filter is broadcast and bounded; past its bound more rows are in the second part.
    """
    cells = min(MAX_CELLS, 1 << max(15, (CELLS_PER_TEXT * keys.count()).bit_length()))
    bitmaps = F.broadcast(bitmaps_of(keys.select(F.explode(F.array(*(cell_of(i, cells) for i in range(HASHES)))).alias("cell"))))
    return split_by_bitmaps(rows, bitmaps, cells)


def find_disclosures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``entities`` and ``clues`` to every row.

    ``clues`` are all places of revealing words outside the entities, of kind
    ``clue`` (to generalise) or ``giveaway`` (to remove). Null and empty texts
    have neither, repeated rows have the same, and an empty table gives an empty
    one. Time grows with a text's length and its number of entities. Columns of
    these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("entities", "clues")]
    rows = docs.select(F.struct(*(F.col(c) for c in kept)).alias("_row"), F.col(text).alias("_text"))
    kind = F.when(F.col("revealed") >= REMOVE, "giveaway").otherwise("clue").alias("kind")
    strong = _stored(revealing_words(find_entities(rows.select("_text"), "_text"), "_text").select("word", kind))
    forms = rows.select(text_key("_text"), F.explode(_forms(F.col("_text"))).alias("form")).withColumn("word", F.lower("form"))
    forms = _stored(forms.join(strong, "word").groupBy("_key").agg(F.collect_set(F.struct("form", "kind")).alias("_forms")))
    plain, marked = split_by_keys(rows.withColumn("_hash", F.xxhash64("_text")), forms.select(F.col("_key.a").alias("_hash")))
    none = F.expr("array()").cast(_SPAN)
    # Only texts with revealing words are shuffled, once each.
    marked = marked.select("_row", text_key("_text")).join(forms, "_key", "left").withColumn("_text", F.col("_row")[text])
    marked = find_entities(marked, "_text")
    kinds = F.map_from_entries("_forms")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys(kinds), "|"), F.lit(r")(?!\p{L})"))
    places = _locate(F.col("_text"), pattern, lambda start, end, m: _span(start, len(PATTERNS), F.element_at(kinds, m["value"]), end, F.lower(m["value"]), F.expr("array()").cast("array<string>")))
    marked = marked.withColumn("_clues", F.when(F.col("_forms").isNotNull(), places))
    apart = F.filter("_clues", lambda c: ~F.exists("entities", lambda e: (e.start < c.end) & (c.start < e.end)))
    marked = marked.select("_row.*", "entities", F.coalesce(apart, none).alias("clues"))
    return find_entities(plain, "_text").select("_row.*", "entities", none.alias("clues")).unionByName(marked)


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace entities by their kind in brackets and clues by ``[word]``, and
    remove giveaways. ``docs`` comes from ``find_disclosures``; null texts stay null."""
    whole = F.col(text)
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def put(s: Column, span: Column) -> Column:
        instead = F.when(span.kind == "giveaway", "").when(span.kind == "clue", "[word]").otherwise(F.concat(F.lit("["), span.kind, F.lit("]")))
        gap = F.substring(whole, s.at + 1, F.greatest(span.start - s.at, F.lit(0)))
        new = F.when(span.start >= s.at, F.concat(s.out, gap, instead)).otherwise(s.out)
        return F.struct(F.greatest(s.at, span.end).alias("at"), new.alias("out"))

    def rest(s: Column) -> Column:
        return F.concat(s.out, F.substring(whole, s.at + 1, F.char_length(whole)))

    spans = F.array_sort(F.concat("entities", "clues"))
    return docs.withColumn(text, F.when(F.size(spans) > 0, F.aggregate(spans, state, put, rest)).otherwise(whole))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def count_of(kind: str) -> Column:
    return reduce(lambda c, f: f(c), (F.size, lambda c: c.cast("long")), F.filter("entities", lambda s: s.kind == kind))
