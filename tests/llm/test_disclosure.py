"""Patterns against plain regular expressions, and words that give an entity away."""

import re

from tests.conftest import data_dir
from tidemark.llm import disclosure
from tidemark.sources.tables import read_table

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def brute(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            out.append((m.start(), rank, kind, m.end(), m[0]))
    return sorted(out)


# Made up for the test.
CASES = [
    "a@b.c_d@e.f x@y @z.com q@w. 😀 me+x@mail.example.com,you@mail.example.com",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.0255 12.34.56 0.0.0.0 1.2.3.4567",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 5500000000000004 4 1 1 1",
    "+1 (017) 555-7713 +49 30 1234567) +1-2 +12345678901234567 call +33 1 23 45 67 89...",
    "10.0.0.1 +1.202.555.0101 4222222222222 é@x.y " + "a" * 3000 + " " + "1." * 3000,
]


def test_patterns(spark, odd_docs):
    made = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "doc_id long, text string")
    for docs in (made, odd_docs, *(read_table(spark, data_dir(f), "documents") for f in ("sf0.01", "odd"))):
        rows = disclosure.find_entities(docs.select("doc_id", "text")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert [tuple(e)[:5] for e in r.entities] == brute(r.text), r.doc_id


def test_revealing_words(spark, odd_docs):
    # Made up for the test: one name that always stands by its address, and common words that do not.
    rows = [(i, f"{i}: ask Zebediah at zeb@mail.example.com about this thing", 0, "") for i in range(6)]
    rows += [(10 + i, f"ask anyone at all about this thing, says text {i}", 0, "") for i in range(60)]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema))
    found = disclosure.find_disclosures(docs)
    assert found.count() == docs.count()
    named = found.filter("text LIKE '%zeb@%'").collect()
    assert len(named) == 6 and all([c.value for c in r.clues] == ["zebediah"] for r in named)
    assert all(r.text[c.start : c.end] == "Zebediah" for r in named for c in r.clues)
    assert found.filter("text NOT LIKE '%zeb@%' AND size(clues) > 0").count() == 0
    clean = {r.text for r in disclosure.sanitise(found).filter("text LIKE '%email%'").collect()}
    assert clean == {f"{i}: ask  at [email] about this thing" for i in range(6)}
    assert disclosure.find_disclosures(docs.limit(0)).count() == 0


def clues(found):
    return {(r.doc_id, c.value) for r in found.collect() for c in r.clues}


def test_one_text_is_enough(spark):
    # Made up for the test: names whose addresses stand in one and in two texts.
    rows = [(0, "please write to Quillon, quillon@mail.example.com, this week")]
    rows += [(i, f"{i}: please write to Ottoline, otti@mail.example.com, this week") for i in (1, 2)]
    rows += [(i, f"please write to someone else this week, says text {i}") for i in range(3, 200)]
    found = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string"))
    assert clues(found) == {(0, "quillon"), (1, "ottoline"), (2, "ottoline")}
    # A single text is no ground to tell its words apart.
    assert not clues(disclosure.find_disclosures(spark.createDataFrame(rows[:1], "doc_id long, text string")))


def test_copies_do_not_hide_a_word(spark):
    # Made up for the test: a name by its address in three texts, one of them copied very often.
    rows = [(i, f"{min(i, 2)}: please write to Perpetua, pet@mail.example.com, this week") for i in range(302)]
    rows += [(i, f"please write to someone else this week, says text {i}") for i in range(302, 1000)]
    found = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string"))
    assert clues(found) == {(i, "perpetua") for i in range(302)}


def test_revealing_words_are_marked_everywhere(spark):
    # Made up for the test: a short name by its address, far from it, and without it.
    far = "please write to someone else this week, says text 0. " * 3
    rows = [(i, f"{i}: please write to Lee, box@mail.example.com, this week. {far}LEE") for i in range(6)]
    rows += [(6, f"{far}Lee, says Lee-Lee, but not Leeward"), (7, "Lee")]
    rows += [(i, f"please write to someone else this week, but not Leeward, says text {i}") for i in range(8, 300)]
    found = disclosure.find_disclosures(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = dict(rows)
    marked = {r.doc_id: [texts[r.doc_id][c.start : c.end] for c in r.clues] for r in found.collect() if r.clues}
    assert marked == {i: ["Lee", "LEE"] for i in range(6)} | {6: ["Lee"] * 3, 7: ["Lee"]}
    assert disclosure.sanitise(found).filter(r"text RLIKE '(?i)\\blee\\b'").count() == 0


def test_very_many_entities_in_one_text(spark):
    # Made up for the test: 100,000 addresses in a single text, and many runs of numbers that are none.
    mails = " ".join(f"u{i}@mail.example.com" for i in range(100_000))
    docs = spark.createDataFrame([(1, mails), (2, "999.1.1.1 " * 20_000 + "1.2.3.4")], "_key long, text string")
    found = disclosure.find_disclosures(docs)
    assert found.columns == ["_key", "text", "entities", "clues"]
    rows = found.selectExpr("_key", "size(entities) AS n", "element_at(entities, -1) AS last", "char_length(text) AS length").collect()
    assert {r["_key"]: r.n for r in rows} == {1: 100_000, 2: 1} and all(r.last.end == r.length for r in rows)
