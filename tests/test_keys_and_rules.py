"""Surrogate keys, quality rules and the fail-rule guarantee of the table store."""

import pytest
import xxhash

from tidemark.functions import parse_iso_timestamp, surrogate_key, to_price
from tidemark.operators.quality import DROP, FAIL, WARN, ExpectationFailed, Rule, expect_or_drop, failed_rules, rule_counts


def signed(n: int) -> int:
    return n - (1 << 64) if n >= 1 << 63 else n


def test_surrogate_key_is_xxh64_seed_42(spark):
    ids = ["C0000000001", "P0000000002", "c0000000001", " C0000000001", "Zoë", "東京", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", surrogate_key("id").alias("k")).collect()
    for r in rows:
        if r["id"] is None:
            assert r["k"] is None
        else:
            assert r["k"] == signed(xxhash.xxh64_intdigest(r["id"].encode("utf-8"), seed=42))


def test_timestamps_and_prices(spark):
    import datetime as dt

    ten = dt.datetime(2025, 3, 1, 10, 0, 0)
    texts = [
        ("2025-03-01T10:00:00.123456+00:00", ten.replace(microsecond=123456)),
        ("2025-03-01T10:00:00Z", ten),
        ("2025-03-01T12:00:00+02:00", ten),
        ("2025-03-01 10:00:00", ten),
        ("N/A", None),
        ("", None),
        ("2025-02-30T10:00:00Z", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_timestamp("s")).collect()]
    assert got == [want for _, want in texts]
    prices = spark.createDataFrame([(19.990000000000002,), (1.5e9,), (2.675,), (None,)], "p double")
    assert [r[0] for r in prices.select(to_price("p").cast("string")).collect()] == ["19.99", None, "2.68", None]


def test_rules_treat_null_as_broken(spark):
    rules = (Rule("q", "quantity > 0", DROP), Rule("s", "status IS NOT NULL", WARN))
    df = spark.createDataFrame([(1, "a"), (None, "b"), (0, None), (2, None)], "quantity int, status string")
    assert expect_or_drop(df, rules[:1]).count() == 2
    counts = {r["rule"]: (r["passed"], r["failed"]) for r in rule_counts(df, "d", rules).collect()}
    assert counts == {"q": (2, 2), "s": (2, 2)}
    broken = [r[0] for r in df.select(failed_rules(rules)).collect()]
    assert broken == [[], ["q"], ["q", "s"], ["s"]]


def test_failing_rule_keeps_previous_version(spark, tmp_store):
    good = spark.createDataFrame([(1,), (2,)], "total_units_sold bigint")
    bad = spark.createDataFrame([(1,), (-5,)], "total_units_sold bigint")
    rule = (Rule("non_negative_units", "total_units_sold >= 0", FAIL),)
    tmp_store.write("monthly", good, "gold", "monthly", rule)
    with pytest.raises(ExpectationFailed):
        tmp_store.write("monthly", bad, "gold", "monthly", rule)
    assert sorted(r[0] for r in tmp_store.read("monthly").collect()) == [1, 2]
    assert tmp_store.tags("monthly") == ("gold", "monthly")


def test_store_reopens_at_latest_versions(spark, tmp_path):
    from tidemark.sources.store import TableStore

    root = str(tmp_path / "wh")
    first = TableStore(spark, root)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first.write("t1", df, "gold", "first")
    first.write("t1", df.limit(1), "gold", "second")
    first.write_buckets("t2", df, "v", first.touched_buckets(df, "v"), "silver", "keyed", batch_id=7)
    first.append("t3", df, "bronze", "parts", batch_id=3)
    first.append("t3", df, "bronze", "parts", batch_id=3)
    again = TableStore(spark, root)
    assert again.tags("t1") == ("gold", "second") and again.read("t1").count() == 1
    assert again.last_batch("t2") == 7 and again.read("t2").count() == 2
    assert again.read("t3").count() == 2 and not again.exists("missing")
