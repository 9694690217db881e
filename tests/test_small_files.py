"""Streams over feeds of very many small files. All rows are made up."""

import datetime as dt
import json
import os

import pytest

from tests import golden
from tidemark.sources import ingest
from tidemark.sources.ingest import IGNORE_HOSTS_CONF, LISTING_CACHE_CONF, feed_stream
from tidemark.sources.landing import WHOLE_FILES_CONF, read_landed
from tidemark.streaming import refresh


@pytest.fixture
def landing(tmp_path):
    """500 files of one event each, from 500 customers on two landing days."""
    folder = tmp_path / "landing/order_events"
    folder.mkdir(parents=True)
    for i in range(500):
        event = {"order_id": f"O{i}", "order_item_id": f"I{i}", "customer_id": f"C{i}", "product_id": "P1", "quantity": 1}
        times = {"order_date": golden.day("02-05"), "event_time": golden.day("02-06")}
        path = folder / f"{i:03}.json"
        path.write_text(json.dumps({**event, **times, "item_status": "Placed"}) + "\n")
        landed = dt.datetime(2024, 2, 7 + i % 2, 12, tzinfo=dt.UTC).timestamp()
        os.utime(path, (landed, landed))
    return str(tmp_path / "landing")


def test_small_files_are_read_in_few_tasks(spark, landing):
    feed_stream(spark, landing, "order_events")
    assert spark.read.text(f"{landing}/order_events").rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1


def test_listings_carry_no_hosts_and_are_not_kept(spark, landing):
    before = {name: spark.conf.get(name, None) for name in (IGNORE_HOSTS_CONF, LISTING_CACHE_CONF)}
    try:
        for own, kept in ((None, "0"), ("1000", "1000")):  # a session's own setting stays
            spark.conf.unset(IGNORE_HOSTS_CONF)
            spark.conf.unset(LISTING_CACHE_CONF) if own is None else spark.conf.set(LISTING_CACHE_CONF, own)
            feed_stream(spark, landing, "order_events")
            assert (spark.conf.get(IGNORE_HOSTS_CONF), spark.conf.get(LISTING_CACHE_CONF)) == ("true", kept)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_batch_takes_a_bounded_number_of_files(spark, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "MAX_FILES", 200)
    batches = []
    stream = feed_stream(spark, landing, "order_events")
    ingest.run_batches(stream, lambda batch, _: batches.append(batch.count()), str(tmp_path / "checkpoint")).awaitTermination()
    assert batches == [200, 200, 100]


def test_whole_files_hold_the_rows_that_single_lines_do(spark, tmp_path):
    """Line ends, blank lines, a byte-order mark and broken records, all made up for the test."""
    folder = tmp_path / "product_changes/2025-01-01"
    folder.mkdir(parents=True)
    record = '{"product_id": "%s", "product_name": "Té 茶", "list_price": 1.5}'
    (folder / "a b.json").write_bytes(("\ufeff" + record % 1 + "\r\n\n \t\n" + record % 2 + "\r" + record % 3).encode())
    (folder / "c.json").write_text("{broken\n" + '{"product_id": 4, "list_price": "much"}\n')
    (folder / "empty.json").write_text("")
    found = {}
    try:
        for whole in ("true", "false"):
            spark.conf.set(WHOLE_FILES_CONF, whole)
            rows = read_landed(spark, str(tmp_path), "product_changes")
            assert ("binaryFile" in rows._jdf.queryExecution().toString()) == (whole == "true")
            found[whole] = sorted(map(tuple, rows.collect()), key=str)
    finally:
        spark.conf.unset(WHOLE_FILES_CONF)
    by_reader = spark.read.schema(ingest.FEEDS["product_changes"]).option("recursiveFileLookup", "true").json(str(tmp_path))
    assert found["true"] == found["false"]
    assert sorted((row[1:] for row in found["true"]), key=str) == sorted(map(tuple, by_reader.collect()), key=str)
    assert {row[1] for row in found["true"]} == {"1", "2", "3", "4", None}


def test_a_line_with_several_records_is_one_broken_row(spark, tmp_path):
    """The line is made up for the test."""
    (tmp_path / "product_changes").mkdir()
    (tmp_path / "product_changes/a.json").write_text('[{"product_id": "1"}, {"product_id": "2"}]\n')
    rows = read_landed(spark, str(tmp_path), "product_changes").collect()
    assert [tuple(row) for row in rows] == [("product_changes/a.json", *[None] * 6)]


def test_columns_of_a_file_are_computed_before_its_lines(spark, landing):
    plan = read_landed(spark, landing, "order_events")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("substring_index")


def test_a_batch_is_parsed_once_for_all_its_uses(spark):
    """The line is made up for the test."""
    lines = spark.createDataFrame([("product_changes", "a.json", '{"product_id": "1"}')], "feed string, source_file string, value string")
    with refresh.parsed_feeds(lines) as parts:
        assert all(rows.storageLevel.useMemory for rows in parts.values())
        assert [r.product_id for r in parts["product_changes"].collect()] == ["1"]
    assert not any(rows.storageLevel.useMemory for rows in parts.values())
