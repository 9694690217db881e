"""Raw feed lines: corrupt records are kept; inference follows the JSON reader's rules.

The lines below are made up for the test, malformed ones on purpose.
"""

from tidemark.functions.json_types import merged_type, parse_object, shape
from tidemark.schemas import FEEDS

LINES = [
    '﻿{"order_id": "O1", "quantity": 2, "item_status": "Placed"}',
    '{"order_id": "O2", "order_id": "O2b", "quantity": null}',
    '{"ORDER_ID": "up", "order_id": 7, "quantity": 1, "channel": "web"}',
    '{"order_id": "O3", "quantity": 1.5}',
    '{"order_id": "O4", "quantity": "3"}',
    '{"order_id": [1, 2], "quantity": 4, "note": {"b": 1, "a": [true]}}',
    '[{"order_id": "arr"}]',
    '"scalar"',
    '{"order_id": "cut',
    "",
    "   ",
    "not json",
]


def feed_lines(spark):
    rows = [("order_events", "order_events/raw/batch-00000-s00.json", i + 1, l) for i, l in enumerate(LINES)]
    return spark.createDataFrame(rows, "feed string, source_file string, line_no int, line string")


def test_shapes_merge_like_the_reader():
    assert merged_type([]) == "string"
    assert merged_type(['"bigint"', '"double"']) == "double"
    assert merged_type(['"bigint"', '"string"']) == "string"
    assert shape(parse_object('{"a": [1, 2.5]}')["a"]) == ["array", "double"]
    assert parse_object("[1]") is None and parse_object('{"a": NaN}') is None
