"""Properties of change application on random change logs (made up by hypothesis).

Any split of the events into landing batches, in any order and with replays,
gives the batch result; versions of a key never overlap; at most one is open.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.changes import END, START
from tidemark.plans import dimensions, orders
from tidemark.sources.store import TableStore
from tidemark.streaming import maintain

T0 = dt.datetime(2025, 1, 1)
CUSTOMER_EVENT = st.tuples(
    st.sampled_from(["C1", "C2", "C3"]),
    st.sampled_from(["EMEA", "AMER", None]),
    st.sampled_from(["APPEND", "UPDATE", "DELETE"]),
    st.one_of(st.none(), st.integers(0, 6)),
    st.integers(0, 2),
)
ITEM_EVENT = st.tuples(
    st.sampled_from(["O1-P1", "O1-P2", "O2-P1"]),
    st.sampled_from(["Placed", "Shipped", "Delivered", "Returned"]),
    st.integers(1, 3),
    st.one_of(st.none(), st.integers(0, 4)),
    st.integers(0, 2),
)
def rows(df):
    return sorted(df.collect(), key=lambda r: repr(tuple(r)))


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def customer_frame(spark, events):
    rows = [
        (c, "n", "e", region, op, None if t is None else T0 + dt.timedelta(days=t))
        for c, region, op, t, _ in events
    ]
    return spark.createDataFrame(
        rows, "customer_id string, name string, email string, region string, operation string, change_time timestamp"
    )


def item_frame(spark, events):
    rows = [
        (i, i.split("-")[0], "C1", i.split("-")[1], q, T0, s, None if t is None else T0 + dt.timedelta(days=t))
        for i, s, q, t, _ in events
    ]
    return spark.createDataFrame(
        rows,
        "order_item_id string, order_id string, customer_id string, product_id string, quantity int, "
        "order_date timestamp, item_status string, event_time timestamp",
    )


def laws_hold(history):
    by_key = {}
    for r in history:
        by_key.setdefault(r["customer_id"], []).append((r[START], r[END]))
    for versions in by_key.values():
        assert sum(1 for _, e in versions if e is None) <= 1
        lo = dt.datetime.min
        spans = sorted(((s or lo), (e or dt.datetime.max)) for s, e in versions)
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 <= s2


@SETTINGS
@given(st.lists(CUSTOMER_EVENT, min_size=1, max_size=12))
def test_history_batches_and_replays_equal_batch(spark, tmp_path_factory, events):
    want = rows(dimensions.customer_history(customer_frame(spark, events)))
    laws_hold(want)
    store = TableStore(spark, str(tmp_path_factory.mktemp("wh")))
    for b in (2, 0, 1, 1):
        part = [e for e in events if e[4] == b]
        if part:
            maintain.merge_customer_history(store, customer_frame(spark, part))
    assert rows(maintain.read_customer_history(store)) == want


@SETTINGS
@given(st.lists(ITEM_EVENT, min_size=1, max_size=12))
def test_items_any_split_equal_batch(spark, tmp_path_factory, events):
    want = rows(orders.silver_order_items(item_frame(spark, events)))
    assert rows(orders.silver_order_items(item_frame(spark, list(reversed(events)) * 2))) == want
    store = TableStore(spark, str(tmp_path_factory.mktemp("wh")))
    for b in (1, 0, 2, 0):
        part = [e for e in events if e[4] == b]
        if part:
            maintain.merge_items(store, item_frame(spark, part))
    assert rows(maintain.read_items(store)) == want
