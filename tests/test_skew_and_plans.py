"""Hot-key splitting gives the plain join's rows, and core plans stay in the JVM."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.operators.joins import as_of_join, hot_keys, lookup_join
from tidemark.plans.model import OrderModel


def test_salted_join_equals_plain_join(spark):
    left = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("k"),
        F.col("id"),
    )
    left = left.unionByName(spark.createDataFrame([(None, -1)], "k string, id bigint"))
    right = spark.createDataFrame([("hot", 1)] + [(f"k{i}", i) for i in range(0, 50, 2)], "k string, v int")
    hot = hot_keys(left, "k", per_task=500)
    assert hot and hot[0][0] == "hot" and hot[0][1] == 4
    plain = lookup_join(left, right, "k", "left")
    salted = lookup_join(left, right, "k", "left", hot=hot)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    assert salted.count() == left.count()


def test_as_of_join_equals_a_range_join(spark):
    """Against the plain condition, with gaps, open ends, missing keys and times, ties, and a key that changes often."""
    rows = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 11 = 0 THEN NULL WHEN id % 3 = 0 THEN 'hot' ELSE concat('k', id % 40) END AS k",
        "CASE WHEN id % 13 = 0 THEN NULL ELSE timestamp_seconds(id * 7919 % 1000) END AS at",
    )
    made = [("hot", i, i + 1 if i < 990 else None, i) for i in range(991) if i % 7]
    made += [(f"k{i}", None, 200 + i, i) for i in range(40)] + [(f"k{i}", 200 + 2 * i, None, -i) for i in range(0, 40, 3)] + [(None, None, None, 0)]
    versions = spark.createDataFrame(made, "k string, s int, e int, v int").selectExpr("k", "timestamp_seconds(s) AS s", "timestamp_seconds(e) AS e", "v")
    plain = rows.alias("l").join(versions.alias("r"), F.expr("l.k = r.k AND (s IS NULL OR s <= at) AND (e IS NULL OR at < e) AND at IS NOT NULL"), "left").select("l.*", "v")
    for hot in (None, [("hot", 4), ("k1", 2)]):
        got = as_of_join(rows, versions, "k", "at", "s", "e", hot)
        assert got.columns == plain.columns and got.count() == 3000
        assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_fact_with_split_keys_matches(spark):
    spark.conf.set("tidemark.skew.rowsPerTask", "200")
    try:
        split = OrderModel.from_tables(spark, data_dir("sf0.001"))
        assert split.hot_customers
        fact_split = split.fact_order_items
        plain = OrderModel.from_tables(spark, data_dir("sf0.001"), split_hot_keys=False).fact_order_items
        assert fact_split.exceptAll(plain).count() == 0 and plain.exceptAll(fact_split).count() == 0
    finally:
        spark.conf.unset("tidemark.skew.rowsPerTask")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_in_core_plans(spark):
    for name in ("silver_order_items", "customer_history", "fact_order_items", "monthly_product_sales", "history_audit"):
        text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_scan_is_pruned_and_filtered(spark):
    df = jobs.valid_order_events(spark, data_dir("sf0.001")).select("order_item_id")
    text = plan(df)
    assert "GreaterThan(quantity,0)" in text
    assert "ReadSchema: struct<order_item_id:string,product_id:string,quantity:bigint,item_status:string>" in text


def test_history_with_split_keys_matches(spark):
    spark.conf.set("tidemark.skew.rowsPerTask", "5")
    try:
        for sf in ("sf0.001", "odd"):
            split = OrderModel.from_tables(spark, data_dir(sf))
            plain = OrderModel.from_tables(spark, data_dir(sf), split_hot_keys=False)
            for name in ("customer_history", "product_history"):
                a, b = getattr(split, name), getattr(plain, name)
                assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (sf, name)
    finally:
        spark.conf.unset("tidemark.skew.rowsPerTask")


def test_previous_version_reports_with_split_keys_match(spark):
    from tidemark.plans import histories

    m = OrderModel.from_tables(spark, data_dir("odd"), split_hot_keys=False)
    plain = {
        "moves": histories.customer_region_moves(m.customer_history),
        "prices": histories.price_change_log(m.product_history),
    }
    spark.conf.set("tidemark.skew.rowsPerTask", "3")
    try:
        split = {
            "moves": histories.customer_region_moves(m.customer_history),
            "prices": histories.price_change_log(m.product_history),
        }
        for name in plain:
            a, b = plain[name], split[name]
            assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    finally:
        spark.conf.unset("tidemark.skew.rowsPerTask")


def test_overlap_sweep_with_split_keys_matches(spark):
    from tidemark.operators.audits import overlapping_pairs

    rows = [("k", s, e) for s, e in [(0, 5), (1, 3), (2, 8), (5, 6), (6, 6), (9, None), (None, 1)]] + [("j", 0, 2), ("j", 2, None)]
    df = spark.createDataFrame(
        [(k, None if s is None else f"2025-01-{s + 1:02d}", None if e is None else f"2025-01-{e + 1:02d}") for k, s, e in rows],
        "key string, s string, e string",
    ).selectExpr("key", "CAST(s AS TIMESTAMP) AS __START_AT", "CAST(e AS TIMESTAMP) AS __END_AT")
    plain = {r["key"]: r["overlapping_pairs"] for r in overlapping_pairs(df, "key").collect()}
    split = {r["key"]: r["overlapping_pairs"] for r in overlapping_pairs(df, "key", [("k", 3), ("j", 2)]).collect()}
    # k: (0,5)&(1,3), (0,5)&(2,8), (1,3)&(2,8), (2,8)&(5,6), (None,1)&(0,5); j: none
    assert plain == split == {"k": 5, "j": 0}


def test_leaderboard_with_split_months_matches(spark):
    from tidemark.plans import reports

    monthly = OrderModel.from_tables(spark, data_dir("sf0.001")).monthly_product_sales
    plain = reports.monthly_position(monthly, split_hot_keys=False)
    spark.conf.set("tidemark.skew.rowsPerTask", "4")
    try:
        split = reports.monthly_position(monthly)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
        assert sorted(r[0] for r in split.select("position").collect()) == list(range(1, monthly.count() + 1))
    finally:
        spark.conf.unset("tidemark.skew.rowsPerTask")


def test_fact_folds_items_once(spark):
    text = plan(jobs.fact_order_items(spark, data_dir("sf0.001")))
    assert text.count("partial_max(struct(event_time") == 1


def test_version_numbering_and_merges_with_split_keys_match(spark, tmp_path):
    from tidemark.plans import feeds, histories
    from tidemark.sources.store import TableStore
    from tidemark.sources.tables import read_table
    from tidemark.streaming import maintain

    m = OrderModel.from_tables(spark, data_dir("odd"), split_hot_keys=False)
    plain = histories.customer_version_history(m.customer_history, "C0000000001", split_hot_keys=False)
    changes = read_table(spark, data_dir("odd"), "customer_changes")
    spark.conf.set("tidemark.skew.rowsPerTask", "3")
    try:
        split = histories.customer_version_history(m.customer_history, "C0000000001")
        assert plain.count() > 3
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0
        store = TableStore(spark, str(tmp_path / "wh"))
        halves = changes.randomSplit([0.5, 0.5], seed=7)
        for part in halves:
            maintain.merge_customer_history(store, feeds.valid_customer_changes(part))
        merged = maintain.read_customer_history(store)
        assert merged.exceptAll(m.customer_history).count() == 0 and m.customer_history.exceptAll(merged).count() == 0
    finally:
        spark.conf.unset("tidemark.skew.rowsPerTask")
