"""Every batch query against its reference SQL, run in DuckDB over the same tables."""

import pytest

from tests.compare import diff, duck, duck_rows, spark_rows
from tests.conftest import data_dir
from tidemark import jobs
from tidemark.plans.reference_sql import QUERIES

SAMPLES = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def ducks():
    return {sf: duck(data_dir(sf)) for sf in SAMPLES}


@pytest.mark.parametrize("sf", SAMPLES)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, ducks, name, sf):
    df = getattr(jobs, name)(spark, data_dir(sf))
    cols = df.columns
    only_spark, only_sql, n_spark, n_sql = diff(spark_rows(df, cols), duck_rows(ducks[sf], QUERIES[name], cols))
    assert (n_spark, n_sql) == (0, 0), f"spark-only {only_spark} sql-only {only_sql}"


def test_last_month_queries_with_data(spark, ducks):
    import datetime as dt

    from tidemark.plans.reference_sql import _with, last_month_sales

    sales = last_month_sales("DATE '2026-03-15'")
    sql = _with(f"SELECT product_id, product_name, category, total_units_sold FROM ({sales})")
    for sf in SAMPLES:
        df = jobs.product_units_last_month(spark, data_dir(sf), as_of=dt.date(2026, 3, 15))
        cols = df.columns
        assert df.count() > 0
        _, _, a, b = diff(spark_rows(df, cols), duck_rows(ducks[sf], sql, cols))
        assert (a, b) == (0, 0)
        top = jobs.top5_products_last_month(spark, data_dir(sf), as_of=dt.date(2026, 3, 15)).collect()
        full = sorted(df.collect(), key=lambda r: (-r["total_units_sold"], r["product_id"]))[:5]
        assert [r["product_id"] for r in top] == [r["product_id"] for r in full]
        assert [r["rank"] for r in top] == list(range(1, len(full) + 1))
        best = jobs.most_sold_product_last_month(spark, data_dir(sf), as_of=dt.date(2026, 3, 15)).collect()
        assert best[0]["product_id"] == full[0]["product_id"]


def test_open_order_aging_bands(spark, ducks):
    import datetime as dt

    from tidemark.plans.reference_sql import open_order_aging

    at = dt.datetime(2026, 6, 15, 12, 0, tzinfo=dt.timezone.utc)
    sql = open_order_aging("TIMESTAMPTZ '2026-06-15 12:00:00+00'")
    for sf in SAMPLES:
        df = jobs.open_order_aging(spark, data_dir(sf), as_of=at)
        cols = df.columns
        got = spark_rows(df, cols)
        assert len(got) == 4
        _, _, a, b = diff(got, duck_rows(ducks[sf], sql, cols))
        assert (a, b) == (0, 0)
