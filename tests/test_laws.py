"""Laws that tie queries together, on the sample tables."""

import datetime as dt

from tests.conftest import data_dir
from tidemark import jobs
from tidemark.plans import dimensions
from tidemark.sources.tables import read_table

SF = "odd"


def test_quarantine_and_valid_rows_make_up_the_input(spark):
    d = data_dir(SF)
    total = read_table(spark, d, "order_events").count()
    assert jobs.rejected_order_events(spark, d).count() + jobs.valid_order_events(spark, d).count() == total
    changes = read_table(spark, d, "customer_changes").count() + read_table(spark, d, "product_changes").count()
    valid = jobs.valid_customer_changes(spark, d).count() + jobs.valid_product_changes(spark, d).count()
    assert jobs.rejected_change_events(spark, d).count() + valid == changes


def test_surrogate_key_map_agrees_with_dimensions(spark):
    d = data_dir(SF)
    keys = jobs.surrogate_key_map(spark, d)
    for entity, dim, id_col, key_col in (
        ("customer", jobs.dim_customer(spark, d), "customer_id", "customer_key"),
        ("product", jobs.dim_product(spark, d), "product_id", "product_key"),
    ):
        mapped = keys.filter(keys.entity == entity).withColumnRenamed("business_id", id_col)
        joined = dim.join(mapped, id_col, "left")
        assert joined.filter(joined[key_col] != joined["surrogate_key"]).count() == 0
        assert joined.filter(joined["surrogate_key"].isNull()).count() == 0


def test_snapshot_seeds_one_open_version_per_customer(spark):
    d = data_dir(SF)
    at = dt.datetime(2030, 1, 1)
    changes = jobs.snapshot_to_changes(spark, d, at=at)
    folded = dimensions.customer_history(changes)
    assert folded.count() == jobs.dim_customer(spark, d).count()
    assert folded.filter(folded["__END_AT"].isNotNull()).count() == 0
    assert folded.filter(folded["__START_AT"] != at).count() == 0


def test_as_of_after_every_change_is_the_current_dimension(spark):
    d = data_dir(SF)
    later = dt.datetime(2031, 1, 1)
    cur = jobs.dim_customer(spark, d).drop("customer_key")
    then = jobs.customers_as_of(spark, d, at=later).select(*cur.columns)
    assert cur.exceptAll(then).count() == 0 and then.exceptAll(cur).count() == 0
    cur = jobs.dim_product(spark, d).drop("product_key")
    then = jobs.products_as_of(spark, d, at=later).select(*cur.columns)
    assert cur.exceptAll(then).count() == 0 and then.exceptAll(cur).count() == 0
