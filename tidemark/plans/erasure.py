"""Erasing the personal data of customers who were deleted.

Bronze keeps every landed change, so a deleted customer's name and address
would come back with each replay. Both are blanked in every change of such a
customer, rows that validation drops included; ids and times stay, so the model
built from the erased changes has the same dimensions and sales as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import scd1
from tidemark.plans import dimensions, feeds
from tidemark.sources.store import TableStore

PERSONAL = ("name", "email")
CHANGES, HISTORY = "bronze_customer_changes", "customer_history"


def deleted_customers(changes: DataFrame) -> DataFrame:
    """Ids of customers whose latest valid change is a delete; one reopened later is not among them."""
    events = feeds.valid_customer_changes(changes).withColumn("deleted", F.col("operation") == "DELETE")
    latest = scd1(events, ["customer_id"], "change_time", ["deleted"], ["customer_id", "change_time", "deleted"])
    return latest.filter("deleted").select("customer_id")


def erase_deleted(rows: DataFrame, deleted: DataFrame) -> DataFrame:
    """``rows`` with the personal columns of deleted customers set to NULL; all else as it was."""
    marked = deleted.select(F.col("customer_id").alias("_erased"))
    joined = rows.join(marked, F.col("customer_id") == F.col("_erased"), "left")
    return joined.select(*(F.when(F.col("_erased").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns))


def write_erased(changes: DataFrame, store: TableStore) -> DataFrame:
    """Write the erased changes, and the history built from them, as tables of ``store``; return the changes.

    Give a new, empty store: its tables then have no older version that still
    holds the values. The folder that ``changes`` came from is left as it is,
    for its owner to remove once readers have moved.
    """
    for name in (CHANGES, HISTORY):
        if store.exists(name):
            raise ValueError(f"{name} has versions under {store.root} that would keep erased values")
    store.write(CHANGES, erase_deleted(changes, deleted_customers(changes)), "bronze", "Landed customer changes, without personal data of deleted customers.")
    erased = store.read(CHANGES)
    history = dimensions.customer_history(feeds.valid_customer_changes(erased))
    store.write(HISTORY, history, "silver", "Customer versions, without personal data of deleted customers.")
    return erased
