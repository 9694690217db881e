"""Column-level helpers; all are Spark built-ins composed, so they stay in codegen."""

from tidemark.functions.keys import surrogate_key
from tidemark.functions.money import line_amount, to_price
from tidemark.functions.timestamps import (
    date_key,
    month_name,
    parse_iso_timestamp,
    utc_date,
)

__all__ = [
    "date_key",
    "line_amount",
    "month_name",
    "parse_iso_timestamp",
    "surrogate_key",
    "to_price",
    "utc_date",
]
