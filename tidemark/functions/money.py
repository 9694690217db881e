"""Money: prices as decimal(10,2), exact line amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

PRICE = DecimalType(10, 2)


def to_price(value: Column | str) -> Column:
    """A sent price as decimal(10,2), rounded half up; NULL when it does not fit."""
    c = F.col(value) if isinstance(value, str) else value
    return c.try_cast(PRICE)


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price, exact: int x decimal(10,2) gives decimal(21,2); NULL without a price."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return q.cast("int") * p
