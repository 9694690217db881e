"""Stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(business_id: Column | str) -> Column:
    """XXH64 (seed 42) of the id's UTF-8 bytes as a signed bigint.

    The same id gives the same key on every run and for every version, so a
    full rebuild reproduces all keys. Spark's ``xxhash64`` maps NULL to the
    seed, so a NULL id is kept NULL here instead.
    """
    c = F.col(business_id) if isinstance(business_id, str) else business_id
    s = c.cast("string")
    return F.when(s.isNotNull(), F.xxhash64(s))
