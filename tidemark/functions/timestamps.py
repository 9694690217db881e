"""Timestamp parsing and calendar keys, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 as the feeds send it: date, 'T' or a blank, time, optional fraction,
# optional zone 'Z' or +hh:mm / -hh:mm. Text without a zone is UTC.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse feed timestamp text; anything else (impossible dates too) is NULL.

    A missing zone is read as UTC by appending ``Z``, so the result is the same
    instant whatever ``spark.sql.session.timeZone`` says. ``try_cast`` keeps
    malformed text from failing the job under ANSI mode.
    """
    s = _col(text)
    zoned = F.when(s.rlike(HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_TIMESTAMP), zoned).try_cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: Column | str) -> Column:
    """English month name (``January`` ...) of a date."""
    return F.date_format(_col(d), "MMMM")
