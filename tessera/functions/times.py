"""Calendar days and durations that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def utc_date(timestamp: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / DAY_MICROS).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with their fraction; both with or both without a time zone."""
    return (end - start).cast("interval second").cast("decimal(20,6)").cast("double")


def minute_number(time: Column) -> Column:
    """Whole minutes between 1970 and a time without a time zone; rises with the time."""
    return (time - F.expr("timestamp_ntz'1970-01-01 00:00:00'")).cast("interval minute").cast("bigint")
