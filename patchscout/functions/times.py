"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_seconds

MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    micros = f"unix_micros({timestamp})"
    bucket_micros = bucket_seconds * MICROS_PER_SECOND
    return expr(f"({micros} - pmod({micros}, {bucket_micros})) div {bucket_micros}")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp expression."""
    return date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp expression to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(timestamp, 3_600) * 3_600)
