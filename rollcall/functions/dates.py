"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div_duration(microseconds: Column, duration: timedelta) -> Column:
    """Divide by a duration using exact integer arithmetic, rounding toward negative infinity."""
    duration_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", microseconds - F.pmod(microseconds, duration_micros), duration_micros
    )


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the Unix epoch."""
    return floor_div_duration(F.unix_micros(timestamp), bucket_size)


def time_bucket_start(bucket_index: Column, bucket_size: timedelta) -> Column:
    return F.timestamp_micros(bucket_index * to_micros(bucket_size))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading YYYY-MM-DD date, returning null if it is missing or invalid."""
    return F.regexp_extract(text, r"^(?!0000)\d{4}-\d{2}-\d{2}", 0).try_cast("date")
