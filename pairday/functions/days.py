"""Date and time arithmetic independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    timestamp_millis,
    timestamp_seconds,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

UTC = "UTC"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals from the epoch to ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def local_day(timestamp: Column | str, zone: Column | str = UTC) -> Column:
    """Return the date of ``timestamp`` in ``zone``; midnight belongs to the new day."""
    return date_from_unix_date(
        time_bucket(from_utc_timestamp(timestamp, zone), SECONDS_PER_DAY).cast("int")
    )


def day_start(day: Column | str, zone: Column | str = UTC) -> Column:
    """Return the timestamp at the start of ``day`` in ``zone``."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY), zone
    )


def day_end(day: Column | str, zone: Column | str = UTC) -> Column:
    """Return the exclusive end of ``day`` in ``zone``; DST transition days last 23 or 25 hours."""
    return day_start(date_add(day, 1), zone)


def last_millisecond_before(timestamp: Column | str) -> Column:
    """Return ``timestamp`` minus one millisecond, at millisecond precision."""
    return timestamp_millis(unix_millis(timestamp) - 1)


def created_time(created_at: Column) -> Column:
    """Parse an ISO 8601 string with a UTC offset as a timestamp; null for any other string."""
    return when(
        created_at.rlike(_ISO_TIMESTAMP_PATTERN), created_at.try_cast("timestamp")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
