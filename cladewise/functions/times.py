"""Date and time bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from cladewise.functions.text import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6
