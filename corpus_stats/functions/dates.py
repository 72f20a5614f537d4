"""Date and time bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

from corpus_stats.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the UTC week of a timestamp."""
    return trunc(utc_date(timestamp), "week")


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its tumbling window, aligned to UTC midnight."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / period_seconds) * period_seconds
    )


def is_late(
    written_at: ColumnOrName, received_at: ColumnOrName, max_delay_seconds: int
) -> Column:
    """Check whether the arrival delay exceeds ``max_delay_seconds``; null if a timestamp is null."""
    return (
        unix_micros(received_at) - unix_micros(written_at)
        > max_delay_seconds * 1_000_000
    )
