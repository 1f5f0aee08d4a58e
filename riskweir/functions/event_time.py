"""UTC calendar fields derived arithmetically from epoch milliseconds, independent of time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    try_multiply,
    unix_micros,
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# 1 January 1970 was a Thursday.
EPOCH_WEEKDAY = 4


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def epoch_hour(millis: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return floor(_to_column(millis) / HOUR_MS)


def epoch_day(millis: Column | str) -> Column:
    """Return the number of whole days since the epoch."""
    return floor(_to_column(millis) / DAY_MS)


def hour_start(millis: Column | str) -> Column:
    """Truncate epoch milliseconds to the start of the hour, returning null on 64-bit overflow."""
    return try_multiply(epoch_hour(millis), lit(HOUR_MS))


def hour_of_day(millis: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(epoch_hour(millis), lit(24)).cast("int")


def day_of_week(millis: Column | str) -> Column:
    """Return the UTC day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return pmod(epoch_day(millis) + EPOCH_WEEKDAY, lit(7)).cast("int")


def utc_date(millis: Column | str) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(epoch_day(millis).try_cast("int"))


def is_on_time() -> Column:
    """Return true if `timestamp` is non-null and at most one day before `arrived_at`.

    Lateness is measured against the broker's clock, so a producer with a fast clock cannot cause
    other messages to be treated as late.
    """
    arrived_ms = ceil(unix_micros("arrived_at") / 1000)
    return coalesce(col("timestamp") >= arrived_ms - DAY_MS, lit(False))
