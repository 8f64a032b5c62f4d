"""Event times and the date and hour keys derived from them.

Spark's ``to_date``, ``hour`` and ``date_format`` interpret timestamps in the session time zone. These functions
take the time zone as an argument instead, so the output does not depend on cluster configuration.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
    when,
)

UTC = "UTC"
# The transit operator's time zone, for reports that follow its timetable rather than the data lake's dates.
LOCAL_TIME_ZONE = "America/Vancouver"

MINUTE = 60
HOUR = 3600
DAY = 86400

# Epoch second bounds for years 1 to 9999. Timestamps sent in milliseconds or microseconds fall outside them.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def epoch_second(day: date) -> int:
    """Return midnight UTC of the given date in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def is_plausible_second(second: Column) -> Column:
    return second.between(FIRST_SECOND, LAST_SECOND)


def event_time(second: Column) -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values become null instead of failing the job."""
    return when(is_plausible_second(second), timestamp_seconds(second))


def epoch_period_index(second: Column, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing ``second``; negative before 1970."""
    return floor(second / period_seconds)


def period_start(second: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the epoch-aligned period containing ``second``."""
    return timestamp_seconds(
        epoch_period_index(second, period_seconds) * period_seconds
    )


def epoch_to_date(second: Column) -> Column:
    return date_from_unix_date(epoch_period_index(second, DAY).cast("int"))


def epoch_to_hour(second: Column) -> Column:
    return pmod(epoch_period_index(second, HOUR), 24).cast("int")


def to_local_epoch_seconds(timestamp: Column, time_zone: str) -> Column:
    """Convert a timestamp to wall-clock time in ``time_zone``, expressed as epoch seconds."""
    return unix_seconds(
        timestamp if time_zone == UTC else from_utc_timestamp(timestamp, time_zone)
    )


def service_date(timestamp: Column, time_zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp. The date rolls over at midnight in ``time_zone``."""
    return epoch_to_date(to_local_epoch_seconds(timestamp, time_zone))


def service_hour(timestamp: Column, time_zone: str = UTC) -> Column:
    """Return the local hour, 0 to 23. Both occurrences of the hour repeated when DST ends get the same value."""
    return epoch_to_hour(to_local_epoch_seconds(timestamp, time_zone))


def format_date(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return day.cast("string")


def format_hour(hour: Column) -> Column:
    """Format an hour of the day as ``HH``."""
    return lpad(hour.cast("string"), 2, "0")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def run_timestamp(fixed_time: datetime | None = None) -> Column:
    """Return one timestamp for all rows of a run or micro-batch: ``fixed_time`` if given, else the current time."""
    return current_timestamp() if fixed_time is None else lit(fixed_time)
