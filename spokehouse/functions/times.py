"""Date parts and durations for timezone-naive (``TIMESTAMP_NTZ``) timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These expressions use wall-clock time throughout.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    minute,
    trunc,
    unix_timestamp,
    weekday,
    when,
)

# Rides shorter than a minute or longer than a day are clock errors, false starts or lost bikes.
MIN_VALID_SECONDS = 60
MAX_VALID_SECONDS = 86_400

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY, SUNDAY = 6, 7


def midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of the given day."""
    return lit(day).cast("date").cast("timestamp_ntz")


def _epoch() -> Column:
    return midnight(lit("1970-01-01"))


def exact_seconds(interval: Column) -> Column:
    """Convert an interval to seconds with microsecond precision."""
    return interval.cast("decimal(20,6)")


def whole_seconds(timestamp: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    # unix_timestamp is far cheaper than interval arithmetic, but rounds pre-epoch timestamps up.
    epoch = _epoch()
    return when(timestamp >= epoch, unix_timestamp(timestamp)).otherwise(
        floor(exact_seconds(timestamp - epoch)).cast("long")
    )


def slot_number(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the time bucket index. Timestamps in the same bucket are less than ``bucket_size`` apart."""
    seconds = int(bucket_size.total_seconds())
    if seconds < 1:
        raise ValueError(f"a slot must last at least a second, not {bucket_size}")
    return floor(whole_seconds(timestamp) / seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return midnight(timestamp) + make_dt_interval(hours=hour(timestamp))


def quarter_hour_start(timestamp: Column) -> Column:
    return hour_start(timestamp) + make_dt_interval(
        mins=minute(timestamp) - minute(timestamp) % 15
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week, as a date."""
    return trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month, as a date."""
    return trunc(timestamp.cast("date"), "month")


def weekday_number(timestamp: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(timestamp) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the English name of an ISO weekday, regardless of locale."""
    return get(lit(list(WEEKDAY_NAMES)), iso_weekday - 1)


def is_weekend(timestamp: Column) -> Column:
    return weekday_number(timestamp) >= SATURDAY


def day_type(timestamp: Column) -> Column:
    """Return ``weekend`` or ``workday``, or null if the timestamp is null."""
    return when(is_weekend(timestamp), "weekend").when(timestamp.isNotNull(), "workday")


def trip_seconds() -> Column:
    """Count the second boundaries crossed from ``started_at`` to ``ended_at``: 0.9 s to 60.1 s gives 60."""
    return whole_seconds(col("ended_at")) - whole_seconds(col("started_at"))


def has_valid_duration() -> Column:
    """Check that a trip lasts between a minute and a day; return null if either timestamp is null."""
    return trip_seconds().between(MIN_VALID_SECONDS, MAX_VALID_SECONDS)


def valid_seconds() -> Column:
    """Return the trip duration in seconds, or null for outliers, which still count as rides."""
    seconds = trip_seconds()
    return when(seconds.between(MIN_VALID_SECONDS, MAX_VALID_SECONDS), seconds)


def valid_minutes() -> Column:
    return valid_seconds() / 60
