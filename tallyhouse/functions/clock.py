"""Conversions between timestamps, local times and calendar periods.

Spark's casts between TIMESTAMP and TIMESTAMP_NTZ depend on the session time zone. These functions
use microsecond arithmetic instead, so results are the same in every environment.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    month,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit(to_micros(aware_dt - EPOCH)))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // _MICROSECOND


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def to_local_time(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Convert a timestamp to local time in ``zone``, as a TIMESTAMP_NTZ."""
    local_micros = unix_micros(from_utc_timestamp(timestamp, zone))
    return timestamp_add(
        "MICROSECOND", local_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def epoch_seconds(timestamp: Column | str, zone: str = "UTC") -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00 in ``zone``, rounded down."""
    return unix_seconds(from_utc_timestamp(timestamp, zone))


def event_key(
    entity_id: Column | str, timestamp: Column | str, zone: str = "UTC"
) -> Column:
    """Build the key ``<entity_id>-<epoch seconds>``; null if either part is null."""
    return concat(entity_id, lit("-"), epoch_seconds(timestamp, zone).cast("string"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with microsecond precision, e.g. ``2022-07-01 09:05:00.120000``."""
    fraction = pmod(unix_micros(timestamp), lit(1_000_000)).cast("string")
    datetime_str = substring_index(to_local_time(timestamp).cast("string"), ".", 1)
    return concat(datetime_str, lit("."), lpad(fraction, 6, "0"))


def year_and_month(date_col: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` columns from a date."""
    return [year(date_col).alias("year"), month(date_col).alias("month")]


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col)


def format_year_month(date_col: Column | str) -> Column:
    """Format a date or local timestamp as year and month, e.g. ``2022-03``."""
    return substring_index(to_date(date_col).cast("string"), "-", 2)
