"""Time arithmetic on UTC microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwarden.functions import ColumnOrName

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return F.timestamp_micros(F.lit(to_microseconds(to_utc(dt) - _EPOCH)))


def _floor_divide(micros: Column, unit: timedelta) -> Column:
    divisor = F.lit(to_microseconds(unit))
    return F.call_function("div", micros - F.pmod(micros, divisor), divisor)


def whole_units_between(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Return the elapsed time from `start` to `end` in whole units, rounded down."""
    return _floor_divide(F.unix_micros(end) - F.unix_micros(start), unit)


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return _floor_divide(F.unix_micros(ts), width)


def time_bucket_start(ts: ColumnOrName, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket, such as the UTC hour."""
    return F.timestamp_micros(time_bucket(ts, width) * to_microseconds(width))


def format_utc(ts: ColumnOrName) -> Column:
    """Format a timestamp as a human-readable UTC string."""
    utc_ntz = F.timestamp_add(
        "SECOND", time_bucket(ts, SECOND), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.concat(utc_ntz.cast("string"), F.lit(" UTC"))


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, DAY).cast("int"))


def format_path_timestamp(dt: datetime) -> str:
    """Format a datetime as a path-safe UTC string that sorts chronologically."""
    return f"{to_utc(dt):%Y%m%dt%H%M%S}"
