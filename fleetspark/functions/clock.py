"""Timestamp arithmetic on UTC instants, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    current_timestamp,
    find_in_set,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from fleetspark.functions.basics import ascii_lower

# Interval at which machines report and the loader writes.
TICK = timedelta(seconds=10)
ONE_MINUTE = timedelta(minutes=1)
ONE_DAY = timedelta(days=1)
TICKS_PER_DAY = ONE_DAY // TICK

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_DAY_MONTH_YEAR = r"^\d\d-[A-Za-z]{3}-(?!0000)\d{4}\z"

_ISO_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Return ``as_of``, which must be timezone-aware, or the current time if it is None."""
    if as_of is not None and as_of.tzinfo is None:
        raise ValueError(f"{as_of} needs a time zone")
    return as_of or datetime.now(UTC)


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return to_micros(resolve_as_of(timestamp) - datetime(1970, 1, 1, tzinfo=UTC))


def as_of_timestamp(as_of: datetime | None) -> Column:
    """Return ``as_of`` as a timestamp column, defaulting to the query execution time."""
    return current_timestamp() if as_of is None else lit(resolve_as_of(as_of))


def add_interval(timestamp: Column | str, interval: timedelta) -> Column:
    """Add an interval, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(interval))


def lookback_start(as_of: datetime | None, lookback: timedelta) -> Column:
    """Return the inclusive start of the lookback window ending at ``as_of``."""
    return add_interval(as_of_timestamp(as_of), -lookback)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def interval_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its tick, minute or other epoch-aligned interval."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, to_micros(interval)))


def interval_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Count the complete intervals since the epoch. ``interval`` must be whole seconds."""
    return floor(unix_seconds(timestamp) / interval.total_seconds())


def parse_day(text: Column) -> Column:
    """Parse a date such as ``07-MAR-2019``, ignoring case. Return null for any other input."""
    month = find_in_set(ascii_lower(text.substr(4, 3)), lit(_MONTHS))
    numeric_date = concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    return when(text.rlike(_DAY_MONTH_YEAR), numeric_date.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit time zone. Return null for any other input."""
    with_seconds = rf"^{_ISO_MINUTE}:\d\d(?:\.\d+)?{_ISO_ZONE}\z"
    without_seconds = rf"^({_ISO_MINUTE})({_ISO_ZONE})\z"
    normalized = when(text.rlike(with_seconds), text).when(
        text.rlike(without_seconds), regexp_replace(text, without_seconds, "$1:00$2")
    )
    return normalized.try_cast("timestamp")
