"""UTC date and timestamp helpers, independent of the session and system time zones."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

SECOND_MICROS = 1_000_000
MINUTE_MICROS = 60 * SECOND_MICROS
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def epoch_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch."""
    return (to_utc(dt) - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal."""
    return timestamp_micros(lit(epoch_micros(dt)))


def floor_div_micros(micros: Column, divisor: int) -> Column:
    """Floor-divide a microsecond count. The result is exact even for dates far from the epoch."""
    return call_function("div", micros - pmod(micros, lit(divisor)), lit(divisor))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor_div_micros(unix_micros(timestamp), DAY_MICROS).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def is_in_dates(day: Column, dates: Collection[date | None]) -> Column:
    """Check whether ``day`` is in ``dates``. A ``None`` entry matches null dates."""
    is_match = day.isin(
        [lit(d.isoformat()).cast("date") for d in dates if d is not None]
    )
    return is_match | day.isNull() if None in dates else is_match
