"""Arithmetic on ``TIMESTAMP_NTZ`` columns, and calendar grains for usage reports.

Unlike ``date_trunc`` and ``unix_micros``, these functions do not depend on the session time zone.
In a zone with daylight saving time, those built-ins shift one hour of samples each year.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    get,
    last_day,
    lit,
    make_interval,
    to_date,
    trunc,
    weekday,
    when,
    zeroifnull,
)

from gpumeter.functions.numeric import div

EPOCH = datetime(1970, 1, 1)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def utc_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def whole_units(interval: Column, unit: timedelta) -> Column:
    """Convert an interval to a whole number of ``unit``, truncating the remainder."""
    return div(interval, lit(unit))


def in_units(interval: Column, unit: timedelta) -> Column:
    """Convert an interval to a fractional number of ``unit``."""
    return whole_units(interval, MICROSECOND) / (unit / MICROSECOND)


def hours(seconds: Column) -> Column:
    """Convert seconds to hours, treating null as 0."""
    return zeroifnull(seconds) / 3600


def to_micros(ts: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return whole_units(ts - utc_literal(EPOCH), MICROSECOND)


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return utc_literal(EPOCH) + micros * MICROSECOND


def tumbling_window_start(
    ts: Column, window_size: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the start of the tumbling window containing a timestamp, or null for null input.

    Spark allows one time window per projection, so add each with its own ``withColumn``.
    """
    duration, start = (
        f"{delta // MICROSECOND} microseconds" for delta in (window_size, offset)
    )
    # Coalesce first, because F.window drops rows with a null timestamp.
    window = F.window(coalesce(ts, utc_literal(EPOCH)), duration, startTime=start)
    return when(ts.isNotNull(), window["start"])


def hour_start(ts: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return tumbling_window_start(ts, HOUR)


def minute_bit(minute: Column) -> Column:
    """Return the bitmask for a minute (0-59). ``bit_or`` packs an hour of samples into a long."""
    return call_function("shiftleft", lit(1).cast("long"), minute)


def day_name(ts: Column) -> Column:
    """Return the English weekday name. An array lookup is cheaper than ``date_format``."""
    return get(lit(list(DAY_NAMES)), weekday(ts))


def month_start(ts: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(ts), "month")


class Grain(NamedTuple):
    """A calendar granularity for reporting.

    Attributes:
        unit: The period length, given as a ``make_interval`` argument name.
        start: Maps a timestamp to the start of its period.
        label: Maps the period start to the timestamp that labels the period in reports.
    """

    unit: str
    start: Callable[[Column], Column]
    label: Callable[[Column], Column]

    def step(self) -> Column:
        """Return the interval between consecutive period starts."""
        return make_interval(**{self.unit: lit(1)})


# Hours and days are labelled by their start, weeks (Monday to Sunday) and months by the start of
# their last day. Weekly windows are offset because the first Monday is four days after the epoch.
GRAINS = {
    "hourly": Grain("hours", hour_start, lambda start: start),
    "daily": Grain(
        "days", lambda ts: tumbling_window_start(ts, DAY), lambda start: start
    ),
    "weekly": Grain(
        "weeks",
        lambda ts: tumbling_window_start(ts, WEEK, offset=4 * DAY),
        lambda start: start + 6 * DAY,
    ),
    "monthly": Grain(
        "months",
        lambda ts: month_start(ts).cast("timestamp_ntz"),
        lambda start: last_day(start).cast("timestamp_ntz"),
    ),
}


def get_grain(name: str) -> Grain:
    """Look up a grain, raising on an unknown name to avoid reporting by the wrong period."""
    if name not in GRAINS:
        raise ValueError(f"unknown interval {name!r}; choose from {', '.join(GRAINS)}")
    return GRAINS[name]
