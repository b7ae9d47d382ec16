"""Parsing for the timestamp formats written by collectors.

The format is detected per row, so files with mixed formats load in full. Input is validated with
regexes because Spark's cast would also accept strings like ``2026`` or ``T12:00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
    zeroifnull,
)

from gpumeter.functions.periods import from_micros

# Epoch milliseconds with magnitude below 9e12 (the year 2255). Larger values use another unit.
_EPOCH_PATTERN = r"^[+-]?(?=\.?\d)0*+(?:[1-8]\d{12}|\d{0,12})(?:\.\d*+)?\z"

# Group 1 captures the local time and group 2 the numeric UTC offset, if present.
_ISO_PATTERN = (
    r"^((?!0000)\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?))"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?\z"
)

# The capture groups are month, day, year and time of day.
_SLASH_PATTERN = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?:\d\d(?::\d\d)?)\z"


def parse_time(field: Column) -> Column:
    """Parse epoch milliseconds, ISO 8601 or ``M/d/yyyy H:mm[:ss]`` into a UTC timestamp.

    Values without an offset are assumed to be UTC. Other formats and invalid dates return null.
    """
    return (
        when(field.rlike(_EPOCH_PATTERN), _from_epoch(field))
        .when(field.rlike(_ISO_PATTERN), _from_iso(field))
        .when(field.rlike(_SLASH_PATTERN), _from_month_first(field))
    )


def detect_time_format(field: Column, parsed_ts: Column) -> Column:
    """Return the format :func:`parse_time` used: ``epoch``, ``iso``, ``slash`` or ``unreadable``."""
    return (
        when(parsed_ts.isNull(), "unreadable")
        .when(field.contains("/"), "slash")
        .when(substring(field, 5, 1) == "-", "iso")
        .otherwise("epoch")
    )


def _from_epoch(field: Column) -> Column:
    millis = zeroifnull(substring_index(field, ".", 1).try_cast("long"))
    return from_micros(millis * 1000)


def _from_iso(field: Column) -> Column:
    local_ts = regexp_extract(field, _ISO_PATTERN, 1).try_cast("timestamp_ntz")
    offset = regexp_extract(field, _ISO_PATTERN, 2)
    return local_ts - when(offset == "", "0:00").otherwise(offset).cast(
        "interval hour to minute"
    )


def _from_month_first(field: Column) -> Column:
    return regexp_replace(field, _SLASH_PATTERN, "$3-$1-$2 $4").try_cast(
        "timestamp_ntz"
    )
