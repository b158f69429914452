"""Parsing and formatting of the feeds' time values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forecast hours are local wall-clock times at minute precision, without an offset.
WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm"
# Pattern of an ISO-8601 instant with a UTC offset (or Z) and an optional fraction.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
# A date and a time of day: the least that names an instant.
DATE_TIME_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
# Object keys end in the run time as YYYYMMDD_HHMMSS.json.
KEY_RUN_TIME_PATTERN = r"(\d{8}_\d{6})\.json$"


def parse_instant(c: Column) -> Column:
    """An ISO-8601 date and time as a timestamp; null when it does not parse or lacks either."""
    return F.when(c.rlike(DATE_TIME_PATTERN), c.try_cast("timestamp"))


def utc_literal(moment: dt.datetime | str) -> Column:
    """A constant instant, given as such or as ISO-8601 text. A value without an offset is UTC, wherever Python runs."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%fZ")).cast("timestamp")


def only_instant(c: Column) -> Column:
    """``c`` as a timestamp if it is an ISO-8601 instant with an explicit offset, else null."""
    return F.when(is_iso_instant(c), parse_instant(c))


def is_iso_instant(c: Column) -> Column:
    """True when ``c`` is an ISO-8601 instant carrying an explicit offset."""
    return F.coalesce(c.rlike(ISO_INSTANT_PATTERN) & parse_instant(c).isNotNull(), F.lit(False))


def parse_wall_clock(c: Column) -> Column:
    """A ``yyyy-MM-ddTHH:mm`` wall-clock time as a timestamp read in the session zone (UTC).

    Any other form, including one with seconds, gives null.
    """
    return F.try_to_timestamp(c, F.lit(WALL_CLOCK_FORMAT))


def run_time_from_key(object_key: Column) -> Column:
    """The run time encoded in an object key's file name, read as UTC."""
    stamp = F.regexp_extract(object_key, KEY_RUN_TIME_PATTERN, 1)
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMdd_HHmmss"))


def partition_hour(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """The UTC instant of a key's ``year/month/day/hour`` partition values."""
    return F.try_make_timestamp(year, month, day, hour, F.lit(0), F.lit(0))


def partition_date_string(year: Column, month: Column, day: Column) -> Column:
    """``yyyy-MM-dd`` text of the partition values, the Silver ``partition_date``."""
    return F.format_string("%04d-%02d-%02d", year, month, day)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (toward minus infinity)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def utc_iso_string(ts: Column) -> Column:
    """UTC ISO-8601 text ending in ``+00:00``; a six-digit fraction only when it is not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == "000000", F.concat(base, F.lit("+00:00"))).otherwise(
        F.concat(base, F.lit("."), fraction, F.lit("+00:00"))
    )


def wall_clock_to_utc(wall: Column, tz: Column) -> Column:
    """Read a wall-clock timestamp in the IANA zone ``tz`` and return the true UTC instant.

    A time skipped by a daylight-saving switch moves forward by the gap; a repeated time takes
    the earlier of its two instants.
    """
    return F.to_utc_timestamp(wall, tz)


def utc_to_wall_clock(ts: Column, tz: Column) -> Column:
    """The wall-clock time in zone ``tz`` of a UTC instant."""
    return F.from_utc_timestamp(ts, tz)
