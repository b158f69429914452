"""Feature flags and typed values derived from the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity codes below this value mean a disruption; 10 is good service, 20 is closed.
DISRUPTED_BELOW = 10
GOOD_SERVICE = 10
SERVICE_CLOSED = 20
# Peak hours of the wall clock, inclusive, on every day of the week.
PEAK_HOUR_RANGES = ((7, 9), (17, 19))
# Precipitation in mm strictly above this is heavy rain.
HEAVY_RAIN_ABOVE_MM = 5.0
# Integer text: optional sign and ASCII digits, outer white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def integer_from_text(c: Column, sql_type: str = "int") -> Column:
    """A JSON integer, or text of optional sign and digits, as an integer; else null."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(INTEGER_TEXT), trimmed.try_cast(sql_type))


def is_disrupted(severity: Column, below: int = DISRUPTED_BELOW) -> Column:
    return F.coalesce(severity < F.lit(below), F.lit(False))


def is_peak_hour(hour: Column, ranges=PEAK_HOUR_RANGES) -> Column:
    cond = None
    for lo, hi in ranges:
        part = hour.between(lo, hi)
        cond = part if cond is None else (cond | part)
    return F.coalesce(cond, F.lit(False))


def is_heavy_rain(precipitation: Column, above: float = HEAVY_RAIN_ABOVE_MM) -> Column:
    return F.coalesce(precipitation > F.lit(above), F.lit(False))
