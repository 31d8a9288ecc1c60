"""Event-time helpers. All arithmetic is on epoch integers, so results do not depend on the session zone."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"us": 1, "microsecond": 1, "ms": 1_000, "millisecond": 1_000, "s": 1_000_000, "sec": 1_000_000,
          "second": 1_000_000, "min": 60_000_000, "minute": 60_000_000, "h": 3_600_000_000,
          "hour": 3_600_000_000, "d": 86_400_000_000, "day": 86_400_000_000}


def duration_us(value: str | int | float | timedelta | None) -> int | None:
    """Microseconds in a duration: ``"5 seconds"``, ``"1 hour"``, ``"15min"``, seconds as a number, or a timedelta."""
    if value is None:
        return None
    if isinstance(value, timedelta):
        return int(round(value.total_seconds() * 1_000_000))
    if isinstance(value, (int, float)):
        return int(round(value * 1_000_000))
    match = re.fullmatch(r"\s*(-?\d+(?:\.\d+)?)\s*([a-zA-Z]+?)s?\s*", value)
    if not match or match.group(2).lower() not in MICROS:
        raise ValueError(f"not a duration: {value!r}")
    return int(round(float(match.group(1)) * MICROS[match.group(2).lower()]))


def floor_div(num: Column, den: int | Column) -> Column:
    """Integer division rounding toward minus infinity, exact on 64-bit integers."""
    den_col = den if isinstance(den, Column) else F.lit(den)
    return F.call_function("div", num - F.pmod(num, den_col), den_col)


def seconds_to_ts(col: str | Column) -> Column:
    return F.timestamp_seconds(F.col(col) if isinstance(col, str) else col)


def millis_to_ts(col: str | Column) -> Column:
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def ts_micros(col: str | Column) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def utc_text(ts: Column, pattern: str) -> Column:
    """Render a timestamp as UTC wall-clock text, whatever the session time zone is."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def local_day(epoch_s: Column, offset_hours: int = 8) -> Column:
    """Calendar date of an epoch-seconds instant at a fixed UTC offset (UTC+8: days start at 16:00 UTC)."""
    return F.date_from_unix_date(floor_div(epoch_s + F.lit(offset_hours * 3600), 86_400).cast("int"))
