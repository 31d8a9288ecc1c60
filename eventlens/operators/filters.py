"""Row filters by exact value. Text is compared as stored: case and blanks matter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_events(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (nulls never match)."""
    return df.where(F.col(col) == F.lit(value))


def drop_events(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` is anything but ``value``; a null value is kept."""
    return df.where(~F.col(col).eqNullSafe(F.lit(value)))
