"""Late data by arrival order, for batch replays of streams.

A stream's watermark at a row is the highest event time among rows that arrived before it (lower
``seq``) minus an allowance. A window that ended at or before that watermark is closed: the row no
longer counts there, though it still counts in its newer windows that are open. A row whose every
window is closed is late and goes to a side output instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, floor_div, ts_micros
from eventlens.operators.scan import prior_high_water


def with_arrival_watermark(df: DataFrame, ts: str, seq: str = "seq", out: str = "_prior_max_us") -> DataFrame:
    """Add ``out``: microseconds of the highest ``ts`` among rows of lower ``seq`` (null for the first)."""
    return prior_high_water(df.withColumn("_t_us", ts_micros(ts)), "_t_us", seq, out).drop("_t_us")


def first_open_window(prior_max_us: Column, slide, allowance) -> Column:
    """Lowest window index (end = index * slide) still open for a row: end > prior max - allowance."""
    slide_us, allow_us = duration_us(slide), duration_us(allowance)
    return floor_div(prior_max_us - F.lit(allow_us), slide_us) + 1


def is_late_row(ts: str, prior_max_us: Column, allowance) -> Column:
    """True when a row's time is more than ``allowance`` below the highest earlier-arrived time."""
    return F.coalesce(ts_micros(ts) < prior_max_us - F.lit(duration_us(allowance)), F.lit(False))


def late_for_all_windows(ts: str, prior_max_us: Column, size, slide, allowance) -> Column:
    """True when even the newest window holding the row has closed."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    newest = floor_div(ts_micros(ts) + F.lit(size_us), slide_us)
    return F.coalesce(first_open_window(prior_max_us, slide, allowance) > newest, F.lit(False))
