"""Tumbling and sliding event-time window counts.

Windows are ``[start, end)`` with ends on multiples of ``slide`` since the epoch. A row at time t lies in
the windows with index w (end = w * slide) from ``floor(t / slide) + 1`` to ``floor((t + size) / slide)``.

``F.window`` plans one projection per overlapping window, which is slow to plan and multiplies rows by
size/slide before the shuffle (720x for 1 h / 5 s, 17,280x for 1 day / 5 s). Instead each row becomes a
range of window indices. Rows are counted per (key, range) first, so the shuffle carries one row per
distinct range. With low overlap the ranges are expanded and summed. With high overlap each range
becomes a +count at its first window and a -count after its last, and a running sum over window
indices gives every window's count. Only windows with a count are expanded, so the work follows the
size of the output, not size/slide times the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_us, floor_div, ts_micros
from eventlens.operators.ranking import top_n
from eventlens.operators.scan import join_on_keys

EXPAND_LIMIT = 24
CHUNK_WINDOWS = 4096


def window_range(time_us: Column, size_us: int, slide_us: int) -> tuple[Column, Column]:
    """First and last window index holding a row at ``time_us``."""
    return floor_div(time_us, slide_us) + 1, floor_div(time_us + F.lit(size_us), slide_us)


def tumbling_counts(df: DataFrame, ts: str, size, keys: Sequence[str] = (), count_col: str = "count",
                    with_start: bool = False) -> DataFrame:
    """Rows per key and tumbling window of length ``size``: window_end, keys, count."""
    size_us = duration_us(size)
    w = floor_div(ts_micros(ts), size_us) + 1
    counted = df.groupBy(w.alias("_w"), *keys).agg(F.count(F.lit(1)).alias(count_col))
    return _with_bounds(counted, "_w", size_us, size_us, with_start, keys, count_col)


def sliding_counts(df: DataFrame, ts: str, size, slide, keys: Sequence[str] = (), count_col: str = "count",
                   with_start: bool = False, first_window: Column | None = None) -> DataFrame:
    """Rows per key and sliding window: window_end (and window_start), keys, count.

    ``first_window``, when given, is a per-row lowest window index the row may count in (used for late
    data: a row that arrives after some of its windows closed only counts in the ones still open).
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    lo, hi = window_range(ts_micros(ts), size_us, slide_us)
    if first_window is not None:
        lo = F.greatest(lo, first_window)
    keys = list(keys)
    overlap = -(-size_us // slide_us)
    staged = df.select(*keys, lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    if overlap <= EXPAND_LIMIT:
        ranges = staged.groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_n"))
        counted = (ranges.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("_w"), "_n")
                   .groupBy(*keys, "_w").agg(F.sum("_n").alias(count_col)))
    else:
        counted = _stretches(staged, keys, count_col, max(CHUNK_WINDOWS, 2 * overlap + 2)).select(
            *keys, F.explode(F.sequence("_w", F.col("_next") - 1)).alias("_w"), count_col)
    return _with_bounds(counted, "_w", size_us, slide_us, with_start, keys, count_col)


def top_sliding_counts(df: DataFrame, ts: str, size, slide, key: str, n: int, count_col: str = "count",
                       first_window: Column | None = None) -> DataFrame:
    """The ``n`` keys with the most rows in each sliding window, equal counts by key: window_end, rank, key, count.

    A key's count stays the same over a stretch of windows. Each stretch is cut into pieces whose length is a power of two
    and divides their start. A window's top keys are then among the top of the few pieces that hold the window, so all
    other pieces go before windows are written out, and the many keys seen only once cost no row for each window.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    lo, hi = window_range(ts_micros(ts), size_us, slide_us)
    staged = df.select(key, (lo if first_window is None else F.greatest(lo, first_window)).alias("_lo"), hi.alias("_hi"))
    chunk_windows = max(CHUNK_WINDOWS, 2 * -(-size_us // slide_us) + 2)
    stretches = _stretches(staged.where(F.col("_lo") <= F.col("_hi")), [key], count_col, chunk_windows)
    pieces = F.expr(f"""filter(flatten(transform(
        transform(sequence(0, {chunk_windows.bit_length()}), k -> struct(k,
            shiftright(_w + shiftleft(1L, k) - 1, k) as low, shiftright(_next, k) as high)),
        x -> array(if(x.low < x.high and x.low & 1 = 1, struct(x.k as _size, x.low as _at), null),
                   if(x.low < x.high and x.high & 1 = 1, struct(x.k as _size, x.high - 1 as _at), null)))), x -> x is not null)""")
    order = [F.desc(count_col), F.asc(key)]
    best = top_n(stretches.select(key, count_col, F.inline(pieces)), n, ["_size", "_at"], order)
    first = F.expr("shiftleft(_at, _size)")
    windows = best.select(key, count_col, F.explode(F.sequence(first, first + F.expr("shiftleft(1L, _size)") - 1)).alias("_w"))
    return top_n(windows, n, "_w", order).select(F.timestamp_micros(F.col("_w") * slide_us).alias("window_end"), "rank", key, count_col)


def _stretches(staged: DataFrame, keys: list[str], count_col: str, chunk_windows: int) -> DataFrame:
    """Stretches of windows, from _w to before _next, with the same count, from +1 at each row's first window and -1 after its last.

    The window axis is cut into chunks longer than any row's range, so a chunk whose count is positive
    always holds a change point, and each (key, chunk) is scanned on its own after a prefix over the
    small per-chunk totals. A hot key is thus spread over its chunks.
    """
    edges = F.array(F.struct(F.col("_lo").alias("_w"), F.lit(1).cast("long").alias("_d")),
                    F.struct((F.col("_hi") + 1).alias("_w"), F.lit(-1).cast("long").alias("_d")))
    chunk = floor_div(F.col("_w"), chunk_windows)
    points = (staged.select(*keys, F.inline(edges))
              .groupBy(*keys, chunk.alias("_c"), "_w").agg(F.sum("_d").alias("_d")))
    part = Window.partitionBy(*keys, "_c")
    inside = part.orderBy("_w")
    chunk_end = (F.col("_c") + 1) * chunk_windows
    scanned = points.select(*keys, "_c", "_w", F.sum("_d").over(inside).alias("_inside"),
                            F.coalesce(F.lead("_w").over(inside), chunk_end).alias("_next"),
                            F.sum("_d").over(part).alias("_t"), F.min("_w").over(part).alias("_first"))
    # Per-chunk totals come off the chunk-partitioned rows, so both branches share one shuffle.
    totals = scanned.groupBy(*keys, "_c").agg(F.first("_t").alias("_t"), F.first("_first").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_c", "_first", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    levels = (join_on_keys(scanned.drop("_first"), offsets.drop("_first"), keys + ["_c"])
              .select(*keys, "_w", (F.col("_off") + F.col("_inside")).alias("_level"), "_next"))
    # Before a chunk's first change point, the count is the one carried in from earlier chunks.
    heads = offsets.where((F.col("_off") > 0) & (F.col("_first") > F.col("_c") * chunk_windows)).select(
        *keys, (F.col("_c") * chunk_windows).alias("_w"), F.col("_off").alias("_level"), F.col("_first").alias("_next"))
    stretches = levels.unionByName(heads)
    return stretches.where(F.col("_level") > 0).select(*keys, "_w", "_next", F.col("_level").alias(count_col))


def _with_bounds(counted: DataFrame, w: str, size_us: int, slide_us: int, with_start: bool, keys, count_col):
    end = F.timestamp_micros(F.col(w) * F.lit(slide_us))
    cols = []
    if with_start:
        cols.append(F.timestamp_micros(F.col(w) * F.lit(slide_us) - F.lit(size_us)).alias("window_start"))
    cols.append(end.alias("window_end"))
    return counted.select(*cols, *keys, count_col)
