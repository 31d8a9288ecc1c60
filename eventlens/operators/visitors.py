"""Unique visitors per tumbling window: exact, one-hash bitmap, running bitmap, and HyperLogLog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.hashing import bitmap_offset
from eventlens.functions.time import duration_us, floor_div, ts_micros
from eventlens.operators.scan import running_sum


def _window_index(df: DataFrame, ts: str, size) -> tuple[DataFrame, int]:
    size_us = duration_us(size)
    return df.withColumn("_w", floor_div(ts_micros(ts), size_us) + 1), size_us


def _end(size_us: int):
    return F.timestamp_micros(F.col("_w") * F.lit(size_us)).alias("window_end")


def unique_visitors(df: DataFrame, ts: str, user: str, size="1 hour", out: str = "visitors") -> DataFrame:
    """Exact distinct ``user`` per window. Spark dedupes (window, user) before counting, so a hot window
    is spread over the shuffle."""
    staged, size_us = _window_index(df, ts, size)
    counted = staged.groupBy("_w").agg(F.count_distinct(user).alias(out))
    return counted.select(_end(size_us), out)


def approx_unique_visitors(df: DataFrame, ts: str, user: str, size="1 hour", rsd: float = 0.01,
                           out: str = "visitors") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``user`` per window, with relative standard deviation ``rsd``.
    State per window is a fixed-size sketch however many users the window holds."""
    staged, size_us = _window_index(df, ts, size)
    counted = staged.groupBy("_w").agg(F.approx_count_distinct(user, rsd).cast("double").alias(out))
    return counted.select(_end(size_us), out)


def bitmap_unique_visitors(df: DataFrame, ts: str, user: str, size="1 hour", bits: int = 29,
                           out: str = "visitors") -> DataFrame:
    """Distinct bitmap offsets per window, with one hash, so colliding users count once.

    Offsets are set in Spark's bitmap aggregate, one 32,768-bit chunk per (window, bucket); the bit
    counts are then summed per window.
    """
    staged, size_us = _window_index(df, ts, size)
    off = bitmap_offset(F.col(user), bits)
    chunks = (staged.select("_w", off.alias("_off"))
              .groupBy("_w", F.bitmap_bucket_number("_off").alias("_bucket"))
              .agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("_off"))).alias("_bits")))
    counted = chunks.groupBy("_w").agg(F.sum("_bits").alias(out))
    return counted.select(_end(size_us), out)


def running_bitmap_visitors(df: DataFrame, ts: str, user: str, seq: str, size="1 hour", bits: int = 29,
                            keep: tuple[str, ...] = (), out: str = "visitors", chunk="1 minute") -> DataFrame:
    """Per row: the distinct offsets of its window so far, in (time, seq) order, this row included.

    The first sighting of each (window, offset) is found by aggregation (safe for hot users), merged
    into the rows as a +1 marker, and a two-level running sum over the window counts the markers.
    """
    staged, size_us = _window_index(df, ts, size)
    staged = staged.withColumn("_off", bitmap_offset(F.col(user), bits)).withColumn("_t", ts_micros(ts))
    extra = [c for c in keep if c != seq]
    firsts = (staged.groupBy("_w", "_off").agg(F.min(F.struct("_t", seq)).alias("_f"))
              .select("_w", F.col("_f._t").alias("_t"), F.col(f"_f.{seq}").alias(seq),
                      *[F.lit(None).cast(staged.schema[c].dataType).alias(c) for c in extra],
                      F.lit(1).alias("_new"), F.lit(False).alias("_row")))
    rows = staged.select("_w", "_t", seq, *extra, F.lit(0).alias("_new"), F.lit(True).alias("_row"))
    merged = rows.unionByName(firsts)
    counted = running_sum(merged, ["_w"], floor_div(F.col("_t"), duration_us(chunk)), ["_t", seq], "_new", out)
    return counted.where("_row").select(_end(size_us), *keep, out)
