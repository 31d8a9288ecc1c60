"""Ordered scans that stay distributed: prefix sums and prefix maxima in two levels.

A running total over a key ordered by time is a window function, but a plain window puts a whole key
(or, without a key, the whole table) into one task. Here the order axis is cut into chunks: a small
table of per-chunk totals gets its own prefix, and each chunk is then scanned on its own with that
offset added. Work per task is bounded by the chunk, not by the hottest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import floor_div


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value of its own (a null key matches a null key)."""
    keys = list(keys)
    renamed = right.select(*[F.col(k).alias(f"_r_{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{i}"]) for i, k in enumerate(keys)]
    return left.join(renamed, cond, how).drop(*[f"_r_{i}" for i in range(len(keys))])


def running_sum(df: DataFrame, by: Sequence[str], chunk: Column, order: Sequence[str], value: str,
                out: str, how: str = "sum") -> DataFrame:
    """Add ``out`` = sum (or max, with ``how="max"``) of ``value`` over rows of the same ``by`` key up to
    and including this row's peers.

    Rows are ordered by ``chunk`` (a coarse, monotone function of the order) and then ``order``; rows equal
    in all order columns are peers and get the same total. The input is shuffled once: the per-chunk
    totals are read off the chunk-partitioned rows, so both branches share that shuffle.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    by = list(by)
    part = Window.partitionBy(*by, "_rs_chunk")
    scanned = df.withColumn("_rs_chunk", chunk).select(
        "*", agg(value).over(part.orderBy(*order)).alias("_rs_inside"), agg(value).over(part).alias("_rs_total"))
    totals = scanned.groupBy(*by, "_rs_chunk").agg(F.first("_rs_total").alias("_rs_total"))
    before = Window.partitionBy(*by).orderBy("_rs_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = agg("_rs_total").over(before)
    offsets = totals.select(*by, "_rs_chunk",
                            (F.coalesce(carried, F.lit(0)) if how == "sum" else carried).alias("_rs_offset"))
    combined = (F.col("_rs_offset") + F.col("_rs_inside") if how == "sum"
                else F.greatest(F.col("_rs_offset"), F.col("_rs_inside")))
    return (join_on_keys(scanned, offsets, by + ["_rs_chunk"])
            .withColumn(out, combined)
            .drop("_rs_chunk", "_rs_offset", "_rs_inside", "_rs_total"))


def states_before(chunks: DataFrame, by: Sequence[str], fan: int = 1024, levels: int = 1) -> DataFrame:
    """The state in which each chunk of a key begins: ``by``, at and state. A key begins in state 0.

    chunks: ``by``, at (the chunk's position) and moves, an array with the state after the chunk for each state before it.
    Moves of ``fan`` neighbouring positions are chained into one, ``levels`` times over, so no array holds a whole key
    unless it has more than ``fan`` chunks at the top.
    """
    by = list(by)
    block = floor_div(F.col("at"), fan) if levels else F.lit(0).cast("long")
    groups = chunks.groupBy(*by, block.alias("_block")).agg(F.array_sort(F.collect_list(F.struct("at", "moves"))).alias("_parts"))
    if levels:
        chained = F.expr("transform(sequence(0, size(_parts[0].moves) - 1), s -> aggregate(_parts, s, (x, part) -> part.moves[x]))")
        first = states_before(groups.select(*by, F.col("_block").alias("at"), chained.alias("moves")), by, fan, levels - 1)
        groups = join_on_keys(groups, first.withColumnsRenamed({"at": "_block", "state": "_first"}), [*by, "_block"])
    else:
        groups = groups.withColumn("_first", F.lit(0))
    begun = """aggregate(_parts, struct(_first as state, cast(array() as array<struct<at: bigint, state: int>>) as begun),
        (x, part) -> struct(part.moves[x.state] as state, array_append(x.begun, struct(part.at as at, x.state as state)) as begun),
        x -> x.begun)"""
    return groups.select(*by, F.expr(f"inline({begun})"))


def prior_high_water(df: DataFrame, time_us: str, seq: str, out: str, bucket: int = 1 << 16) -> DataFrame:
    """Add ``out`` = the highest ``time_us`` among rows with a strictly lower ``seq`` (null for the first).

    This is the watermark a row sees when rows arrive in ``seq`` order. Arrival positions are cut into
    buckets of ``bucket`` positions and each bucket is scanned in ``seq`` order on its own; bucket maxima
    then get a prefix maximum over a table with one row per bucket. The input is shuffled once.
    """
    part = Window.partitionBy("_hw_bucket")
    inside = part.orderBy(seq).rangeBetween(Window.unboundedPreceding, -1)
    scanned = df.withColumn("_hw_bucket", floor_div(F.col(seq), bucket)).select(
        "*", F.max(time_us).over(inside).alias("_hw_within"), F.max(time_us).over(part).alias("_hw_bucket_max"))
    maxima = scanned.groupBy("_hw_bucket").agg(F.first("_hw_bucket_max").alias("_hw_bucket_max"))
    before = Window.orderBy("_hw_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("_hw_bucket", F.max("_hw_bucket_max").over(before).alias("_hw_carried"))
    return (scanned.join(carried, "_hw_bucket")
            .withColumn(out, F.greatest(F.col("_hw_carried"), F.col("_hw_within")))
            .drop("_hw_bucket", "_hw_carried", "_hw_within", "_hw_bucket_max"))
