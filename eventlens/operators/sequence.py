"""Neighbouring rows of a key in a given order, without putting a whole key into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scan import join_on_keys


def neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, cols: Sequence[str],
             direction: str = "prev", prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><col>`` holding each ``col`` of the previous (or next) row of the same key in ``order``.

    ``chunk`` must be a non-decreasing function of ``order`` (for example time in minutes). Each
    (key, chunk) is scanned on its own; the rows at chunk edges take their neighbour from the nearest
    non-empty chunk, found over a table with one row per (key, chunk). Rows equal in ``order`` get
    distinct but interchangeable neighbours, so exact copies follow one another.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    prefix = prefix if prefix is not None else ("prev_" if direction == "prev" else "next_")
    staged = df.withColumn("_nc", chunk)
    within = Window.partitionBy(*keys, "_nc").orderBy(*order)
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    shift, pick = (F.lag, F.max_by) if direction == "prev" else (F.lead, F.min_by)
    # The edge flag comes from the same window as the shifted values, so copies stay consistent.
    staged = staged.select("*", *[shift(c).over(within).alias(prefix + c) for c in cols],
                           shift(F.lit(1)).over(within).isNull().alias("_edge"))
    edges = staged.groupBy(*keys, "_nc").agg(pick(F.struct(*cols), F.struct(*order)).alias("_val"))
    across = Window.partitionBy(*keys).orderBy("_nc")
    carried = edges.select(*keys, "_nc", (F.lag if direction == "prev" else F.lead)("_val").over(across).alias("_carry"))
    joined = join_on_keys(staged, carried, keys + ["_nc"])
    return joined.select(*df.columns, *[F.when(F.col("_edge"), F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
                                        for c in cols])
