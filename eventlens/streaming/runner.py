"""Run a micro-batch job over landing folders until they are drained (or continuously)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.scan import prior_high_water
from eventlens.sources.tables import read_stream_table


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, processing_time: str | None = None, output_mode: str = "append"):
    """Start ``stream.writeStream.foreachBatch(handler)`` with a checkpoint.

    With ``available_now`` the call returns once every file present at start has been processed, in
    micro-batches; otherwise the running query is returned.
    """
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def source(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    return read_stream_table(spark, folder, table, files_per_batch)


def tagged_union(a: DataFrame, b: DataFrame, tag: str = "_src") -> DataFrame:
    """Two streams as one, each row tagged 0 or 1 by origin, columns of both (missing ones null)."""
    return a.withColumn(tag, F.lit(0)).unionByName(b.withColumn(tag, F.lit(1)), allowMissingColumns=True)


def with_prior_max(batch: DataFrame, carried_us: int | None, time_us: str, seq: str = "seq",
                   out: str = "_prior_max_us") -> DataFrame:
    """Per row, the highest time among earlier-arrived rows: earlier batches (``carried_us``) or lower seq."""
    marked = prior_high_water(batch, time_us, seq, "_batch_prior")
    carried = F.lit(carried_us).cast("long") if carried_us is not None else F.lit(None).cast("long")
    return marked.withColumn(out, F.greatest(carried, F.col("_batch_prior"))).drop("_batch_prior")
