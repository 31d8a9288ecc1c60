"""Writing results: plain tables, labelled text, and one operator's rows routed to several outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.session import fresh_work_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``; by default refuse to write over an existing table."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def labelled(df: DataFrame, label: str | None = None) -> DataFrame:
    """One text line per row (``label> `` prefix when a label is given), the way results are printed."""
    fields = F.concat_ws(", ", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("null")))
                                 for c in df.columns])
    text = F.concat(F.lit(f"{label}> "), fields) if label else fields
    return df.select(text.alias("value"))


def write_labelled(df: DataFrame, label: str | None, path: str, mode: str = "errorifexists") -> str:
    """Write the labelled text lines of ``df`` as a text table."""
    return write_table(labelled(df, label), path, mode, fmt="text")


def route_outputs(df: DataFrame, outputs: Mapping[str, str], by: str = "status", mode: str = "errorifexists",
                  default: str | None = None) -> dict[str, str]:
    """Write each value of ``by`` to its own table: ``outputs`` maps a value to a path.

    Rows whose value is null or not in ``outputs`` go to ``default`` when given. The rows are computed once: they
    are first written to the shared work folder, in a part for each value, and each output then reads its own.
    """
    route = F.coalesce(*[F.when(F.col(by) == F.lit(value), i) for i, value in enumerate(outputs)], F.lit(len(outputs)))
    staged, spark = f"{fresh_work_dir(df.sparkSession, 'routed')}/table", df.sparkSession
    df.withColumn("_route", route).write.partitionBy("_route").parquet(staged)
    routed = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("_route", T.IntegerType())])).parquet(staged)
    paths = dict(outputs) | ({"*": default} if default else {})
    for i, path in enumerate(paths.values()):
        write_table(routed.where(F.col("_route") == i).drop("_route"), path, mode)
    return paths
