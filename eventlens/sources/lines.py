"""Delimited text lines into typed records, by position, with a quarantine of malformed lines.

A line is cut at every separator; it is accepted only with exactly the expected number of fields and
every integer field an optional '-' followed by digits within its type's range. Text fields are kept
exactly as written, an empty one becoming null. The time field (epoch seconds) becomes ``ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER = r"^-?[0-9]+\z"
MAX_EPOCH_S = 9_223_372_036_854  # a line with a time beyond this is rejected: it overflows a microsecond timestamp

LINE_LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "behavior": [("user_id", "bigint"), ("item_id", "bigint"), ("category_id", "int"), ("behavior", "string"),
                 ("epoch_s", "bigint")],
    "ad_click": [("user_id", "bigint"), ("ad_id", "bigint"), ("province", "string"), ("city", "string"),
                 ("epoch_s", "bigint")],
    "login": [("user_id", "bigint"), ("ip", "string"), ("event_type", "string"), ("epoch_s", "bigint")],
    "order": [("order_id", "bigint"), ("event_type", "string"), ("tx_id", "string"), ("epoch_s", "bigint")],
    "receipt": [("tx_id", "string"), ("pay_channel", "string"), ("epoch_s", "bigint")],
}


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Text files as one row per line (column ``value``), as a table or a stream of new files.

    Only a line feed ends a line; a carriage return before it belongs to the line.
    """
    reader = spark.readStream if streaming else spark.read
    return reader.option("lineSep", "\n").text(path)


def read_numbered_lines(spark: SparkSession, path: str, start: int = 0) -> DataFrame:
    """Text files as rows (seq, line): each line with its position, counting from ``start`` in order of file names.

    Spark reads a file in blocks, and numbers lines upwards within each. One pass counts the lines of each block; the
    positions at which blocks begin then follow from a table with one row per block.
    """
    lines = read_lines(spark, path).select(
        F.col("value").alias("line"), F.struct("_metadata.file_path", "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"))
    blocks = lines.groupBy("block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    begins = blocks.select("block", (F.coalesce(before, F.lit(0)) + start - F.col("first")).alias("shift"))
    return lines.join(begins, "block").select((F.col("id") + F.col("shift")).alias("seq"), "line")


def parse_lines(lines: DataFrame, layout: Sequence[tuple[str, str]] | str, sep: str = ",", line: str = "line",
                seq: str = "seq", time_field: str = "epoch_s", on_error: str = "reject") -> DataFrame:
    """One row per line: seq, the typed fields (``time_field`` as ``ts``), rejected, line."""
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    layout = LINE_LAYOUTS[layout] if isinstance(layout, str) else list(layout)
    parts = F.split(F.col(line), "\\" + sep if sep in ".$^|?*+()[]{}\\" else sep, -1)
    staged = lines.select(seq, line, parts.alias("_p"))
    ok = F.size("_p") == len(layout)
    typed = []
    for i, (name, kind) in enumerate(layout):
        raw = F.get(F.col("_p"), i)
        if kind == "string":
            typed.append(F.when(raw != "", raw).alias(name))
        else:
            value = F.when(raw.rlike(INTEGER), raw.try_cast(kind))
            if name == time_field:
                value = F.when(value.between(-MAX_EPOCH_S, MAX_EPOCH_S), value)
            ok = ok & F.coalesce(value.isNotNull(), F.lit(False))
            typed.append(value.alias(name))
    staged = staged.select(seq, line, *typed, ok.alias("_ok"))
    if on_error == "fail":
        staged = staged.where(F.when(~F.col("_ok"), F.raise_error(
            F.concat(F.lit("malformed line at seq "), F.col(seq).cast("string")))).otherwise(F.lit(True)))
    out = [F.col(seq)]
    for name, kind in layout:
        value = F.col(name)
        if name == time_field:
            value = F.timestamp_seconds(value)
            name = "ts"
        out.append(F.when(F.col("_ok"), value).alias(name))
    out += [(~F.col("_ok")).alias("rejected"), F.when(~F.col("_ok"), F.col(line)).alias("line")]
    return staged.select(*out)


def typed_schema(layout: Sequence[tuple[str, str]] | str, time_field: str = "epoch_s") -> T.StructType:
    layout = LINE_LAYOUTS[layout] if isinstance(layout, str) else list(layout)
    kinds = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}
    fields = [T.StructField("seq", T.LongType())]
    for name, kind in layout:
        fields.append(T.StructField("ts", T.TimestampType()) if name == time_field else T.StructField(name, kinds[kind]))
    return T.StructType(fields + [T.StructField("rejected", T.BooleanType()), T.StructField("line", T.StringType())])
