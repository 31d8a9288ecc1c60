"""Declared schemas of the shop's raw event tables and a reader that enforces them.

Reading with the declared schema (not inference) means a job fails loudly on a drifting source
instead of silently computing on the wrong types, and the Parquet scan prunes to the columns used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S = T.LongType(), T.IntegerType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_behavior": _schema(("user_id", L), ("item_id", L), ("category_id", I), ("behavior", S),
                             ("epoch_s", L), ("seq", L)),
    "access_log": _schema(("seq", L), ("line", S)),
    "ad_clicks": _schema(("user_id", L), ("ad_id", L), ("province", S), ("city", S), ("epoch_s", L), ("seq", L)),
    "marketing_events": _schema(("user_id", S), ("behavior", S), ("channel", S), ("epoch_ms", L), ("seq", L)),
    "logins": _schema(("user_id", L), ("ip", S), ("event_type", S), ("epoch_s", L), ("seq", L)),
    "app_logins": _schema(("user_id", L), ("ip", S), ("event_type", S), ("epoch_s", L), ("seq", L)),
    "order_events": _schema(("order_id", L), ("event_type", S), ("tx_id", S), ("epoch_s", L), ("seq", L)),
    "receipts": _schema(("tx_id", S), ("pay_channel", S), ("epoch_s", L), ("seq", L)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """Read a folder of Parquet files of one raw table as a stream, oldest file first; None takes all files there at once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)
