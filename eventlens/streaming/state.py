"""Exactly-once tables written once per micro-batch.

A batch's rows go to ``data/batch=<id>/attempt=<uuid>``; a row (id, attempt) is then appended to
``commits``. Readers see only committed attempts (the first one if a batch was ever committed twice),
and a batch that is already committed is skipped when Spark replays it after a restart. Nothing is
ever deleted or overwritten, so a crash mid-write leaves only an uncommitted attempt that no reader sees.

The commit log is read once per table object and then kept up to date by its own writes, so a
micro-batch costs no extra Spark jobs for bookkeeping.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])


class BatchTable:
    """A table that grows by one committed slice per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._chosen: dict[int, str] | None = None

    def _commits(self) -> dict[int, str]:
        if self._chosen is None:
            try:
                rows = (self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.path}/commits")
                        .groupBy("batch").agg(F.min("attempt").alias("attempt")).collect())
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows = []
            # One small row per committed micro-batch.
            self._chosen = {r["batch"]: r["attempt"] for r in rows}
        return self._chosen

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self._commits()

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
        if self.is_committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        df.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(
            f"{self.path}/data/batch={batch_id}/attempt={attempt}")
        (self.spark.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/commits"))
        self._commits()[batch_id] = attempt
        return True

    def read(self, upto: int | None = None) -> DataFrame:
        """All committed rows, with their ``batch`` id; only batches <= ``upto`` when given."""
        chosen = {b: a for b, a in self._commits().items() if upto is None or b <= upto}
        with_batch = T.StructType(self.schema.fields + [COMMIT_SCHEMA["batch"]])
        if not chosen:
            return self.spark.createDataFrame([], with_batch)
        paths = [f"{self.path}/data/batch={b}/attempt={a}" for b, a in sorted(chosen.items())]
        full = T.StructType(self.schema.fields + COMMIT_SCHEMA.fields)
        data = self.spark.read.schema(full).option("basePath", f"{self.path}/data").parquet(*paths)
        return data.drop("attempt")

    def latest(self, keys: list[str], upto: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """For a table of versions, the rows of each key from its newest batch.

        ``among``, a table of keys (those a micro-batch touched), narrows the lookup to those keys before
        any versions are compared, so a batch shuffles only the state it needs.
        """
        rows = self.read(upto)
        if among is not None:
            rows = rows.join(among, keys, "left_semi")
        newest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
        return rows.join(newest, keys + ["batch"], "left_semi")


class HighWater:
    """The highest event time (microseconds) seen in each committed batch.

    One row (batch, value) is appended per batch. A replayed batch holds the same rows and so appends
    the same value again, which readers collapse; no separate commit is needed.
    """

    SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("max_us", T.LongType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._values: dict[int, int | None] | None = None

    def _all(self) -> dict[int, int | None]:
        if self._values is None:
            try:
                rows = (self.spark.read.schema(self.SCHEMA).parquet(self.path)
                        .groupBy("batch").agg(F.max("max_us").alias("max_us")).collect())
            except Exception as err:
                if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                    raise
                rows = []
            # One small row per micro-batch.
            self._values = {r["batch"]: r["max_us"] for r in rows}
        return self._values

    def before(self, batch_id: int) -> int | None:
        vals = [v for b, v in self._all().items() if b < batch_id and v is not None]
        return max(vals) if vals else None

    def record(self, df: DataFrame, col: str, batch_id: int) -> None:
        if batch_id in self._all():
            return
        value = df.agg(F.max(col)).first()[0]
        self.spark.createDataFrame([(batch_id, value)], self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
        self._all()[batch_id] = value
