"""Shared steps of the operators: reading their tables, adding columns from Arrow batches, saving results."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.words import packs
from eventlens.session import fresh_work_dir

Compute = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], list]


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with value computed once for each row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def saved(frame: DataFrame) -> DataFrame:
    """Compute a frame once and keep it as Parquet in the shared work folder, where lost executors can't take it along."""
    path = f"{fresh_work_dir(frame.sparkSession, 'llm')}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def with_computed(frame: DataFrame, fields: str, compute: Compute, text: str = "text") -> DataFrame:
    """Add columns that ``compute(rows, bytes, offsets)`` makes from runs of whole texts.

    fields: the new columns as DDL. Columns of the same name in the frame are replaced, others pass through.
    """
    new = T._parse_datatype_string(fields)
    taken = {name.lower() for name in new.names}
    kept = [f for f in frame.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches):
        for rows, data, offsets in packs(batches, text):
            columns = [rows.column(name) for name in names] + compute(rows, data, offsets)
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                             names + new.names)

    return frame.mapInArrow(run, T.StructType(kept + new.fields))


def crc32_mod(column: str, n: int) -> Column:
    """crc32 of a column as text, modulo n: a stable fold of rows. Null counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % n


def lowest_hashes(frame: DataFrame, column: str, rows: int, among: int) -> DataFrame:
    """About the ``rows`` rows with the lowest hashes of a column, given that the frame has ``among`` rows.

    Rows far above are left out where they are read, so no task sends more than its share. Equal values go together.
    """
    hashed = F.xxhash64(column)
    near = frame if among <= 2 * rows else frame.where(hashed < -(2**63) + 2**64 * 2 * rows // among)
    return near.orderBy(hashed).limit(rows)
