"""Web access log lines into typed requests, with a quarantine of lines that do not parse.

A line is ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url``. Fields are cut at every single space, so
doubled spaces give empty fields; nothing is trimmed. Parsing is plain column expressions, so it runs
inside whole-stage code generation and the same code serves batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _log_time(text: Column) -> Column:
    """UTC instant of ``dd/MM/yyyy:HH:mm:ss`` text; null unless zero-padded and a real calendar time."""
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")
    return F.when(text.rlike(TIME_SHAPE),
                  F.try_make_timestamp(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2),
                                       part(18, 2), F.lit("UTC")))


def parse_access_log(lines: DataFrame, line: str = "line", seq: str = "seq", on_error: str = "reject") -> DataFrame:
    """One row per line: seq, ip, user_id, ts, method, url, rejected, line.

    Accepted lines have at least 7 fields and a valid time in field 4; the raw text is dropped. Rejected
    lines keep only seq and their raw text. With ``on_error="fail"`` the first rejected line stops the job.
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    fields = F.split(F.col(line), " ", -1)
    ts = F.when(F.size(fields) >= 7, _log_time(F.get(fields, 3)))
    staged = lines.select(seq, line, fields.alias("_f"), ts.alias("ts"))
    ok = F.col("ts").isNotNull()
    if on_error == "fail":
        staged = staged.where(F.when(~ok, F.raise_error(F.concat(F.lit("unparseable access log line at seq "),
                                                               F.col(seq).cast("string")))).otherwise(F.lit(True)))
    return staged.select(
        seq,
        F.when(ok, F.get(F.col("_f"), 0)).alias("ip"),
        F.when(ok, F.get(F.col("_f"), 1)).alias("user_id"),
        "ts",
        F.when(ok, F.get(F.col("_f"), 5)).alias("method"),
        F.when(ok, F.get(F.col("_f"), 6)).alias("url"),
        (~ok).alias("rejected"),
        F.when(~ok, F.col(line)).alias("line"),
    )
