"""From folders of raw text files to the tables that all jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import fresh_work_dir
from eventlens.sources.access_log import parse_access_log
from eventlens.sources.lines import parse_lines, read_numbered_lines
from eventlens.sources.sinks import write_table
from eventlens.sources.tables import SCHEMAS, table_path

#: The layout of each source's lines; log lines have a format of their own.
LAYOUTS = {"user_behavior": "behavior", "access_log": None, "ad_clicks": "ad_click", "logins": "login",
           "order_events": "order", "receipts": "receipt"}


def load_sources(spark: SparkSession, raw_dir: str, tables_dir: str, on_error: str = "reject") -> DataFrame:
    """Load ``<raw_dir>/<source>``, a folder of text files for each source, into the tables that jobs read.

    Accepted lines become ``<tables_dir>/<source>.parquet``, with a line's position as its seq, and requests of the log also
    ``access_requests.parquet`` with typed columns. Rejected lines go to ``<source>_quarantine.parquet`` (seq, line). With
    ``on_error="fail"`` the first bad line stops the load instead. Returns source, lines, accepted and rejected.
    """
    reports = []
    for source, layout in LAYOUTS.items():
        lines = read_numbered_lines(spark, f"{raw_dir.rstrip('/')}/{source}")
        parsed = (parse_lines(lines, layout, on_error=on_error) if layout else
                  parse_access_log(lines.withColumn("seq", F.struct("seq", "line")), on_error=on_error))
        if not layout:  # accepted log lines are kept as text too, since jobs parse them on their own
            parsed = parsed.withColumn("line", F.col("seq.line")).withColumn("seq", F.col("seq.seq"))
        # Parsed once: everything below reads this copy.
        staged = f"{fresh_work_dir(spark, 'raw')}/{source}"
        parsed.write.partitionBy("rejected").parquet(staged)
        parsed = spark.read.schema(parsed.schema).parquet(staged)
        good, bad = parsed.where(~F.col("rejected")), parsed.where("rejected")
        if not layout:
            write_table(good.drop("rejected", "line"), table_path(tables_dir, "access_requests"))
        else:
            good = good.withColumn("epoch_s", F.unix_seconds("ts"))
        write_table(good.select(SCHEMAS[source].names), table_path(tables_dir, source))
        write_table(bad.select("seq", "line"), table_path(tables_dir, f"{source}_quarantine"))
        reports.append(parsed.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("lines"),
                                  F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("rejected")))
    return reduce(DataFrame.unionAll, reports)
