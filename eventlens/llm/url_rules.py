"""Allow or block urls by rules of host and path, kept as a sorted array of digests that tasks map into memory."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.frames import read

#: Rules of the page filter: verdict, host and start of the path.
PAGE_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
              ("block", "net", "/es/"), ("block", "net", "/fr/")]

RULE = np.dtype([("key", "<u8"), ("at", "<u8"), ("size", "<u4"), ("block", "<u4")])


def write_digests(rules: Iterator[tuple[int, str, bool]], path: str) -> set[int]:
    """Write rules, given in order of their digest, as fixed rows plus a file of their texts; returns the path lengths."""
    lengths, at = set(), 0
    with open(path, "wb") as rows, open(f"{path}.text", "wb") as texts:
        for key, rule, block in rules:
            data = rule.encode()
            rows.write(np.array([(key % (1 << 64), at, len(data), block)], RULE).tobytes())
            texts.write(data)
            at += len(data)
            lengths.add(len(rule) - rule.index("/"))
    return lengths


class Digests:
    """The two files of write_digests, mapped into memory."""

    def __init__(self, path: str):
        empty = os.path.getsize(path) == 0
        self.rows = np.zeros(0, RULE) if empty else np.memmap(path, RULE, "r")
        self.texts = b"" if empty else np.memmap(f"{path}.text", np.uint8, "r")

    def find(self, rules: list[str]) -> np.ndarray:
        """The row of each rule, or -1. Equal digests are told apart by the stored text."""
        keys = np.fromiter((xxhash.xxh64_intdigest(r.encode()) for r in rules), np.uint64, len(rules))
        found = np.full(len(rules), -1)
        if not len(self.rows):
            return found
        at = np.searchsorted(self.rows["key"], keys)
        open_ = np.flatnonzero(at < len(self.rows))
        while len(open_ := open_[self.rows["key"][at[open_]] == keys[open_]]):
            for i in open_:
                row = self.rows[at[i]]
                if bytes(self.texts[row["at"] : row["at"] + row["size"]]) == rules[i].encode():
                    found[i] = at[i]
            at[open_] += 1
            open_ = open_[(found[open_] < 0) & (at[open_] < len(self.rows))]
        return found


def fitting(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every rule that could fit: the host and the domains above it, with each start of the path that rules may have."""
    labels = host.split(".")
    hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    return [h + path[:n] for h in hosts for n in lengths if n <= len(path)]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row with a ``url``.

    rules: verdict (allow or block), host and path, which begins with ``/``. A rule fits its host and all
    subdomains if the url's path starts with its own; the longest that fits wins, and ``default`` holds for the rest.
    Of rules given twice the blocking one wins; rules with a null are left out. Spark sorts the rules by digest and the
    driver writes them to a file row by row, so they never lie in its memory as a whole; every machine gets that file
    once. A null url, or one without ``://``, has an empty host and path and the default verdict.
    """
    spark = pages.sparkSession
    text = F.concat(F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.col("path"))
    rules = rules.select(text.alias("rule"), (F.col("verdict") == "block").alias("block")).where(
        F.col("rule").isNotNull() & F.col("block").isNotNull()).groupBy("rule").agg(F.max("block").alias("block"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys = [xxhash.xxh64_intdigest(r.encode()) for r in rows["rule"].to_pylist()]
            yield rows.append_column("key", pa.array([f"{k:016x}" for k in keys]))

    rules = rules.mapInArrow(digests, "rule string, block boolean, key string").orderBy("key", "rule")
    name, folder = f"rules-{uuid.uuid4().hex}", tempfile.mkdtemp()
    atexit.register(shutil.rmtree, folder, ignore_errors=True)  # executors fetch the files from here until the end
    lengths = sorted(write_digests(((int(r.key, 16), r.rule, r.block) for r in rules.toLocalIterator()),
                                   f"{folder}/{name}"))
    for end in ("", ".text"):
        spark.sparkContext.addFile(f"{folder}/{name}{end}")
    url = F.coalesce(F.col("url"), F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    pages = pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                            "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)}).drop("rule", "verdict")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Digests(SparkFiles.get(name))
        for rows in batches:
            tries = [fitting(h, p, lengths) for h, p in zip(rows["host"].to_pylist(), rows["path"].to_pylist(), strict=True)]
            found = iter(table.find([r for own in tries for r in own]))
            best = [max(((len(r), r, int(at)) for r, at in zip(own, found, strict=False) if at >= 0), default=None)
                    for own in tries]
            verdicts = [default if b is None else ("block" if table.rows[b[2]]["block"] else "allow") for b in best]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array([b and b[1] for b in best], pa.string()), pa.array(verdicts, pa.string())],
                [*rows.schema.names, "rule", "verdict"])

    return pages.mapInArrow(judge, T.StructType([*pages.schema, T.StructField("rule", T.StringType()),
                                                 T.StructField("verdict", T.StringType())]))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(read(spark, folder, "pages", "page_id", "url"), rules).drop("url")
