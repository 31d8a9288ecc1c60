"""Remove long strings that occur earlier in the corpus, by prefix-free parsing.

A rolling hash over the bytes triggers cuts that depend on nearby text only, so equal text is cut into equal phrases
wherever it stands. Most repeats are then whole phrases and are settled on the dictionary of distinct phrases. Only where
different phrases share a trigger and enough text on one side of it are their suffixes compared: they are brought in order
by their first bytes, as many as a repeat needs, and the first in corpus order keeps its place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.frames import read, saved, with_computed
from eventlens.llm.words import hash_slices, packs

#: Bytes that the rolling hash sees at once.
TRIGGER_BYTES = 24
#: Rows that need a join are told apart by a bitmap of this many bits, whatever the corpus size.
BITMAP_BITS = 1 << 26
AS_IS = np.arange(256, dtype=np.uint8)
DOCUMENT = ("doc_id", "text_key")
PHRASE = "trigger long, phrase long, doc_id long, text_key long, at int, size int, early int, before int, after int"


def cut_phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, start, number of strings, trigger and the trigger's place of each phrase.

    A string of ``length`` bytes is triggered by the lowest rolling hash in it, the first of equal ones. Neighbouring
    strings triggered at one place form a phrase, which reaches to the end of its last string.
    """
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    at = np.arange(len(data) - TRIGGER_BYTES + 1)
    lowest, reach, places = hash_slices(data, at, at + TRIGGER_BYTES, AS_IS), 1, length - TRIGGER_BYTES + 1
    while reach < places:
        step = min(reach, places - reach)
        later = lowest[step:] < lowest[:-step]
        lowest, at = np.where(later, lowest[step:], lowest[:-step]), np.where(later, at[step:], at[:-step])
        reach += step
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.flatnonzero(owner[:n] == owner[length - 1 :])
    if not len(whole):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    new = np.ones(len(whole), bool)
    new[1:] = (np.diff(whole) > 1) | (at[whole[1:]] != at[whole[:-1]])
    first = np.flatnonzero(new)
    starts = whole[first]
    return owner[starts], starts, np.diff(np.r_[first, len(whole)]), lowest[starts], at[starts]


def _surroundings(data: np.ndarray, start: np.ndarray, size: np.ndarray, place: np.ndarray, length: int) -> list[np.ndarray]:
    """How many strings of each phrase start early, and short hashes of what its early and its late strings have in common.

    A string holds its trigger and half of its other bytes on one side of it: before it if the string starts early, after
    it if not. Equal strings agree in that stretch, so phrases that share neither stretch have no string in common.
    """
    half = (length - TRIGGER_BYTES) // 2
    early = np.clip(place - half - start + 1, 0, size)
    before = hash_slices(data, np.where(early > 0, place - half, place), place + TRIGGER_BYTES, AS_IS)
    after = hash_slices(data, place, np.where(early < size, place + length - half, place), AS_IS)
    return [early.astype(np.int32), *((h >> np.uint64(32)).astype(np.uint32).view(np.int32) for h in (before, after))]


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in packs(batches):
            text, start, size, trigger, place = cut_phrases(data, offsets, length)
            phrase = hash_slices(data, start, start + size + length - 1, AS_IS)
            yield pa.RecordBatch.from_arrays([
                pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)), rows["doc_id"].take(pa.array(text)),
                rows["text_key"].take(pa.array(text)), pa.array((start - offsets[text]).astype(np.int32)),
                pa.array(size.astype(np.int32)), *map(pa.array, _surroundings(data, start, size, place, length))],
                ["trigger", "phrase", "doc_id", "text_key", "at", "size", "early", "before", "after"])

    return docs.mapInArrow(run, PHRASE)


def _strings(docs: DataFrame, length: int) -> DataFrame:
    """Every string of the phrases listed in ``spans``, by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in packs(batches):
            spans = rows["spans"].flatten()
            text = np.repeat(np.arange(len(rows)), np.diff(rows["spans"].offsets.to_numpy()))
            at, size, trigger = (spans.field(i).to_numpy() for i in range(3))
            which = np.repeat(np.arange(len(at)), size)
            start = at[which] + np.arange(len(which)) - np.repeat(np.r_[0, np.cumsum(size)[:-1]], size)
            here = start + offsets[text[which]]
            owner = pa.array(text[which])
            yield pa.RecordBatch.from_arrays([
                pa.array(trigger[which]), pa.array(hash_slices(data, here, here + length, AS_IS).view(np.int64)),
                rows["doc_id"].take(owner), rows["text_key"].take(owner), pa.array(start.astype(np.int32))],
                ["trigger", "string", "doc_id", "text_key", "at"])

    return docs.mapInArrow(run, "trigger long, string long, doc_id long, text_key long, at int")


def _comparable(phrases: DataFrame) -> DataFrame:
    """The early and the late part of each distinct phrase, where another phrase of its trigger has the same surroundings."""
    early = F.struct(F.lit(True).alias("is_early"), F.col("before").alias("near"), "at", F.col("early").alias("size"))
    late = F.struct(F.lit(False).alias("is_early"), F.col("after").alias("near"), (F.col("at") + F.col("early")).alias("at"),
                    (F.col("size") - F.col("early")).alias("size"))
    parts = phrases.select("trigger", "doc_id", "text_key", F.inline(F.array(early, late))).where("size > 0")
    keys = ["trigger", "is_early", "near"]
    alike = parts.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return parts.join(alike, keys).drop("is_early", "near")


def _may_be_in(frame: DataFrame, rows: DataFrame, *keys: str) -> DataFrame:
    """Mark the rows of a frame whose keys may be in rows (``listed``): all that are, and few others."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(BITMAP_BITS))
    bits = rows.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return frame.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("_bucket"), "left").withColumn(
        "listed", listed).drop("_bucket", "_bits")


def _same_doc(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def _listed_by_doc(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """One row for each document with its entries; there are no more than its bytes."""
    return rows.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(*columns)).alias(name))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts earlier in the corpus.

    Earlier is a smaller doc_id (null first), or an earlier start in the same document; overlaps count, and strings are
    judged on the input. Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept (the other bytes, joined) for
    each row. Null texts are empty. Rows with one doc_id and equal texts are one document; with different texts they
    are two, in an order that is fixed.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    phrases = _phrases(docs, length)
    shared = phrases.groupBy("trigger").agg(F.count("*").alias("n"), (F.min("phrase") < F.max("phrase")).alias("mixed"))
    shared = saved(shared.where("n > 1").drop("n"))
    found = saved(_may_be_in(phrases, shared, "trigger").where("listed").drop("listed").join(shared, "trigger"))
    place = F.struct("doc_id", "text_key", "at", "size")
    dictionary = saved(found.groupBy("trigger", "phrase", "mixed").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("early", "before", "after")]))
    firsts = dictionary.where("n > 1").select("trigger", "phrase", "first")
    copies = found.join(firsts, ["trigger", "phrase"]).where(place != F.col("first")).select(
        "doc_id", "text_key", "at", (F.col("size") + length - 1).alias("size"))

    parts = _comparable(dictionary.where("mixed").select("trigger", "first.*", "early", "before", "after"))
    unsure = saved(_listed_by_doc(parts, "spans", "at", "size", "trigger"))
    some = _may_be_in(docs, unsure, *DOCUMENT).where("listed")
    some = some.join(unsure, _same_doc(some, unsure)).select(some["doc_id"], some["text_key"], "text", "spans")
    strings = saved(_strings(some, length))
    place = F.struct("doc_id", "text_key", "at")
    key = ["trigger", "string"]
    again = saved(strings.groupBy(*key).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    again = _may_be_in(strings, again, *key).where("listed").join(again, key).where(place != F.col("first")).select(
        "doc_id", "text_key", "at", F.lit(length).alias("size"))

    removed = saved(_listed_by_doc(copies.unionAll(again), "spans", "at", "size"))
    marked = _may_be_in(docs, removed, *DOCUMENT)
    changed = marked.where("listed")
    changed = changed.join(removed, _same_doc(changed, removed), "left").select(changed["doc_id"], "text", "spans")
    same = marked.where("not listed").select("doc_id", "text", F.lit(None).cast(removed.schema["spans"].dataType).alias("spans"))
    return with_computed(changed.unionAll(same), "n_bytes long, n_removed long, n_spans long, kept binary", _cut).drop(
        "text", "spans")


def _cut(rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
    n_removed, n_spans, kept = [], [], []
    for i, spans in enumerate(rows["spans"]):
        text = data[offsets[i] : offsets[i + 1]]
        if not spans.is_valid:
            n_removed.append(0)
            n_spans.append(0)
            kept.append(text.tobytes())
            continue
        at, size = (spans.values.field(k).to_numpy() for k in (0, 1))
        cover = np.zeros(len(text) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + size, -1)
        gone = np.cumsum(cover)[:-1] > 0
        n_removed.append(int(gone.sum()))
        n_spans.append(int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]])))
        kept.append(text[~gone].tobytes())
    return [np.diff(offsets), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    cut = remove_repeats(read(spark, folder, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
