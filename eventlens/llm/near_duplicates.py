"""Near-duplicate documents by min-max hashing, confirmed on their full sets of word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.frames import read, saved, with_computed
from eventlens.llm.graph import components
from eventlens.llm.words import NOT_SPACE, find_words, hash_slices, mix, shingles

#: How often a pair that is just similar enough may share no band of its signatures, and so never be compared.
MISSED = 1e-5
#: Members of each group that are compared with all others at first, see link_groups.
PIVOTS = 3
#: Members of a group that one task compares with as many others.
BLOCK = 1024


def _sets(size: int, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, text by text, and where each text begins among them."""
    start, end, owner = find_words(data, offsets, NOT_SPACE)
    hashes, owner = shingles(hash_slices(data, start, end), owner, size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def band_count(percent: int) -> int:
    """Bands that a signature needs, so that at most MISSED of the pairs that share ``percent`` of their shingles share none.

    A band holds minimum and maximum under two hash functions, so such a pair has it in common with the share's 4th power.
    """
    return 1 if percent >= 100 else math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** 4)))


def sign(size: int, n_bands: int):
    """Set size, a 128-bit digest of the set and the band keys of each text; empty sets have no digest and no bands."""
    def compute(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        hashes, begin = _sets(size, data, offsets)
        counts = np.diff(begin)
        full = np.flatnonzero(counts)
        at = begin[:-1][full]
        bands = np.zeros((len(counts), n_bands), np.uint64)
        digest = [np.zeros(len(counts), np.uint64) for _ in range(2)]
        if len(full):
            for i in range(2):
                digest[i][full] = np.add.reduceat(mix(hashes + np.uint64(i + 1)), at)
            for band in range(n_bands):
                key = np.full(len(full), band + 1, np.uint64)
                for i in range(2):
                    under = hashes * np.uint64(2 * int(mix(np.uint64([2 * band + i + 1]))[0] >> np.uint64(1)) % 2**64 | 1)
                    under ^= under >> np.uint64(32)
                    for end in (np.minimum, np.maximum):
                        key = mix(key * np.uint64(3) + mix(end.reduceat(under, at)))
                bands[full, band] = key
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum((counts > 0) * n_bands)], pa.int32()),
                                         pa.array(bands[full].ravel().view(np.int64)))
        return [counts.astype(np.int64), digest[0].view(np.int64), digest[1].view(np.int64), lists]

    return compute


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The share of common shingles of each pair a, b, from its two full sets (columns id and shingles)."""
    joined = pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "left"}), "a")
    joined = joined.join(sets.withColumnsRenamed({"id": "b", "shingles": "right"}), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            common, union = [], []
            for x, y in zip(rows["left"], rows["right"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                common.append(both)
                union.append(len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([rows["a"], rows["b"], pa.array(common, pa.int64()),
                                              pa.array(union, pa.int64())], ["a", "b", "common", "total"])

    return joined.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long, common long, total long")


def link_groups(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) among the members of each group (columns band and id) that join all that can be joined.

    First a few members of each group, the pivots, are compared with all others; most copies are in one piece after
    that. A pair inside a piece needs no comparison, so only members outside their group's largest piece are then
    compared with the rest, in blocks: a set is sent once for each block of others, not once for each pair.
    """
    order = Window.partitionBy("band").orderBy("id")
    pivots = saved(groups.withColumn("n", F.row_number().over(order)).where(F.col("n") <= PIVOTS).drop("n"))
    pairs = groups.join(pivots.withColumnRenamed("id", "pivot"), "band").where("id <> pivot")
    pairs = pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct()
    links = saved(similar_pairs(pairs, sets).where(F.col("common") * 100 >= F.col("total") * percent).select("a", "b"))

    left = groups.join(pivots, ["band", "id"], "left_anti").join(components(links), "id", "left")
    left = saved(left.withColumn("component", F.coalesce("component", "id")))
    pieces = left.groupBy("band", "component").agg(F.count("*").alias("size"))
    pieces = pieces.groupBy("band").agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                                        F.sum("size").alias("all"), F.max("size").alias("most"))
    left = left.join(pieces.where(F.col("all") > F.col("most")), "band")
    blocks = {"row": F.ceil((F.col("all") - F.col("most")) / BLOCK), "column": F.ceil(F.col("all") / BLOCK)}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each member in its own block, once for each block of the other side."""
        return rows.select("band", "id", "component", F.pmod(F.xxhash64("id"), blocks[own]).alias(own), F.explode(
            F.sequence(F.lit(0).cast("long"), blocks[other] - 1)).alias(other), F.lit(own).alias("side"))

    both = dealt(left.where("component <> main"), "row", "column").unionByName(dealt(left, "column", "row"))
    found = both.join(sets, "id").groupBy("band", "row", "column").applyInPandas(
        lambda block: _block_links(block, percent), "a long, b long")
    return links.unionAll(saved(found))


def _block_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each row member its closest linked member of every other piece among the column members."""
    rows, columns = block[block["side"] == "row"], block[block["side"] == "column"]
    sets = [np.frombuffer(s, np.uint64) for s in columns["shingles"]]
    ids, piece = columns["id"].to_numpy(), columns["component"].to_numpy()
    found: list[tuple[int, int]] = []
    if sets:
        known, codes = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        begin = np.r_[0, np.cumsum(sizes)[:-1]]
        for own, component, shingles in zip(rows["id"], rows["component"], rows["shingles"], strict=True):
            own_set = np.frombuffer(shingles, np.uint64)
            at = np.minimum(np.searchsorted(known, own_set), len(known) - 1)
            there = np.zeros(len(known), np.int32)
            there[at[known[at] == own_set]] = 1
            common = np.add.reduceat(there[codes], begin)
            total = sizes + len(own_set) - common
            linked = np.flatnonzero((common * 100 >= total * percent) & (piece != component))
            linked = linked[np.argsort(-common[linked] / total[linked], kind="stable")]
            found += [(own, ids[i]) for i in linked[np.unique(piece[linked], return_index=True)[1]]]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share at least ``percent`` of their distinct runs of ``size`` words.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept (it is its own) for every
    row. Documents with equal sets are one member from the start, so any number of copies costs no comparison. Null and
    empty texts have no shingles and stay alone; so do rows with a null doc_id. Repeated rows get equal results.
    """
    signed = saved(with_computed(docs.select("doc_id", "text"), "n_shingles long, d1 long, d2 long, bands array<long>",
                                 sign(size, band_count(percent))).drop("text"))
    members = signed.where("n_shingles > 0 and doc_id is not null")
    distinct = members.groupBy("d1", "d2").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    distinct = saved(distinct)
    groups = distinct.select("id", F.explode("bands").alias("band"))
    busy = saved(groups.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band"))
    groups = saved(groups.join(busy, "band"))

    def shingle_sets(_: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list:
        hashes, begin = _sets(size, data, offsets)
        return [pa.array([hashes[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)], pa.binary())]

    wanted = groups.select("id").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id").dropDuplicates(["id"])
    sets = with_computed(texts, "shingles binary", shingle_sets).drop("text")
    found = components(link_groups(groups, saved(sets), percent))
    classes = distinct.select("d1", "d2", "id").join(found, "id", "left").select(
        "d1", "d2", F.coalesce("component", "id").alias("component_id"))
    result = signed.drop("bands").join(classes, ["d1", "d2"], "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", own.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    return group_near_duplicates(read(spark, folder, "documents", "doc_id", "text"), size=3, percent=85)
